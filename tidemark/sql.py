"""Reference SQL kept beside the code it checks.

Some queries have a DuckDB statement that states what they return; each lives
in a ``<query>.sql`` file next to the module that computes the query, and
reads the tables as views named after them.  The tests compare the Spark
result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Every ``<query>.sql`` file of the package, keyed by query name."""
    found: dict[str, str] = {}
    root = resources.files(__package__)
    for folder in [root, *[p for p in root.iterdir() if p.is_dir()]]:
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found
