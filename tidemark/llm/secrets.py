"""Secrets in texts, with weak candidates confirmed by the parts around them.

Assignments, access keys and long hexadecimal strings are reported wherever they
stand.  A value that could as well be harmless (an endpoint, an account name, a
shorter random-looking string) is reported only if a complementary part of a
credential stands near it in the same text: access needs an identifier, a secret
and often an endpoint, and they are usually written together.  Each part is
joined with the nearest part of every other role before and after it, which
takes one ordered pass over the parts of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.spans import SPAN, count_kind, find_spans, joined
from tidemark.llm.stages import stored
from tidemark.sources.tables import read_table

SCOPE = 200  # characters between two parts of one credential

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Certain kinds, in the order of reports, with the role each plays in a credential.
CERTAIN = [("assign", ASSIGN, "secret"), ("access", "AKIA[A-Z0-9]{16,}", "identifier"), ("hex", "[0-9a-f]{24,}", "secret")]
WEAK = [
    ("account", r"\b(?:[Uu]ser(?:name)?|[Ll]ogin|[Aa]ccount|[Cc]lient_?[Ii]d)[\"']?\x20{0,9}[:=]\x20{0,9}[\"']?[A-Za-z0-9._@-]{3,}+", "identifier"),
    ("endpoint", r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9._~:@/-]{4,}+", "endpoint"),
    ("random", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{20,}+", "secret"),
]
ROLES = ("identifier", "secret", "endpoint")


def certain_spans(text: Column) -> Column:
    """The certain kinds' spans, by start and then in the order of the kinds."""
    assign, access, hexadecimal = (find_spans(text, kind, pattern) for kind, pattern, _ in CERTAIN)
    # A shorter value is no secret; the match is dropped and not tried again.
    assign = F.filter(assign, lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    return F.concat(assign, access, hexadecimal)


def _ordered(spans: Column, kinds: list[str]) -> Column:
    number = F.create_map(*[x for i, kind in enumerate(kinds) for x in (F.lit(kind), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number[s["kind"]].alias("number"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The rows of ``parts`` (row, start, end, role, ...) with a part of another role within ``scope``."""
    order = Window.partitionBy("row").orderBy("start", "end", "role")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    near = F.lit(False)
    for role in ROLES:
        last_end = F.max(F.when(F.col("role") == role, F.col("end"))).over(before)
        next_start = F.min(F.when(F.col("role") == role, F.col("start"))).over(after)
        close = (F.col("start") - last_end <= scope) | (next_start - F.col("end") <= scope)
        near = near | ((F.col("role") != role) & F.coalesce(close, F.lit(False)))
    return parts.withColumn("linked", near).filter("linked").drop("linked")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per row of ``docs``: doc_id, certain (spans) and weak (spans of linked weak candidates).

    A null text counts as empty and has no spans.  Rows that repeat an id are
    searched each on their own.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    weak = F.concat(*[find_spans(text, kind, pattern) for kind, pattern, _ in WEAK])
    found = stored(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), certain_spans(text).alias("certain"), weak.alias("weak")),
        "secrets/parts",
    )
    roles = F.create_map(*[x for kind, _, role in CERTAIN + WEAK for x in (F.lit(kind), F.lit(role))])
    kinds = [kind for kind, _, _ in WEAK]
    parts = (
        found.filter(F.size("weak") > 0)
        .select("row", F.inline(F.concat("certain", "weak"))).withColumn("role", roles[F.col("kind")])
    )
    linked = (
        linked_parts(parts, scope).filter(F.col("kind").isin(kinds))
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "value")).alias("linked"))
    )
    return found.join(linked, "row", "left").select(
        "doc_id",
        _ordered(F.col("certain"), [kind for kind, _, _ in CERTAIN]).alias("certain"),
        _ordered(F.coalesce("linked", F.array().cast(SPAN)), kinds).alias("weak"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the certain spans, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    certain = F.col("certain")
    every = _ordered(F.concat("certain", "weak"), [kind for kind, _, _ in CERTAIN + WEAK])
    return found.select(
        "doc_id",
        *[count_kind(certain, kind).alias(f"n_{kind}") for kind, _, _ in CERTAIN],
        F.sha2(joined(certain), 256).alias("base_sha256"),
        joined(every).alias("spans"),
    )
