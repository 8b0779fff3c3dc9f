"""Column expressions over log-line text.

All helpers are native Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a line: space, tab, CR, LF, FF, VT.
_EDGE_WHITESPACE = " \t\r\n\f\u000b"

# The default clean-up applied to a level token: a '[' right before a word
# character and a ']' right after one, so '[INFO]' becomes 'INFO'.
LEVEL_CLEANUP_PATTERN = r"\[\b|\b\]"

# Levels a response line may carry and still count as a served (non-failed)
# response; lines mentioning them are excluded from the failure series.
DEFAULT_ACCEPTED_LEVELS = ("DEBUG", "INFO", "WARNING")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Remove leading and trailing whitespace; inner whitespace is kept."""
    return F.btrim(_col(line), F.lit(_EDGE_WHITESPACE))


def strip_line_end(line: Column | str) -> Column:
    """Remove trailing whitespace; the indentation is kept."""
    return F.rtrim(_col(line), F.lit(_EDGE_WHITESPACE))


def tokenize(stripped: Column | str, count: int = 5) -> Column:
    """The first ``count`` whitespace-separated tokens of a stripped line.

    The split is limited to ``count + 1`` pieces so that a 13 KB payload line
    is not cut into thousands of tokens only to keep five.
    """
    parts = F.split(_col(stripped), r"\s+", count + 1)
    return F.slice(parts, 1, count)


def token_at(stripped: Column | str, position: int) -> Column:
    """Zero-based whitespace token of a stripped line; NULL when missing."""
    parts = F.split(_col(stripped), r"\s+", position + 2)
    return F.get(parts, position)


def scrub_token(token: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and ``_/:+,-.``."""
    return F.regexp_replace(_col(token), r"[^A-Za-z0-9_/:+,\-.]", "")


def extract_level(
    stripped: Column | str,
    position: int = 2,
    cleanup_pattern: str = LEVEL_CLEANUP_PATTERN,
) -> Column:
    """The level token at ``position`` with the clean-up pattern deleted."""
    return F.regexp_replace(token_at(stripped, position), cleanup_pattern, "")


def level_accepted(level: Column, accept: tuple[str, ...] | list[str]) -> Column:
    """True when the level is one of ``accept`` (exact, case-sensitive).

    An empty list accepts every non-null level; a NULL level is never accepted.
    """
    if not accept:
        return level.isNotNull()
    return F.coalesce(level.isin(list(accept)), F.lit(False))


def _is_plain(keyword: str) -> bool:
    return not any(ch in keyword for ch in r".^$*+?()[]{}|\\")


def mentions_any(text: Column | str, keywords: tuple[str, ...] | list[str]) -> Column:
    """True when the text contains any keyword (a regex) anywhere.

    Plain words compile to ``contains`` tests, which run on the UTF-8 bytes
    without a regex engine; anything with regex syntax becomes one fused
    alternation.  NULL text gives NULL, so callers decide how to treat it.
    """
    text = _col(text)
    if all(_is_plain(k) for k in keywords):
        test = None
        for k in keywords:
            t = text.contains(k)
            test = t if test is None else (test | t)
        return test
    return text.rlike("|".join(f"(?:{k})" for k in keywords))


def preview(text: Column | str, limit: int = 100) -> Column:
    """Text longer than ``limit`` becomes its first ``limit - 2`` characters and '...'."""
    text = _col(text)
    return F.when(
        F.char_length(text) > limit,
        F.concat(F.substring(text, 1, limit - 2), F.lit("...")),
    ).otherwise(text)


def stream_label(topic: Column | str) -> Column:
    """The part of a topic after its last hyphen: 'prod-requests' gives 'requests'."""
    return F.substring_index(_col(topic), "-", -1)


def request_target(line: Column | str) -> Column:
    """The second space-separated word of the first double-quoted request.

    NULL when the line has no quoted request or that word does not start with
    '/', e.g. a '"-"' request or escaped TLS bytes.
    """
    quoted = F.regexp_extract(_col(line), r'^[^"]*"([^"]*)"', 1)
    target = F.get(F.split(quoted, " ", 3), 1)
    return F.when(target.startswith("/"), target)


def split_target(target: Column) -> tuple[Column, Column]:
    """Split '/page?param' into (page, param); an empty page is 'index'.

    The param is the text after the first '?', or '' when there is none.
    Case and percent-escapes are kept as written.
    """
    rest = F.substring(target, 2, 1 << 30)
    cut = F.instr(rest, "?")
    page = F.when(cut > 0, F.substring_index(rest, "?", 1)).otherwise(rest)
    page = F.when(page == "", F.lit("index")).otherwise(page)
    param = F.when(cut > 0, rest.substr(cut + 1, F.lit(1 << 30))).otherwise(F.lit(""))
    return (
        F.when(target.isNotNull(), page),
        F.when(target.isNotNull(), param),
    )


def app_page(stripped: Column | str) -> Column:
    """The page of an application line: its fourth token without the final ':'; NULL when it has none."""
    token = token_at(stripped, 3)
    return F.when(token.endswith(":"), F.regexp_replace(token, ":$", ""))
