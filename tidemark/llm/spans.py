"""Spans of regular-expression matches as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind: string, start: long, end: long, value: string>>"
BLOCK = 64  # matches whose positions are summed together
PIECE = 512  # characters


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _added(pairs: Column, kind: str, at: Column) -> Column:
    """The spans of a block of ``pairs`` that starts at ``at``."""
    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans")), add, lambda done: done["spans"])


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches, leftmost first and without overlap, with code-point positions (end exclusive).

    The positions follow from the lengths of the matches and of the text between
    them.  They are summed by blocks of matches, then within each block, as an array
    that grows by one element is copied each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["value"]))

    def starts(blocks: Column) -> Column:
        first = F.array(F.lit(0).cast("long"))
        return F.aggregate(blocks, first, lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + length(block))))

    def by_block(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda i: F.slice(pairs, i, BLOCK))
        return named(blocks, lambda b: F.flatten(F.zip_with(b, F.slice(starts(b), 1, F.size(b)), lambda block, at: _added(block, kind, at))))

    # The text after the last match pairs with no value.
    matched = named(F.slice(pairs, 1, F.size(pairs) - 1), by_block)
    return F.when(text.rlike(pattern), matched).otherwise(F.array().cast(SPAN))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def outermost(spans: Column) -> Column:
    """The spans by start, without those that begin inside the one before, as structs of start, end, kind and value."""
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))
    )
    return named(F.array_sort(keyed), lambda o: F.filter(o, lambda s, i: (i == 0) | (s["start"] >= F.get(o, i - 1)["end"])))


def pieces_of(text: Column) -> Column:
    """``text`` in pieces of ``PIECE`` characters, from which ``part`` reads without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def part(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end``; empty if ``end`` comes first."""
    first = F.floor(start / PIECE)
    near = F.array_join(F.slice(pieces, (first + 1).cast("int"), (F.floor(F.greatest(start, end) / PIECE) - first + 1).cast("int")), "")
    return F.substring(near, (start - first * PIECE + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """``text`` with ``by(span)`` in place of each span; spans that begin inside another are left out."""
    def join(o: Column, pieces: Column) -> Column:
        kept = F.transform(o, lambda s, i: F.concat(part(pieces, F.when(i == 0, 0).otherwise(F.get(o, i - 1)["end"]), s["start"]), by(s)))
        rest = part(pieces, F.element_at(o, -1)["end"], F.length(text).cast("long"))
        return F.concat(F.array_join(kept, ""), rest)

    return F.when(F.size(spans) > 0, named(outermost(spans), lambda o: named(pieces_of(text), lambda pieces: join(o, pieces)))).otherwise(text)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets."""
    return replaced(text, spans, lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">")))
