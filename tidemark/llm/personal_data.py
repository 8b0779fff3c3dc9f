"""Personal data in texts, and the terms that give it away.

Addresses, numbers and the like are found by their form.  Other words can reveal
the same person: a name that stands beside one phone number wherever it occurs
says as much as the number.  Co-occurrence over the whole collection measures
this.  For each term near such data it compares how often the term stands near
one address or number with how often both occur at all.  Terms whose disclosure,
in bits, passes a threshold are reported wherever they occur, also in texts
without such data, and can be generalised with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import SPAN, count_kind, find_spans, joined, masked, named, outermost, part, pieces_of, replaced
from tidemark.llm.stages import stored
from tidemark.sources.tables import read_table

# Each pattern starts only where a longer match cannot: long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

NEAR = 40  # characters on each side in which a term counts as near
LONGEST = 40  # letters of a term
TERM = rf"(?<![\p{{L}}\p{{M}}])[\p{{L}}\p{{M}}]{{3,{LONGEST}}}(?![\p{{L}}\p{{M}}])"
LEAST_TEXTS = 3
LEAST_SHARE = 0.5  # of a term's texts, those in which it stands near personal data
LEAST_BITS = 3.0


def luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of those before it."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def direct_spans(text: Column) -> Column:
    """Spans of addresses, cards and phone numbers that pass their tests, by kind and start."""
    def digits(s: Column) -> Column:
        return F.regexp_replace(s["value"], "[^0-9]", "")

    valid = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return F.concat(
        find_spans(text, "email", EMAIL),
        F.filter(find_spans(text, "ip", ADDRESS), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(valid))),
        F.filter(find_spans(text, "card", CARD), lambda s: luhn(digits(s))),
        F.filter(find_spans(text, "phone", PHONE), lambda s: F.length(digits(s)).between(9, 15)),
    )


def _terms_near(text: Column, spans: Column) -> Column:
    """The terms near each span, in lower case (value), with the span's own value (entity).

    A term is near if any of its letters stands within ``NEAR`` characters.  It is
    read whole, and only up to the next span on that side.
    """
    reach = NEAR + LONGEST + 1

    def terms(piece: Column, near: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(find_spans(piece, "term", TERM), near), lambda t: F.lower(t["value"]))

    def beside(o: Column, pieces: Column) -> Callable[[Column, Column], Column]:
        def pair(s: Column, i: Column) -> Column:
            start = F.greatest(s["start"] - reach, F.when(i == 0, 0).otherwise(F.get(o, i - 1)["end"]))
            end = F.least(s["end"] + reach, F.get(o, i + 1)["start"])
            before = named(part(pieces, start, s["start"]), lambda p: terms(p, lambda t: t["end"] > F.length(p) - NEAR))
            after = named(part(pieces, s["end"], end), lambda p: terms(p, lambda t: t["start"] < NEAR))
            return F.transform(F.concat(before, after), lambda t: F.struct(t.alias("value"), s["value"].alias("entity")))

        return pair

    found = named(outermost(spans), lambda o: named(pieces_of(text), lambda pieces: F.flatten(F.transform(o, beside(o, pieces)))))
    return F.array_distinct(found)


def _words(text: Column) -> Column:
    """The different terms of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def revealing_terms(near: DataFrame, entities: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms whose disclosure passes the thresholds: value, bits.

    ``near`` has the terms near personal data with that data (row, value,
    entity), ``entities`` all such data (row, entity), and ``texts`` all texts
    (text).  Disclosure is the largest pointwise mutual information of the term
    and one entity: log2 of P(term near entity) / (P(term) * P(entity)).
    """
    beside = near.select("row", "value").distinct().groupBy("value").agg(F.count("*").alias("beside")).filter(F.col("beside") >= LEAST_TEXTS)
    held = texts.select(F.explode(_words(F.col("text"))).alias("value")).groupBy("value").agg(F.count("*").alias("held"))
    together = near.select("row", "value", "entity").distinct().groupBy("value", "entity").agg(F.count("*").alias("together"))
    known = entities.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("known"))
    closest = together.join(known, "entity").groupBy("value").agg(F.max(F.col("together") / F.col("known")).alias("closest"))
    share = F.least(F.lit(1.0), F.col("beside") / F.col("held"))
    return (
        beside.join(held, "value").join(closest, "value")
        .select("value", share.alias("share"), F.log2(F.col("closest") * texts.count() / F.col("held")).alias("bits"))
        .filter((F.col("share") >= LEAST_SHARE) & (F.col("bits") >= LEAST_BITS)).select("value", "bits")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, direct (spans by form) and revealing (spans of terms that disclose it).

    Revealing terms are reported at each place outside the direct spans.  A null
    text counts as empty and has no spans.  Rows that repeat an id are searched
    each on their own.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    located = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), direct_spans(text).alias("direct"))
    terms = F.when(F.size("direct") > 0, _terms_near(F.col("text"), F.col("direct"))).otherwise(F.array())
    found = stored(located.select("doc_id", "row", "text", "direct", terms.alias("near")), "personal-data/spans")
    near = found.filter(F.size("near") > 0).select("row", F.inline("near"))
    entities = found.select("row", F.explode("direct.value").alias("entity"))
    revealing = stored(revealing_terms(near, entities, found.select("text")).select("value"), "personal-data/terms")
    holding = found.select("row", F.explode(_words(F.col("text"))).alias("value")).join(revealing, "value").select("row").distinct()
    # Direct spans are blanked, so that positions stay and no term is found inside them.
    blanked = replaced(F.col("text"), F.col("direct"), lambda s: F.repeat(F.lit(" "), (s["end"] - s["start"]).cast("int")))
    placed = (
        found.join(holding, "row", "left_semi").select("row", F.inline(find_spans(blanked, "term", TERM)))
        .withColumn("value", F.lower("value")).join(revealing, "value", "left_semi")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "value"))).alias("placed"))
    )
    terms = F.transform("placed", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select("doc_id", "row", "direct").join(placed, "row", "left").select(
        "doc_id", "direct", F.coalesce(terms, F.array().cast(SPAN)).alias("revealing")
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms in the text replaced by their kind, such as ``<email>``.

    ``doc_id`` must identify the rows.
    """
    found = find_personal_data(docs).select(F.col("doc_id").alias("_id"), F.concat("direct", "revealing").alias("_spans"))
    text = F.when(F.size("_spans") > 0, masked(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    return docs.join(found, F.col("doc_id") == F.col("_id"), "left").withColumn("text", text).select(*docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans found by form, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("direct"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(F.col("direct")), 256).alias("base_sha256"),
        joined(F.concat("direct", "revealing")).alias("spans"),
    )
