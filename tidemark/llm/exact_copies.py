"""Exact copies of documents, found by comparing chunk recipes.

Each text is cut where its content says so, so equal passages give equal chunks
wherever they stand.  A chunk becomes a 64-bit identifier, verified over the
whole collection to stand for one content only, and a document becomes the
ordered list of its chunks' identifiers.  Documents are equal when their lists
are.  Only these lists move between executors; a long text is read once and
stays where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stages import one_space, stored, text_slices
from tidemark.sources.tables import read_table

WINDOW = 32
CHUNK_BITS = 12  # a cut every 4 KiB on average
LONGEST_CHUNK = 1 << 16
# One fixed random number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the chunks of each text end.

    A chunk ends where a hash of the last 32 bytes has its top bits zero, at
    the latest after 64 KiB, and at the text's end.  An empty text has no chunk.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    rolled = GEAR[data]
    width = 1
    while width < WINDOW:
        rolled[width:] += rolled[:-width].copy() << np.uint32(width)
        width *= 2
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    ends, begin = [], 0
    for text in texts:
        end = begin + len(text)
        own = cuts[np.searchsorted(cuts, begin + WINDOW) : np.searchsorted(cuts, end)] - begin
        marks = [0, *own.tolist(), len(text)]
        full = [x for a, b in zip(marks, marks[1:], strict=False) for x in (*range(a + LONGEST_CHUNK, b, LONGEST_CHUNK), b)]
        ends.append(full if text else [])
        begin = end
    return ends


def recipes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_sha256 of the text with single spaces, digests of its chunks in order."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            texts = [one_space(t) for t in texts]
            digests = []
            for text, ends in zip(texts, chunk_ends(texts), strict=True):
                view = memoryview(text)
                digests.append([hashlib.sha256(view[a:b]).digest() for a, b in zip([0, *ends], ends, strict=False)])
            whole = [d[0].hex() if len(d) == 1 else hashlib.sha256(t).hexdigest() for d, t in zip(digests, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(whole, pa.string()), pa.array(digests, pa.list_(pa.binary()))], ["doc_id", "text_sha256", "digests"]
            )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, text_sha256 string, digests array<binary>")


def find_exact_copies(docs: DataFrame, id_digits: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    is replaced by one space; a null text counts as empty.  The smallest doc_id
    of a group stays.  Rows that repeat an id stay or go together.  A row with a
    null id stays only if no equal text has an id.  An empty table gives no rows.

    ``id_digits`` is the length of a chunk's identifier in hexadecimal digits of
    its digest.  If any identifier stands for two contents, whole digests are
    compared instead.
    """
    found = stored(recipes(docs), "exact-copies/recipes")

    def identifier(digest):
        return F.conv(F.substring(F.hex(digest), 1, id_digits), 16, -10).cast("long")

    clashes = (
        found.select(F.explode("digests").alias("digest"))
        .groupBy(identifier(F.col("digest")).alias("id"))
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        .filter("low <> high")
    )
    recipe = F.col("digests") if clashes.limit(1).count() else F.transform("digests", identifier)
    listed = found.withColumn("recipe", recipe)
    groups = stored(
        listed.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1"),
        "exact-copies/groups",
    )
    return listed.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; see ``find_exact_copies``."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
