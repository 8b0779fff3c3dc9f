"""Packing of tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence is first filled greedily, each time with the longest
piece that fits.  If a gap remains, its smallest piece makes room for two
unpacked ones that together fill the larger gap more tightly.

Pieces are dealt to shards by a hash, and each shard is packed on its own.  A
shard has about ``SHARD_PIECES`` pieces however large the collection is, and
leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stages import stored
from tidemark.llm.tokens import share_vocabulary, worker_encoder
from tidemark.sources.tables import read_table

SEQUENCE = 1024
END_OF_DOCUMENT = 2
SHARD_PIECES = 40_000


def pieces(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its text's ids and an end mark.  One longer than ``length`` is
    cut so that all pieces but the first are full.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            for offset in range(0, len(batch), 500):
                part = batch.slice(offset, 500)
                rows, source = [], []
                for i, text in enumerate(part.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    total = len(ids) // 4
                    start = 0
                    for number in range(-(-total // length)):
                        stop = start + ((total - 1) % length + 1 if number == 0 else length)
                        own = ids[4 * start : 4 * stop]
                        rows.append((number, start, stop - start, zlib.crc32(own), own if with_ids else None))
                        source.append(i)
                        start = stop
                number, start, size, crc, own = zip(*rows, strict=True)
                columns = [
                    part.column(0).take(pa.array(source)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()), pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, np.int32) for x in own], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no length may exceed ``size``."""
    by_length = np.argsort(lengths, kind="stable")
    last = np.searchsorted(lengths[by_length], np.arange(size + 1), side="right").tolist()
    left = np.bincount(lengths, minlength=size + 1).tolist()
    present = sum(1 << n for n, count in enumerate(left) if count)

    def longest(room: int) -> int:
        """The longest unpacked length up to ``room``, 0 if there is none."""
        return max((present & ((1 << (room + 1)) - 1)).bit_length() - 1, 0)

    def take(length: int) -> None:
        nonlocal present
        left[length] -= 1
        if not left[length]:
            present ^= 1 << length

    def put_back(length: int) -> None:
        nonlocal present
        left[length] += 1
        present |= 1 << length

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while present:
        chosen, gap = [], size
        while gap and (length := longest(gap)):
            chosen.append(length)
            take(length)
            gap -= length
        while gap:
            smallest = chosen[-1]
            room, best = gap + smallest, (smallest, 0, 0)
            first = longest(room - 1)
            while first and 2 * first >= best[0]:
                take(first)
                second = longest(min(room - first, first))
                put_back(first)
                if second and first + second > best[0]:
                    best = (first + second, first, second)
                    if best[0] == room:
                        break
                first = longest(first - 1)
            if not best[1]:
                break
            put_back(smallest)
            take(best[1])
            take(best[2])
            chosen = sorted([*chosen[:-1], *best[1:]], reverse=True)
            gap = room - best[0]
        place = 0
        for length in chosen:
            last[length] -= 1
            piece = by_length[last[length]]
            sequence[piece], offset[piece] = number, place
            place += length
        number += 1
    return sequence, offset


def pack(parts: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``parts`` (doc_id, piece, length and any others) with sequence_id and offset."""
    parts = stored(parts, "packing/pieces")
    shards = -(-parts.count() // SHARD_PIECES)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable").drop(columns="shard")
        sequence, offset = best_two_fit(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(shards, 1)))
    return parts.withColumn("shard", shard).groupBy("shard").applyInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null text counts as empty and gives its end mark alone.  Rows that repeat
    an id are packed each on their own.  An empty table gives no rows.
    """
    return pack(pieces(docs, vocabulary, length), length)


def training_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids."""
    placed = pack(pieces(docs, vocabulary, length, with_ids=True), length)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; see ``pack_documents``."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
