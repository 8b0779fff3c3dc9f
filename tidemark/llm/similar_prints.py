"""Near copies of documents by SimHash fingerprints that differ in few bits.

Every bit of a fingerprint is the majority of that bit over the hashes of the
text's four-word shingles.  Fingerprints within the radius agree on some of the
blocks that the bits are cut into, so only those that do are compared.  The
comparison is bit-sliced: bit k of 64 fingerprints lies in one word, carry-save
counters add up 64 distances at a time, and a word is abandoned once all its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.stages import WHITE_SPACE, stored, text_slices
from tidemark.sources.tables import broadcast_if_small, read_table

WORDS = 4
SEED = 42
RADIUS = 4
# Blocks that must agree: two, and more in tables so large that evenly spread fingerprints would form larger groups.
LEAST_BLOCKS, MOST_BLOCKS = 2, 4
USUAL_GROUP = 256
LARGE_GROUP = 1 << 13  # larger groups are cut into parts, and each two parts compared in a task of their own
SLICE = 1 << 17  # fingerprints compared at a time
TEXT_BYTES = 1 << 20  # whose shingles are hashed at a time
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
PLANES_AT_A_TIME = 8


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """SimHash of each text; zero for a text without words.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    of fewer than four words has one shingle of them all.
    """
    hashes: list[int] = []
    counts = []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.translate(WHITE_SPACE).lower().split()
        line = b" ".join(words)
        if len(words) > WORDS:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = [0, *(ends[: -WORDS] + 1).tolist()]
            hashes += [digest(line[a:b], SEED) for a, b in zip(starts, ends[WORDS - 1 :].tolist(), strict=True)]
        elif words:
            hashes.append(digest(line, SEED))
        counts.append(max(len(words) - WORDS + 1, min(len(words), 1)))
    found = np.zeros(len(texts), np.uint64)
    size = np.array(counts)
    full = np.flatnonzero(size)
    if len(full):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.add.reduceat(bits, np.cumsum(size[full]) - size[full], axis=0, dtype=np.int64)
        found[full] = np.packbits(2 * sums > size[full][:, None], axis=1).view(np.uint64)[:, 0]
    return found


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its fingerprint as a long."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([ids, pa.array(fingerprints(texts).view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, print long")


def _vertical(prints: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all fingerprints, 64 in a word, followed by an empty word."""
    lanes = np.zeros(-(-len(prints) // 64) * 64 + 64, np.uint64)
    lanes[: len(prints)] = prints
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _near(planes: np.ndarray, moved: np.ndarray, words: np.ndarray, ahead: int, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, lanes) in which a fingerprint and the one it meets differ in at most RADIUS (4) bits."""
    ones, twos, fours = (np.zeros(len(words), np.uint64) for _ in range(3))
    over = skipped
    for low in range(0, 64, PLANES_AT_A_TIME):
        differ = planes[low : low + PLANES_AT_A_TIME, words] ^ moved[low : low + PLANES_AT_A_TIME, words + ahead]
        for bit in differ:
            carry = ones & bit
            ones ^= bit
            bit = twos & carry
            twos ^= carry
            over |= fours & bit
            fours ^= bit
        far = over | (fours & (ones | twos))
        open_ = np.flatnonzero(far != FULL)
        if len(open_) < len(words):
            words, ones, twos, fours, over, far = (x[open_] for x in (words, ones, twos, fours, over, far))
        if not len(words):
            break
    return words, ~far


def spanning_links(groups: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group that join all of the group's that are linked.

    ``groups`` is sorted.  Pairs that earlier links have joined aren't compared any more.
    """
    size = len(groups)
    ends = np.searchsorted(groups, groups, side="right")
    lanes = -(-size // 64) * 64
    following = np.zeros(lanes, np.int64)  # how many members of its group come after a fingerprint
    following[:size] = ends - np.arange(size) - 1
    furthest = following.reshape(-1, 64).max(axis=1)
    label = np.arange(lanes + 64 + int(following.max(initial=0)))
    planes = _vertical(prints)
    for shift in range(min(64, int(furthest.max(initial=0)) + 1)):
        moved = planes
        if shift:
            moved = planes >> np.uint64(shift)
            moved[:, :-1] |= planes[:, 1:] << np.uint64(64 - shift)
        for distance in range(shift or 64, int(furthest.max()) + 1, 64):
            words = np.flatnonzero(furthest >= distance)
            places = words[:, None] * 64 + np.arange(64)
            skipped = (following[places] < distance) | (label[places] == label[places + distance])
            skipped = np.packbits(skipped, axis=1, bitorder="little").view(np.uint64)[:, 0]
            words, near = _near(planes, moved, words, distance // 64, skipped)
            if len(words):
                row, lane = np.nonzero(np.unpackbits(near[:, None].view(np.uint8), axis=1, bitorder="little"))
                left = words[row] * 64 + lane
                right = left + distance
                while len(left):
                    a, b = label[left], label[right]
                    above = np.arange(len(label))
                    np.minimum.at(above, np.maximum(a, b), np.minimum(a, b))
                    while (above != above[above]).any():
                        above = above[above]
                    label = above[label]
                    apart = label[left] != label[right]
                    left, right = left[apart], right[apart]
    joined = np.flatnonzero(label[:size] != np.arange(size))
    return prints[label[joined]], prints[joined]


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of whole groups; rows come sorted by group."""
    groups, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(count: int) -> pa.RecordBatch:
        pair = np.stack(spanning_links(groups[:count], prints[:count])).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pair.min(axis=0)), pa.array(pair.max(axis=0))], ["low", "high"])

    for batch in batches:
        groups = np.concatenate([groups, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(groups, groups[-1])) if len(groups) > SLICE else 0
        if whole:
            yield links(whole)
            groups, prints = groups[whole:], prints[whole:]
    if len(groups):
        yield links(len(groups))


def print_links(prints: DataFrame, usual_group: int = USUAL_GROUP, large_group: int = LARGE_GROUP) -> DataFrame:
    """Links (low, high) that join all fingerprints reachable over at most RADIUS differing bits.

    ``prints`` has different fingerprints in column print.  Of RADIUS + e blocks
    at least e agree in a pair within the radius, so each choice of e blocks
    gives a group; e follows from the number of fingerprints.
    """
    count = prints.count()
    equal = LEAST_BLOCKS
    while equal < MOST_BLOCKS and count > usual_group << (64 * equal // (RADIUS + equal)):
        equal += 1
    edges = np.linspace(0, 64, RADIUS + equal + 1).astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.array(sum(chosen), np.uint64).view(np.int64)) for chosen in combinations(blocks, equal)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    large = stored(keyed.groupBy("key").count().filter(F.col("count") > large_group), "prints/large")
    parts = F.coalesce(F.ceil(F.col("count") / large_group), F.lit(1))
    own = F.pmod(F.xxhash64("print"), "parts")
    grouped = (
        keyed.join(broadcast_if_small(large), "key", "left")
        .select("print", "key", parts.alias("parts"))
        .select("print", "key", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .filter("parts = 1 or own <> other")
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "print")
    )
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_link, "low long, high long")


def find_similar_prints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint in hexadecimal digits, component_id.

    component_id is the smallest doc_id that is reachable over fingerprints
    differing in at most four bits.  Null and empty texts have the fingerprint
    zero and are linked like any other.  Rows that repeat an id each have a row.
    A component whose ids are all null has none.  Other columns are ignored, and
    an empty table gives no rows.
    """
    found = stored(document_fingerprints(docs), "prints/documents")
    nodes = stored(found.groupBy("print").agg(F.min("doc_id").alias("id")), "prints/nodes")
    reached = connected_components(print_links(nodes)).distinct()
    placed = stored(nodes.join(reached.withColumnRenamed("id", "print"), "print", "left").withColumn("component", F.coalesce("component", "print")), "prints/components")
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(placed.join(least, "component").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def similar_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents; see ``find_similar_prints``."""
    return find_similar_prints(read_table(spark, tables_dir, "documents"))
