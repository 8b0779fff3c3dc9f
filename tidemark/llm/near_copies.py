"""Near copies of documents, by a chosen-path similarity join.

A document is the set of its five-word shingles.  Each of several independent
trees sends it down paths chosen by minwise tokens of its set: similar sets
agree on most tokens, so they stay together, while others part.  A node with few
documents is compared exhaustively.  A larger one branches again by a further
token, after its documents have been compared with one of them, which links a
dense group without comparing all its pairs.  Nodes that are still large after
the last branching are compared in full, except for documents that are linked
already.  Candidates are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.stages import WHITE_SPACE, stored, text_slices
from tidemark.sources.tables import read_table

WORDS = 5
SIMILARITY = 75  # per cent of the union
TOKENS = 64
TREES = 16
# Every level parts some pairs at the threshold.  After two, all trees miss about
# 3 of 100,000 such pairs; after three, 100, and after six, 7,000.
DEPTH = 2
SMALL_NODE = 32
# Equal tokens that a pair must show before its full sets are compared: pairs at
# the threshold show 48 on average and fewer than 32 about once in 100,000 times.
LEAST_EQUAL_TOKENS = 32
# Documents similar to the same third one share half of their union or more, so
# one outside a component that belongs to it shows 32 equal tokens on average
# with each of the members it met.
LEAST_EQUAL_OUTSIDE = 28
BLOCK_BYTES = 1 << 20  # of full sets that are compared with as many others in one task
SHINGLE_BYTES = 5  # of each hash in a full set that travels: two of 10,000 shingles agree by chance once in 10,000 sets
FILTER_WORDS = 1 << 18  # of 64 bits

_random = np.random.default_rng(10)
MULTIPLIERS = _random.integers(0, 1 << 32, (2, TOKENS), dtype=np.uint32) | np.uint32(1)
BASE = 0x9E3779B97F4A7C15 | 1
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse modulo 2**64."""
    size = max(1 << 16, 1 << n.bit_length())
    if size not in _tables:
        _tables.clear()
        up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _tables[size] = np.cumprod(up), np.cumprod(down)
    return _tables[size]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the different five-word shingles of each text.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    with fewer words has one shingle of them all, one without words has none.
    """
    joined = b" ".join([b"", *[t.translate(WHITE_SPACE).lower() for t in texts], b""])
    data = np.frombuffer(joined, np.uint8)
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    edges = np.flatnonzero(np.diff((data != 32).view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    words = _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    runs = words.copy()
    for k in range(1, WORDS):
        runs[:-k] = _mixed(runs[:-k] + np.uint64(k)) + words[k:]
    runs = _mixed(runs)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    lasts = np.searchsorted(starts, text_ends + 1)
    firsts = np.concatenate([[0], lasts[:-1]]) if len(texts) else lasts
    sets = []
    for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        elif b > a:
            digest = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(digest, np.uint64))
        else:
            sets.append(words[:0])
    return sets


def _minwise(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, TOKENS) minwise tokens of sets that are not empty."""
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    values = np.concatenate(sets)
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(lengths) - lengths
    return np.stack([np.minimum.reduceat(low * a + high * b, first) for a, b in MULTIPLIERS.T], axis=1)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, a key equal for equal sets (null: empty), minwise tokens, and a byte of each."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            tokens: list = [None] * len(sets)
            brief: list = [None] * len(sets)
            if full:
                found = _minwise([sets[i] for i in full])
                for i, row, short in zip(full, found.view(np.int32), (found >> np.uint32(7)).astype(np.uint8), strict=True):
                    tokens[i], brief[i] = row, short.tobytes()
            keys = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.list_(pa.int32())), pa.array(brief, pa.binary())],
                ["doc_id", "n_shingles", "key", "tokens", "brief"],
            )

    schema = f"doc_id {id_type}, n_shingles long, key binary, tokens array<int>, brief binary"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _once_per_id(rows: DataFrame, values: DataFrame) -> DataFrame:
    """``rows`` (id, ...) with the columns of ``values`` (id, ...), which are fetched once for each id.

    A document stands in many nodes, and in most of them if it has many near
    copies.  Its rows are gathered first, so that the join makes one row for it.
    """
    others = [c for c in rows.columns if c != "id"]
    gathered = rows.groupBy("id").agg(F.collect_list(F.struct(*others)).alias("_rows"))
    return gathered.join(values, "id").withColumn("_row", F.explode("_rows")).select("id", "_row.*", *[c for c in values.columns if c != "id"])


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (low, high) of ids that meet in a node of some tree; ``sets`` has id and tokens.

    Also the members (node, id) of the nodes that are large at the last level,
    of which the pairs hold those with the leader only.

    Few documents go below the first level.  Their tokens are fetched once, and
    give the rest of their path.
    """
    members = sets.select("id", F.posexplode(F.slice("tokens", 1, TREES))).select("id", F.xxhash64("pos", "col").alias("node"))
    found = []
    for depth in range(1, DEPTH + 1):
        sizes = stored(
            members.groupBy("node")
            .agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("id", "node"), "id")).getField("id").alias("leader"))
            .filter("size > 1"),
            "near-copies/nodes",
        )
        placed = stored(members.join(sizes, "node"), "near-copies/members")
        small = placed.filter(F.col("size") <= SMALL_NODE).select("node", "id")
        found.append(
            small.alias("a").join(small.alias("b"), "node").filter("a.id < b.id").select(F.col("a.id").alias("low"), F.col("b.id").alias("high"))
        )
        large = placed.filter(F.col("size") > SMALL_NODE)
        if large.limit(1).count() == 0:
            break
        found.append(
            large.filter("id <> leader").select(F.least("id", "leader").alias("low"), F.greatest("id", "leader").alias("high"))
        )
        if depth == 1:
            paths = _once_per_id(large.select("id", "node"), sets)
            for level in range(2, DEPTH + 1):
                above = "node" if level == 2 else f"node_{level - 1}"
                token = F.pmod(F.xxhash64(above), F.lit(TOKENS)).cast("int")
                paths = paths.withColumn(f"node_{level}", F.xxhash64(above, F.col("tokens")[token]))
            large = stored(paths.drop("tokens"), "near-copies/paths")
        below = [c for c in large.columns if c.startswith("node_")]
        if below:
            members = large.select("id", F.col(below[0]).alias("node"), *below[1:])
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct(), large.select("node", "id")


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the column of ``values`` (id, column) for both ids, as left and right."""
    left = values.select(F.col("id").alias("low"), F.col(column).alias("left"))
    right = values.select(F.col("id").alias("high"), F.col(column).alias("right"))
    return pairs.join(left, "low").join(right, "high")


def _compared(pairs: DataFrame, values: DataFrame, column: str, measure: Callable[[np.ndarray, np.ndarray], int]) -> DataFrame:
    """``pairs`` (low, high) with what ``measure`` says about their values, as bytes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("left"), batch.column("right"), strict=True)
            found = [measure(*(np.frombuffer(x.as_buffer(), np.uint8) for x in pair)) for pair in sides]
            yield pa.RecordBatch.from_arrays([batch.column("low"), batch.column("high"), pa.array(found, pa.int32())], ["low", "high", "equal"])

    both = _with_both(pairs, values, column).select("low", "high", "left", "right")
    id_type = pairs.schema["low"].dataType.simpleString()
    return both.mapInArrow(compare, f"low {id_type}, high {id_type}, equal int")


def _equal_tokens(a: np.ndarray, b: np.ndarray) -> int:
    return np.count_nonzero(a == b)


def _hashes(side: np.ndarray) -> np.ndarray:
    """The hashes of full sets, from the bytes that travel."""
    values = np.zeros((len(side) // SHINGLE_BYTES, 8), np.uint8)
    values[:, :SHINGLE_BYTES] = side.reshape(-1, SHINGLE_BYTES)
    return values.view(np.uint64).ravel()


def _similar(a: np.ndarray, b: np.ndarray) -> int:
    """Whether two full sets share enough of their union."""
    total = (len(a) + len(b)) // SHINGLE_BYTES
    together = np.sort(np.concatenate([_hashes(a), _hashes(b)]), kind="stable")
    common = np.count_nonzero(together[1:] == together[:-1])
    return int(100 * common >= SIMILARITY * (total - common))


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets (id, shingles) of the documents in ``ids`` (id), and of a few others.

    The texts are filtered where they are read, by a bitmap of the hashed ids.
    Its size is fixed, so it can be broadcast; with very many ids it lets more
    documents through, and the result is the same.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def place(doc_id: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(doc_id)
        return F.pmod(hashed, F.lit(FILTER_WORDS)).cast("int"), F.pmod(F.shiftright(hashed, 40), F.lit(64)).cast("int")

    word, bit = place("id")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    word, bit = place("doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(bitmap), word == F.col("word")).filter(F.getbit("bits", bit) == 1)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, part in text_slices(batches):
            sets = [s.view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes() for s in shingle_sets(part)]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(sets, pa.binary())], ["id", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(collect, f"id {id_type}, shingles binary")


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """``pairs`` (low, high, ...) in different components, with these as of_low and of_high."""
    return (
        pairs.join(found.select(F.col("id").alias("low"), F.col("component").alias("of_low")), "low", "left")
        .join(found.select(F.col("id").alias("high"), F.col("component").alias("of_high")), "high", "left")
        .withColumns({"of_low": F.coalesce("of_low", "low"), "of_high": F.coalesce("of_high", "high")})
        .filter("of_low <> of_high")
    )


def links_between(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (low, high) of the rows marked ``outer`` with the others; ``rows`` has id, outer and shingles.

    The others' shingles are sorted once, and each outer set looks up its own.
    An id may stand on both sides; it is not linked to itself.
    """
    outer = rows["outer"].to_numpy(bool)
    ids, others = rows["id"].to_numpy()[outer], rows["id"].to_numpy()[~outer]
    inner = rows["shingles"][~outer]
    lengths = inner.map(len).to_numpy(np.int64) // SHINGLE_BYTES
    values = _hashes(np.frombuffer(b"".join(inner), np.uint8))
    order = np.argsort(values)
    values, owner = values[order], np.repeat(np.arange(len(others)), lengths)[order]
    low, high = [ids[:0]], [ids[:0]]
    for one, shingles in zip(ids, rows["shingles"][outer], strict=True):
        own = _hashes(np.frombuffer(shingles, np.uint8))
        first, last = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        found = last - first
        places = np.arange(found.sum()) + np.repeat(first - (np.cumsum(found) - found), found)
        common = np.bincount(owner[places], minlength=len(others))
        linked = others[(100 * common >= SIMILARITY * (len(own) + lengths - common)) & (others != one)]
        low.append(np.minimum(linked, one))
        high.append(np.maximum(linked, one))
    return pd.DataFrame({"low": np.concatenate(low), "high": np.concatenate(high)})


def _links_in_groups(sides: DataFrame, full: DataFrame) -> DataFrame:
    """Links of the rows of ``sides`` (group, id, outer) marked ``outer`` with the others of their group.

    Both sides are dealt to blocks of bounded size, and each block of one side
    meets each of the other, so full sets travel once a block, not once a pair.
    """
    sides = stored(_once_per_id(sides, full), "near-copies/around")

    def blocks(outer: bool) -> Column:
        size = F.sum(F.when(F.col("outer") == outer, F.octet_length("shingles")))
        return F.ceil(size / BLOCK_BYTES)

    counted = sides.groupBy("group").agg(blocks(True).alias("outer_blocks"), blocks(False).alias("inner_blocks"))

    own = F.when(F.col("outer"), F.col("outer_blocks")).otherwise(F.col("inner_blocks"))
    others = F.when(F.col("outer"), F.col("inner_blocks")).otherwise(F.col("outer_blocks"))
    dealt = (
        sides.join(counted, "group")
        .withColumn("own", F.pmod(F.xxhash64("id"), own))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
        .withColumn("outer_block", F.when(F.col("outer"), F.col("own")).otherwise(F.col("other")))
        .withColumn("inner_block", F.when(F.col("outer"), F.col("other")).otherwise(F.col("own")))
        .select("group", "outer_block", "inner_block", "id", "outer", "shingles")
    )
    id_type = sides.schema["id"].dataType.simpleString()
    return dealt.groupBy("group", "outer_block", "inner_block").applyInPandas(links_between, f"low {id_type}, high {id_type}")


def _around_large(near: DataFrame, found: DataFrame, full: DataFrame) -> DataFrame:
    """Links of documents just outside a large component with its members.

    In a large component a document may resemble a few members only, and none of
    those it was compared with.  It then still shares about half with others.
    """
    large = found.groupBy("component").agg(F.count("*").alias("size")).filter(F.col("size") > SMALL_NODE).select("component")
    outside = _apart(near, found)
    outside = outside.select(F.col("low").alias("id"), F.col("of_high").alias("component")).union(outside.select("high", "of_low"))
    outside = stored(outside.join(large, "component").distinct(), "near-copies/outside")
    members = found.join(outside.select("component").distinct(), "component").select("component", "id")
    sides = outside.select("component", "id", F.lit(True).alias("outer")).union(members.withColumn("outer", F.lit(False)))
    return _links_in_groups(sides.withColumnRenamed("component", "group"), full)


def _within_nodes(nodes: DataFrame, found: DataFrame, full: DataFrame) -> DataFrame:
    """Links between different components that meet in one of ``nodes`` (node, id).

    Of two such documents at least one lies outside the node's largest
    component, so comparing those outside it with all members misses no pair.
    """
    placed = nodes.join(found, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
    largest = (
        placed.groupBy("node", "component").agg(F.count("*").alias("size"))
        .groupBy("node").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("components"))
        .filter("components > 1")
    )
    mixed = stored(placed.join(largest, "node").select(F.col("node").alias("group"), "id", (F.col("component") != F.col("largest")).alias("outer")), "near-copies/mixed")
    return _links_in_groups(mixed.filter("outer").union(mixed.withColumn("outer", F.lit(False))), full)


def linked_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (id, component) of ``sets`` (id, tokens, brief) under similarity of their full sets.

    Each document is first compared with the smallest candidate below it.  Of
    all other candidate pairs, only those that join two of the components so
    found need a comparison.  In the end, documents just outside a large
    component are compared with all its members, and those apart in a node that
    stayed large with each other.
    """
    pairs, nodes = candidate_pairs(sets.select("id", "tokens"))
    compared = _compared(pairs, sets, "brief", _equal_tokens)
    near = stored(compared.filter(F.col("equal") >= LEAST_EQUAL_OUTSIDE), "near-copies/near")
    likely = near.filter(F.col("equal") >= LEAST_EQUAL_TOKENS).select("low", "high")
    ids = near.select(F.col("low").alias("id")).distinct().union(near.select("high").distinct()).union(nodes.select("id").distinct())
    full = stored(_full_sets(docs, ids), "near-copies/sets")

    def links_of(pairs: DataFrame) -> DataFrame:
        tested = _compared(stored(pairs.select("low", "high"), "near-copies/pairs"), full, "shingles", _similar)
        return stored(tested.filter("equal = 1").select("low", "high"), "near-copies/links")

    first = likely.groupBy("high").agg(F.min("low").alias("low"))
    links = links_of(first)
    found = connected_components(links)
    # Components only grow, so later steps need no other pairs than these.
    apart = stored(_apart(near, found).select("low", "high", "equal"), "near-copies/apart")
    rest = apart.filter(F.col("equal") >= LEAST_EQUAL_TOKENS).join(first, ["low", "high"], "left_anti")
    links = links.union(links_of(rest))
    found = connected_components(links)
    return connected_components(links.union(_around_large(apart, found, full)).union(_within_nodes(nodes, found, full)))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets share at least three quarters
    of their union; ``component_id`` is the smallest doc_id that links lead to.
    A null or empty text, or one of white space, has no shingle and no link.  A
    row with a null id takes no part: its component is null, and it is kept.
    Rows that repeat an id must repeat its text.  An empty table gives no rows.
    """
    found = stored(sketches(docs), "near-copies/sketches")
    sets = stored(
        found.filter("key is not null and doc_id is not null")
        .groupBy("key").agg(F.min_by("tokens", "doc_id").alias("tokens"), F.first("brief").alias("brief"), F.min("doc_id").alias("id"), F.count("*").alias("copies")),
        "near-copies/classes",
    )
    component = linked_components(docs, sets.select("id", "tokens", "brief"))
    # Only sets with copies or links need a row here; all others are their own component.
    classes = stored(
        sets.join(component, "id", "left").filter("copies > 1 or component is not null")
        .select("key", F.coalesce("component", "id").alias("component")),
        "near-copies/components",
    )
    return found.join(classes, "key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents; see ``find_near_copies``."""
    return find_near_copies(read_table(spark, tables_dir, "documents"))
