"""Packing, mixing and vector search."""

import gc
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tests.llm.odd_rows import WORDS, documents, no_documents, odd_documents
from tokenizers import Tokenizer

from tidemark.llm.mixing import choose, mix, token_count
from tidemark.llm.nearest import largest_products
from tidemark.llm.packing import best_two_fit, pack_documents, training_sequences
from tidemark.llm.tokens import Encoder, share_vocabulary


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_pieces_and_places(spark):
    docs = odd_documents(spark)
    expected = []
    for r in docs.collect():
        ids = np.array(ids_of(r.text), np.uint32)
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [(r.doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    placed = pack_documents(docs).collect()
    assert sorted(r[:5] for r in placed) == sorted(expected)
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert sum(len(r.ids) for r in training_sequences(docs).collect()) == sum(ends.values())
    assert pack_documents(no_documents(spark)).count() == 0


def test_added_tokens_keep_their_id(spark):
    end = "<|endoftext|>"
    encoder = Encoder(*share_vocabulary(spark).value)
    for text in (end, f"in{end}side a word", f"between {end} spaces", f"{end}{end}  \n{end} ", "<|endoftext |> plain", ""):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == ids_of(text)[:-1]


def test_workers_forget_the_encoder_with_its_vocabulary(spark):
    docs = documents(spark, ["some text"] * 80).repartition(8)
    assert docs.agg(F.sum(token_count(spark))).first()[0] > 0

    def kept(batches):
        for batch in batches:
            yield batch[["doc_id"]].assign(held=sum(isinstance(x, Encoder) for x in gc.get_objects()))

    assert {r.held for r in docs.mapInPandas(kept, "doc_id long, held int").collect()} == {0}


def test_sequences_are_nearly_full():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 5000)
    sequence, _ = best_two_fit(lengths)
    assert len(set(sequence)) <= 1.02 * -(-lengths.sum() // 1024) + 1


def test_budget_moves_to_siblings_first(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS, k=50)), lang, source) for i, (lang, source) in enumerate(
        [("en", "big")] * 600 + [("en", "small")] * 40 + [("de", "other")] * 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    total = docs.agg(F.sum(token_count(spark))).first()[0]
    mixed = mix(docs, F.lit("web"), weights={}, budget=total / 2, max_epochs=2)
    got = {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg(F.sum(token_count(spark)).alias("n")).collect()}
    # The small source gives all it has twice; its language still gets its half.
    assert mixed.filter("source = 'small'").count() == 80
    assert abs(got["en", "big"] + got["en", "small"] - total / 4) < 200 and abs(got["de", "other"] - total / 4) < 200


def test_mixing_odd_and_no_rows(spark):
    assert mix(odd_documents(spark), F.lit(None), weights={}).count() > 0
    assert mix(no_documents(spark), F.lit("web")).count() == 0


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (300, 20)).round(1)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400, None), (420, [None] * 20), (440, [float("nan")] * 20), (460, [1e17] * 20)]
    found = largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows if i < 300 or i == 460}
    limit = 2**63 - 1
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-max(-limit, min(limit, sum(a * b for a, b in zip(whole[q], v, strict=True)))), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert largest_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_largest_products_with_repeated_ids_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0])] + [(i, [1.0, float(i % 2)]) for i in range(1, 31)] + [(40, [0.0, 1.0])]
    found = largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 40 == 0, k=3)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    assert got == [(0, 1, 1, 4096), (0, 2, 2, 4096), (0, 3, 3, 4096), (40, 1, 1, 4096), (40, 2, 3, 4096), (40, 3, 5, 4096)]


def test_sources_of_weight_zero_and_clashing_columns(spark):
    docs = documents(spark, [f"text number {i}" for i in range(40)]).withColumn("epoch", F.lit("old")).withColumn("_cut", F.lit(1))
    mixed = mix(docs, F.lit("web"), weights={("web", "en", "src1"): 0, ("web", "en", "src2"): 3}, max_epochs=1)
    assert sorted(mixed.columns) == sorted(docs.columns)
    taken = {(r.lang, r.source) for r in mixed.collect()}
    assert ("en", "src1") not in taken and ("en", "src2") in taken
    whole = choose(docs, F.lit("web"), weights={("web",): 0.0})
    assert whole.count() == 0
