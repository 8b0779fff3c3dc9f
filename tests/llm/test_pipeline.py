"""The whole corpus pipeline over a small made-up collection."""

import random

import pytest
from tests.llm.odd_rows import WORDS, documents

import corpus_pipeline


@pytest.fixture()
def collection(spark, scratch):
    """400 clean texts (0 to 399), 80 toxic ones, an exact and a near copy of text 0, and texts that are null or empty."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(480)]
    # Made-up insults in the toxic texts.
    texts[400:] = [f"{t} grumblo{rng.choice(['xa', 'ted', 'ning'])} {t} grumbloxa" for t in texts[400:]]
    texts += [texts[0].replace(" ", "  "), texts[0] + " again", None, ""]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 3, int(400 <= i < 480)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_every_stage_takes_effect(spark, collection, scratch):
    docs = spark.read.parquet(f"{collection}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, collection)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert name == "packing" or docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean, different, apart, mixed, packed = kept
    assert len(clean & set(range(400, 480))) <= 4 and len(clean & set(range(400))) >= 396
    assert {0, 480, 481} <= clean
    assert clean - different == {480, 483}  # the copy, and the empty text beside the null one
    assert different - apart == {481}
    assert mixed and mixed <= apart and packed == mixed
    assert docs.selectExpr("max(offset + length) <= 1024").first()[0]


def test_run_applies_all_stages(spark, collection):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, collection).select("doc_id").collect()}
    assert ids and not ids & {480, 481, 483}
