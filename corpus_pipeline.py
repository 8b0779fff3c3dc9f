"""From raw documents to packed training sequences, one operator after another.

Each stage takes the documents that its predecessor left.  All but the last
return the columns of ``documents``; the last says where each piece of each
document goes.  Every stage's result is written to the shared folder and read
back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exact_copies import find_exact_copies
from tidemark.llm.mixing import choose, production_domain
from tidemark.llm.near_copies import find_near_copies
from tidemark.llm.packing import pack_documents
from tidemark.llm.stages import stored
from tidemark.llm.toxicity import THRESHOLD, fit
from tidemark.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which is written first so that its size is known."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "pipeline/dropped"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(model.score("text") < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, find_exact_copies(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, find_near_copies(docs).filter("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents chosen to the production weights; one chosen twice comes twice."""
    return choose(docs, production_domain()).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
