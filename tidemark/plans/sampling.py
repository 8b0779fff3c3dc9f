"""Sampling of unread broker records that moves on from call to call."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..operators.consumers import sample_unread
from .consuming import GroupPositions


def show_next(
    commits: DataFrame, records: DataFrame, folder: str, n: int = 3, topics: str | Sequence[str] | None = None
) -> DataFrame:
    """The next ``n`` unread records per (group, topic), as ``sample_unread`` gives them.

    The groups' new positions are committed below ``folder``, and the next call
    with the same folder goes on from there.  The sample is written before the
    positions, so after a failure the same records are shown again.
    """
    spark = commits.sparkSession
    positions = GroupPositions(spark, commits, folder)
    sample_path = f"{folder.rstrip('/')}/shown/{uuid.uuid4().hex}"
    sample = sample_unread(positions.known(), records, n=n, topics=topics)
    sample.write.parquet(sample_path)
    shown = spark.read.schema(sample.schema).parquet(sample_path)
    positions.move_past(shown)
    return shown
