"""Time-layout inference: which leading tokens of a directory's lines hold the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.timestamps import DATE_FORMATS, time_layout


def infer_time_layouts(lines: DataFrame) -> DataFrame:
    """Per ``log_dir``, the commonest layout among lines whose layout has a date.

    A layout is the list of ``(pos, fmt)`` of tokens 0-4 that match a time
    format.  Ties go to the smaller layout, compared element by element.
    The count per (directory, layout) is aggregated partially in every task,
    so a hot directory does not land whole in one task; the final window runs
    over the handful of distinct layouts per directory.
    """
    with_layout = lines.select("log_dir", time_layout(F.col("line")).alias("layout"))
    # The date test is an aggregate of the group, not a row filter: a filter
    # would be moved below the projection and compute each layout twice.
    has_date = F.exists("layout", lambda e: e["fmt"].isin(list(DATE_FORMATS)))
    counted = (
        with_layout.groupBy("log_dir", "layout")
        .agg(F.count(F.lit(1)).alias("lines"), F.max(has_date).alias("_dated"))
        .where(F.col("_dated"))
        .drop("_dated")
    )
    best = Window.partitionBy("log_dir").orderBy(F.col("lines").desc(), F.col("layout").asc())
    return (
        counted.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("log_dir", "layout", "lines")
    )
