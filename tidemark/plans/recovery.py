"""Times for lines that a directory wrote in another format than most of its others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.layouts import infer_time_layouts
from ..sources.logs import stamp_by_layout
from ..sources.tables import broadcast_if_small

LINE_COLUMNS = ["log_dir", "file_name", "line_no", "stream", "moment", "line"]


def recover_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Stripped lines that get a time only once their directory's commoner formats are set aside.

    Every directory is stamped by the layout inferred from its lines, then its
    unstamped lines by the layout inferred from those alone, and so on until a
    round settles none of them.  Returns the lines settled after the first pass,
    with their ``round`` from 1.

    ``folder`` gets all lines with a time as ``stamped``, by round, and those
    that never got one as ``quarantine``.  Each round reads only what the one
    before left over, and there are no more rounds than formats in one directory.
    """
    spark = lines.sparkSession
    folder = folder.rstrip("/")
    left, number = lines, 0
    while True:
        layouts = infer_time_layouts(left)
        layouts.write.parquet(f"{folder}/layouts/round={number}")
        known = spark.read.schema(layouts.schema).parquet(f"{folder}/layouts/round={number}")
        stamped = stamp_by_layout(left, known)
        tried = f"{folder}/tried/round={number}"
        stamped.withColumn("settled", F.col("moment").isNotNull()).write.partitionBy("settled").parquet(tried)
        result = spark.read.schema(f"{_ddl(stamped)}, settled boolean").parquet(tried)
        settled, rest = result.where("settled").select(*LINE_COLUMNS), result.where("not settled").select(*LINE_COLUMNS)
        settled.write.parquet(f"{folder}/stamped/round={number}")
        # A directory without a settled line would get the same layout again.
        going_on = broadcast_if_small(settled.select("log_dir").distinct())
        rest.join(going_on, "log_dir", "left_anti").write.parquet(f"{folder}/quarantine/round={number}")
        if settled.isEmpty():
            break
        left, number = rest.join(going_on, "log_dir", "left_semi").drop("moment"), number + 1
    every = spark.read.schema(f"{_ddl(stamped)}, round int").parquet(f"{folder}/stamped")
    return every.where("round > 0").select(*LINE_COLUMNS, "round")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
