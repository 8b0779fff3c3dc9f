"""Tables written between the stages of a job, and text helpers shared by them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.sources.tables import new_run_dir

WHITE_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files, so a lost executor never repeats the work above
    them, and joins on the result are free to split a frequent key.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_space(text: bytes) -> bytes:
    """UTF-8 text with each run of ASCII white space replaced by one space."""
    text = text.translate(WHITE_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 1_000_000) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(first column, second column as UTF-8 bytes, null as empty), at most about ``size`` bytes at a time."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0)).to_numpy()
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + size, side="right")))
            yield batch.column(0).slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop
