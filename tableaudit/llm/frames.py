"""Small helpers that the operators share: Arrow batches and tables kept between jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableaudit.sources.scratch import new_run_dir


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's values as UTF-8 bytes, null as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def settle(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as a table in the cluster's shared folder, and read it back.

    Later steps start from the files, so they neither repeat the work nor depend
    on the executors that did it.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
