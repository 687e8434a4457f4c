"""Reading audited tables by name.

A data set is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``, a file or a folder of part files). Tables can
also come from the session catalog with :func:`scan_table`.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows and columns of the Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def try_read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Like :func:`read_table`, or ``None`` when no table has exactly that name.

    Only plain names are looked up: a name with a path separator, or one that
    is empty, is never a table of the data set.
    """
    if not name or "/" in name or name in (".", ".."):
        return None
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException:
        return None


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """All rows and columns of a catalog table, optionally qualified by database."""
    if database:
        return spark.table(f"`{database}`.`{name}`")
    return spark.table(name)
