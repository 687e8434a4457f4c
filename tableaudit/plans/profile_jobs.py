"""Profiles and estimates of enrollment used to plan audits of very large exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators import profile
from tableaudit.plans import registrar as R
from tableaudit.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values and uniqueness of every enrollment column."""
    return profile.column_profile(read_table(spark, data_dir, R.ENROLLMENT))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per enrollment column, in one pass."""
    return profile.approx_column_profile(read_table(spark, data_dir, R.ENROLLMENT))


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct natural keys of enrollment against its exact row count."""
    return profile.approx_key_uniqueness(read_table(spark, data_dir, R.ENROLLMENT), R.ENROLLMENT_KEY)


def approx_group_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of rows per enrollment course code."""
    return profile.approx_group_size_quantiles(read_table(spark, data_dir, R.ENROLLMENT), ["course_code"])


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course codes holding at least one percent of enrollment rows."""
    return profile.heavy_hitters(read_table(spark, data_dir, R.ENROLLMENT), "course_code", 0.01)


def approx_fd_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which single-column dependencies of enrollment are worth an exact test, by sketches."""
    return profile.approx_dependencies(read_table(spark, data_dir, R.ENROLLMENT))
