"""Facts that change over time, as a table with one row for each version."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.columns import col, require_columns


def versions(df: DataFrame, key: str, period: str, order: Column, attributes: Sequence[str]) -> DataFrame:
    """``(key, first_<period>, last_<period>, *attributes, n_rows)``, one row for each version of a key's facts.

    ``order`` is an expression that sorts the periods; rows where it is NULL take no part. In each period an
    attribute takes the value of most rows, of equally frequent ones the smaller. A period without a value takes
    that of the nearest earlier period, else of the nearest later one. A version is a longest run of the key's
    periods with equal attributes, so a return to old values begins a new version.

    Rows are counted by value first. What is sorted by key afterwards is one row for each period.
    """
    require_columns(df, [key, period, *attributes])
    values = [f"a{i}" for i in range(len(attributes))]
    counted = (
        df.select(col(key).alias("k"), order.alias("at"), col(period).alias("p"), *[col(a).alias(v) for a, v in zip(attributes, values)])
        .where("at IS NOT NULL")
        .groupBy("k", "at", "p", *values)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One cell for each attribute: its number and its value, with the other attributes' columns NULL.
    cells = [
        F.struct(F.lit(i).alias("i"), *[(F.col(v) if v == own else F.lit(None).cast(counted.schema[v].dataType)).alias(v) for v in values])
        for i, own in enumerate(values)
    ]
    said = counted.select("k", "at", "p", "n", F.inline(F.array(*cells))).groupBy("k", "at", "p", "i", *values).agg(F.sum("n").alias("n"))
    most = [F.min(F.when(F.col(v).isNotNull(), F.struct((-F.col("n")).alias("n"), v)))[v].alias(v) for v in values]
    by_period = said.groupBy("k", "at", "p").agg(*most, F.sum(F.when(F.col("i") == 0, F.col("n"))).alias("n"))

    in_order = Window.partitionBy("k").orderBy("at")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, 0)
    later = in_order.rowsBetween(0, Window.unboundedFollowing)
    filled = by_period.select(
        "k", "at", "p", "n", *[F.coalesce(F.last(v, True).over(earlier), F.first(v, True).over(later)).alias(v) for v in values]
    )
    same = reduce(Column.__and__, (F.col(v).eqNullSafe(F.lag(v).over(in_order)) for v in values))
    changed = F.when(same & F.lag("at").over(in_order).isNotNull(), 0).otherwise(1)
    numbered = filled.withColumn("changed", changed).withColumn("version", F.sum("changed").over(earlier))
    return numbered.groupBy("k", "version", *values).agg(F.min_by("p", "at").alias("first"), F.max_by("p", "at").alias("last"), F.sum("n").alias("n")).select(
        F.col("k").alias(key), F.col("first").alias(f"first_{period}"), F.col("last").alias(f"last_{period}"),
        *[F.col(v).alias(a) for a, v in zip(attributes, values)], F.col("n").alias("n_rows"),
    )
