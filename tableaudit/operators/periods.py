"""Keys that hold at any one time: assignments may follow each other but not overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.columns import col, require_columns


def overlaps(df: DataFrame, key: Sequence[str], start: str, end: str, holder: str) -> DataFrame:
    """``(*key, starts_at, ends_at, max_open, holders)``, one row for each stretch with two or more open rows of a key.

    A row is open from ``start`` up to but not including ``end``, or forever if ``end`` is NULL; it never is if
    ``end`` isn't after ``start`` or ``start`` is NULL. Repeated rows count once. ``ends_at`` is NULL if a stretch
    never ends. ``holders`` are the distinct values of the whole-number column ``holder`` in all rows open at some
    moment of the stretch, ascending, without NULL.

    Starts and ends are swept in order of time, so no two rows of a key are compared with each other.
    """
    require_columns(df, [*key, start, end, holder])
    keys = [f"k{i}" for i in range(len(key))]
    rows = df.distinct().select(
        *[col(c).alias(k) for c, k in zip(key, keys)], col(start).alias("start"), col(end).alias("end"), col(holder).alias("holder")
    )
    opened = F.struct(F.col("start").alias("at"), F.lit(1).alias("step"))
    closed = F.when(F.col("end").isNotNull(), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    steps = (
        rows.where("start IS NOT NULL AND (end IS NULL OR end > start)")
        .select(*keys, "holder", F.explode(F.array_compact(F.array(opened, closed))).alias("s"))
        .groupBy(*keys, F.col("s.at").alias("at"))
        .agg(
            F.sum("s.step").alias("step"),
            F.sum(F.when(F.col("holder").isNotNull(), F.col("s.step")).otherwise(0)).alias("named_step"),
            F.bit_xor("holder").alias("mixed_step"),
            F.min("s.step").alias("least"),
            F.collect_set(F.when(F.col("s.step") == 1, F.col("holder"))).alias("new"),
        )
    )
    in_order = Window.partitionBy(*keys).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    swept = steps.select(
        *keys, "at", "new", "least",
        F.sum("step").over(so_far).alias("open"),
        F.coalesce(F.sum("step").over(before), F.lit(0)).alias("open_before"),
        F.sum("named_step").over(before).alias("named_before"),
        # A holder enters and leaves the exclusive or once each: while one row is open, it is that row's holder.
        F.bit_xor("mixed_step").over(before).alias("mixed_before"),
        F.lead("at").over(in_order).alias("next"),
    )
    begins = F.col("open_before") < 2
    stays = begins & (F.col("open_before") == 1) & (F.col("named_before") == 1) & (F.col("least") == 1)
    held = F.when(stays, F.array_union("new", F.array("mixed_before"))).otherwise(F.col("new"))
    stretches = (
        swept.where("open > 1")
        .select(*keys, "at", "open", "next", held.alias("held"), F.sum(F.when(begins, 1).otherwise(0)).over(so_far).alias("stretch"))
        .groupBy(*keys, "stretch")
        .agg(
            F.min("at").alias("starts_at"),
            F.max_by("next", "at").alias("ends_at"),
            F.max("open").alias("max_open"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("held")))).alias("holders"),
        )
    )
    return stretches.select(*[F.col(k).alias(c) for c, k in zip(key, keys)], "starts_at", "ends_at", "max_open", "holders")
