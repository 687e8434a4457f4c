"""Row counts, duplicate groups and key uniqueness.

All groupings treat NULL as an ordinary value equal to itself, and compare
text exactly. Aggregations use only map-side combinable functions (count,
sum, min, max), so a hot key collapses to one row per partition before the
shuffle. Rows of duplicate groups are recovered with an equi-join on the key
rather than a window, so no group is ever sorted whole on one task; adaptive
execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import col, quote, require_columns, unique_names
from tableaudit.operators.cardinality import count_row, group_count_table


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row, repeated and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_groups(df: DataFrame, columns: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """``GROUP BY columns HAVING COUNT(*) > 1``: the columns and the group's row count."""
    names = unique_names(columns)
    require_columns(df, names)
    return (
        df.groupBy(*[col(n) for n in names])
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_rows(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """Each distinct row that occurs more than once, with its number of copies."""
    return duplicate_groups(df, df.columns, count_name)


def _null_safe_join(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``names`` with NULL equal to NULL; keeps the left's columns."""
    renamed = right.select(*[col(n).alias(f"__ta_k{i}") for i, n in enumerate(names)], *[
        c for c in right.columns if c not in names
    ])
    cond = None
    for i, n in enumerate(names):
        term = left[quote(n)].eqNullSafe(renamed[f"__ta_k{i}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"__ta_k{i}" for i in range(len(names))])


def duplicate_key_rows(df: DataFrame, key: Sequence[str], count_name: str = "n_in_group") -> DataFrame:
    """Every row whose key group has two or more rows, unchanged, plus the group's row count."""
    names = unique_names(key)
    groups = duplicate_groups(df, names, count_name)
    return _null_safe_join(df, groups, names).select(*[col(c) for c in df.columns], F.col(count_name))


def _varies(value: Column, dtype: T.DataType) -> Column:
    """Aggregate: true when the group holds more than one value, NULL counting as a value."""
    has_null = F.max(value.isNull().cast("int")) == 1
    has_value = F.count(value) > 0
    if isinstance(dtype, (T.MapType, T.VariantType)):
        spread = F.count_distinct(value) > 1
    else:
        spread = F.min(value) != F.max(value)
    return F.coalesce(spread, F.lit(False)) | (has_null & has_value)


def duplicate_key_detail(
    df: DataFrame,
    key: Sequence[str],
    ignore: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """For each key group of two or more rows: key values, ``n_rows`` and ``differing_columns``.

    ``differing_columns`` lists, in table order, the other columns (except
    ``ignore``) that do not hold one single value across the group. Keys are
    counted first, and only rows of repeated keys are compared, by minimum and
    maximum of each column; ``extra_aggs`` are computed in the same pass and kept.
    """
    names = unique_names(key)
    require_columns(df, names)
    others = [f for f in df.schema.fields if f.name not in names and f.name not in ignore]
    aggs = [F.count(F.lit(1)).alias("n_rows"), *extra_aggs]
    aggs += [_varies(col(f.name), f.dataType).alias(f"__ta_v{i}") for i, f in enumerate(others)]
    repeated = duplicate_key_rows(df, names, "__ta_n").drop("__ta_n")
    grouped = repeated.groupBy(*[col(n) for n in names]).agg(*aggs)
    flags = [F.when(F.col(f"__ta_v{i}"), F.lit(f.name)) for i, f in enumerate(others)]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    extra = [c for c in grouped.columns if c not in names and not c.startswith("__ta_v") and c != "n_rows"]
    return grouped.select(*[col(n) for n in names], "n_rows", differing.alias("differing_columns"), *extra)


def key_uniqueness(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """For each key: ``key_name`` (names as listed, comma-joined), ``key_columns``, ``is_unique`` and ``n_rows``.

    All keys of one table share one counting plan. An empty table is unique.
    """
    counts, sets = group_count_table(df, keys)
    index = {frozenset(s): i for i, s in enumerate(sets)}
    row = count_row(counts, len(sets))
    entries = [
        F.struct(
            F.lit(",".join(k)).alias("key_name"),
            F.array(*[F.lit(name) for name in k]).alias("key_columns"),
            (F.col(f"d{index[frozenset(k)]}") == F.col("n")).alias("is_unique"),
            F.col("n").alias("n_rows"),
        )
        for k in keys
    ]
    return row.select(F.inline(F.array(*entries)))


def key_column_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Minimality test: per key column, ``column_name``, ``n_distinct``, ``is_unique`` and ``n_rows``."""
    names = unique_names(key)
    counts, sets = group_count_table(df, [[n] for n in names])
    index = {s[0]: i for i, s in enumerate(sets)}
    row = count_row(counts, len(sets))
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"d{index[n]}").alias("n_distinct"),
            (F.col(f"d{index[n]}") == F.col("n")).alias("is_unique"),
            F.col("n").alias("n_rows"),
        )
        for n in names
    ]
    return row.select(F.inline(F.array(*entries)))


def group_size_histogram(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number of key groups by group size: ``group_size``, ``n_groups``."""
    names = unique_names(key)
    require_columns(df, names)
    sizes = df.groupBy(*[col(n) for n in names]).agg(F.count(F.lit(1)).alias("group_size"))
    return sizes.groupBy("group_size").agg(F.count(F.lit(1)).alias("n_groups"))
