"""Column profiles, skew reports and cheap estimates used to size an audit.

Exact profiles reuse the group-count operator. Estimates use Spark's
HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches, which merge partial results across
partitions; they size a problem and never decide a verdict. Top-k reports use
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed
by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.columns import col, require_columns, unique_names
from tableaudit.operators.cardinality import count_row, group_count_table


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column_name``, ``position`` (1-based), ``n_rows``, ``n_nulls``, ``n_distinct``, ``is_unique``.

    ``n_distinct`` counts NULL as one value when present.
    """
    names = df.columns
    counts, sets = group_count_table(df, [[n] for n in names])
    index = {s[0]: i for i, s in enumerate(sets)}
    row = count_row(counts, len(sets))
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(pos).cast("int").alias("position"),
            F.col("n").alias("n_rows"),
            F.col(f"z{index[n]}").alias("n_nulls"),
            F.col(f"d{index[n]}").alias("n_distinct"),
            (F.col(f"d{index[n]}") == F.col("n")).alias("is_unique"),
        )
        for pos, n in enumerate(names, start=1)
    ]
    return row.select(F.inline(F.array(*entries)))


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact ``n_rows`` and ``n_nulls``, estimated distinct non-NULL values.

    One pass, one global aggregate of small sketches.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, n in enumerate(df.columns):
        aggs.append(F.count_if(col(n).isNull()).alias(f"z{i}"))
        aggs.append(F.approx_count_distinct(col(n), rsd).alias(f"a{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col("n").alias("n_rows"),
            F.col(f"z{i}").cast("long").alias("n_nulls"),
            F.col(f"a{i}").cast("long").alias("approx_distinct"),
        )
        for i, n in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def approx_key_uniqueness(df: DataFrame, key: Sequence[str], rsd: float = 0.005) -> DataFrame:
    """Exact ``n_rows`` and an estimate of distinct key combinations (NULL is a value)."""
    names = unique_names(key)
    require_columns(df, names)
    # A struct is never NULL itself, so combinations with NULL fields count.
    combo = F.struct(*[col(n) for n in names])
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(combo, rsd).cast("long").alias("approx_distinct_keys"),
    )


def approx_group_size_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of rows per group: ``p`` and ``group_size``.

    The rank error is at most ``1 / accuracy`` of the number of groups.
    """
    names = unique_names(columns)
    require_columns(df, names)
    sizes = df.groupBy(*[col(n) for n in names]).agg(F.count(F.lit(1)).alias("__ta_size"))
    q = sizes.agg(F.percentile_approx("__ta_size", list(probabilities), accuracy).alias("q"))
    entries = [
        F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].cast("long").alias("group_size"))
        for i, p in enumerate(probabilities)
    ]
    return q.select(F.inline(F.array(*entries)))


def top_repeated_values(df: DataFrame, column: str, k: int = 20, min_count: int = 2) -> DataFrame:
    """The ``k`` values with the most rows among those with at least ``min_count``.

    Ties go to the smaller value. Columns: ``rank`` (from 1), the value column, ``n_rows``.
    """
    require_columns(df, [column])
    counts = df.groupBy(col(column)).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_count)
    top = counts.orderBy(F.col("n_rows").desc(), col(column).asc_nulls_first()).limit(k)
    # At most k rows remain, so one ordered window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), col(column).asc_nulls_first()))
    return top.select(rank.cast("int").alias("rank"), col(column), "n_rows")


def hot_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values with ``rank``, ``n_rows`` and ``share`` of all rows.

    One ``GROUPING SETS ((column), ())`` aggregation yields the per-value
    counts and the total in the same pass; the total row is kept by the top-k
    sort and spread to the k winners over at most k + 1 rows.
    """
    require_columns(df, [column])
    counts = df.groupingSets([[col(column)], []], col(column)).agg(
        F.grouping_id().alias("__ta_total"), F.count(F.lit(1)).alias("n_rows")
    )
    order = [F.col("__ta_total").desc(), F.col("n_rows").desc(), col(column).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k + 1)
    whole = Window.partitionBy()
    total = F.max(F.when(F.col("__ta_total") == 1, F.col("n_rows"))).over(whole)
    ranked = top.select(
        "*",
        total.alias("__ta_all"),
        F.row_number().over(Window.orderBy(*order)).alias("__ta_pos"),
    ).where(F.col("__ta_total") == 0)
    return ranked.select(
        (F.col("__ta_pos") - 1).cast("int").alias("rank"),
        col(column),
        "n_rows",
        (F.col("n_rows") / F.col("__ta_all")).cast("double").alias("share"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with exact counts.

    Counting is one combinable aggregation; the threshold needs the row
    count, which is taken first as a single number.
    """
    require_columns(df, [column])
    n = df.count()
    threshold = min_share * n
    counts = df.groupBy(col(column)).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(threshold))


def approx_dependencies(df: DataFrame, lg_size: int = 16) -> DataFrame:
    """For every ordered pair of columns, whether the first may determine the second.

    ``approx_lhs`` and ``approx_pairs`` estimate the distinct values of ``lhs`` and the distinct combinations
    with ``rhs``, NULL being a value. One HyperLogLog sketch a column and pair, all filled in one pass, is off by
    about 0.3% at the default size. ``worth_probing`` allows for that: it is false only if there are clearly more
    combinations than values, so a dependency that holds is never missed for its estimate.
    """
    names = df.columns
    sets = [(n,) for n in names] + list(combinations(names, 2))

    def sketched(members: Sequence[str]) -> Column:
        # A hash skips NULLs, so each value goes with whether it is one.
        parts = [part for n in members for part in (col(n).isNull(), col(n))]
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*parts), F.lit(lg_size)))

    row = df.agg(*[sketched(s).alias(f"s{i}") for i, s in enumerate(sets)])
    index = {frozenset(s): F.col(f"s{i}") for i, s in enumerate(sets)}
    entries = [
        F.struct(
            F.lit(a).alias("lhs"), F.lit(b).alias("rhs"), index[frozenset([a])].alias("approx_lhs"), index[frozenset([a, b])].alias("approx_pairs"),
            (index[frozenset([a, b])] <= 1.05 * index[frozenset([a])]).alias("worth_probing"),
        )
        for a in names
        for b in names
        if a != b
    ]
    return row.select(F.inline(F.array(*entries)))
