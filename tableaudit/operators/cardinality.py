"""Exact group counts for many column sets at once.

``D(X)`` is the number of groups of ``GROUP BY X`` with NULL equal to NULL.
Every key, dependency and normal-form verdict compares such counts, so this
module is the engine of the whole library.

Plan: each value is hashed once to 128 bits, and a set's values are counted by
the hash of their hashes. So a row of long texts costs no more than one of
numbers, however many sets name it. The requested sets are deduplicated and
split into batches. Each batch is one aggregation over (set, hash), where
repeated values collapse map-side before the shuffle, followed by a tiny second
one that counts the groups of every set. Batches are combined with
``unionByName``. Two different values share a hash once in 2**128 cases. Types
that Spark can't hash as grouping compares them, such as maps, are grouped by
their values in a plain ``groupBy``.

Skew: a value held by a third of all rows collapses to one row per input
partition in the partial aggregate, so hot values never reach one task whole.
Only one row per set comes back to the driver, never the groups themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import col, require_columns, unique_names

DEFAULT_BATCH_SIZE = 16

_HASHED_BY_VALUE = (T.BooleanType, T.NumericType, T.BinaryType, T.DateType, T.TimestampType, T.TimestampNTZType)

#: One value in so many is looked at to refute what can't hold before anything is counted on all rows.
VALUES_PER_LOOK = 64
#: Facts looked at in one pass over the table.
FACTS_PER_PASS = 48

#: ``(X, Y)``: ``X`` determines ``Y``; ``(X, None)``: no two rows agree on ``X``.
Fact = tuple[frozenset, frozenset | None]

_ROWS = "__ta_rows"
_SET = "set_index"


def canonical_sets(df: DataFrame, column_sets: Iterable[Iterable[str]]) -> list[tuple[str, ...]]:
    """Deduplicate column sets; each set is returned in table column order.

    Sets are compared as sets, so ``(a, b)``, ``(b, a)`` and ``(a, b, a)`` are
    one set, which is counted once.
    """
    position = {n: i for i, n in enumerate(df.columns)}
    out: dict[tuple[str, ...], None] = {}
    for names in column_sets:
        names = unique_names(names)
        require_columns(df, names)
        out.setdefault(tuple(sorted(names, key=position.__getitem__)), None)
    return list(out)


def hash_parts(value: Column, kind: T.DataType) -> list[Column]:
    """What to hash of ``value`` so that values that grouping tells apart differ in it; nothing if no hash does."""
    if isinstance(kind, _HASHED_BY_VALUE) or kind == T.StringType():
        return [value]
    if isinstance(kind, T.ArrayType) and len(hash_parts(value, kind.elementType)) == 1:
        # A hash skips NULLs, inside arrays too.
        return [value, F.transform(value, lambda v: v.isNull())]
    return []


def _all_null(refs: Sequence[Column]) -> Column:
    cond = refs[0].isNull()
    for ref in refs[1:]:
        cond = cond & ref.isNull()
    return cond


def _single_set(df: DataFrame, names: tuple[str, ...], index: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts of one set with a plain ``groupBy``."""
    keys = [col(n) for n in names]
    grouped = df.groupBy(*[col(b) for b in by], *keys) if keys or by else df.groupBy()
    per_group = grouped.agg(
        F.count(F.lit(1)).alias(_ROWS),
        (_all_null(keys) if keys else F.lit(False)).alias("__ta_all_null"),
    )
    if not keys:
        # A global aggregate yields a row even for empty input; an empty
        # table has no groups.
        per_group = per_group.where(F.col(_ROWS) > 0)
    outer = per_group.groupBy(*[col(b) for b in by]) if by else per_group
    return outer.agg(
        F.lit(index).alias(_SET),
        F.count(F.lit(1)).alias("n_groups"),
        F.coalesce(F.sum(_ROWS), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("__ta_all_null"), F.col(_ROWS))), F.lit(0))
        .cast("long")
        .alias("n_all_null"),
    )


def _column_hashes(df: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> tuple[DataFrame, dict[str, int]]:
    """``by`` and both halves of the hash of each of ``names``, and the number in their names; -1 if a column has no hash."""
    types = {f.name: f.dataType for f in df.schema.fields}
    number = {n: i for i, n in enumerate(names)}
    hashes = []
    for n, i in number.items():
        if parts := hash_parts(col(n), types[n]):
            hashes += [F.when(col(n).isNotNull(), F.xxhash64(F.lit(j), *parts)).alias(f"__ta_{half}{i}") for j, half in enumerate("ab")]
        else:
            number[n] = -1
    return df.select(*[col(b) for b in by], *hashes), number


def _set_hash(names: Iterable[str], number: dict[str, int]) -> tuple[Column, Column]:
    """Both halves of the hash of the values of ``names``, the first one NULL only if all of them are."""
    halves = [[F.col(f"__ta_{half}{number[n]}") for n in names] for half in "ab"]
    if len(halves[0]) == 1:
        return halves[0][0], halves[1][0]
    a, b = (F.xxhash64(F.lit(0), *[F.coalesce(h, F.lit(0)) for h in half]) for half in halves)
    return (F.when(F.coalesce(*halves[0]).isNotNull(), a) if halves[0] else a), b


def _breaking(df: DataFrame, facts: Sequence[Fact]) -> DataFrame:
    """Column ``fact``: positions in ``facts`` of those that some of the rows looked at break."""
    names = [n for n in df.columns if any(n in x or n in (y or ()) for x, y in facts)]
    hashed, number = _column_hashes(df, names)
    known = [i for i, (x, y) in enumerate(facts) if all(number[n] >= 0 for n in x.union(y or ()))]
    if not known:
        return df.sparkSession.createDataFrame([], "fact int")

    def together(columns: Iterable[str]) -> Column:
        return F.xxhash64(*[F.coalesce(F.col(f"__ta_a{number[n]}"), F.lit(0)) for n in columns])

    # All rows of the chosen values, and some rows anyhow, since a column of few values may have none chosen.
    # Single columns keep their names: Spark's planning time doubles with each rename.
    sides, xs, ys = [], {}, {}
    for i in known:
        x, y = facts[i]
        if x not in xs:
            xs[x] = _set_hash(sorted(x), number)
            if len(x) != 1:
                names_x = [f"__ta_x{half}{len(xs)}" for half in "ab"]
                sides += [side.alias(name) for side, name in zip(xs[x], names_x)]
                xs[x] = tuple(F.col(name) for name in names_x)
        if y and y not in ys:
            name_y = f"__ta_y{len(ys)}"
            ys[y] = F.col(name_y) if len(y) > 1 else F.coalesce(F.col(f"__ta_a{number[min(y)]}"), F.lit(0))
            if len(y) > 1:
                sides.append(together(sorted(y)).alias(name_y))
    rows = hashed.select("*", *sides, together(n for n in names if number[n] >= 0).alias("__ta_whole"))
    entries = []
    for i in known:
        x, y = facts[i]
        a, b = xs[x]
        chosen = (F.pmod("__ta_whole", F.lit(VALUES_PER_LOOK)) == 0) | (F.pmod(a, F.lit(VALUES_PER_LOOK)) == 0)
        value = ys[y] if y else F.lit(None).cast("long")
        entries.append(F.struct(F.when(chosen, F.lit(i)).alias("fact"), a.alias("a"), b.alias("b"), value.alias("value")))
    looked_at = rows.select(F.inline(F.array(*entries))).where("fact IS NOT NULL")
    groups = looked_at.groupBy("fact", "a", "b").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias(_ROWS))
    return groups.where(F.coalesce(F.col("low") != F.col("high"), F.col(_ROWS) > 1)).select("fact").distinct()


def refuted_facts(tables: Sequence[tuple[DataFrame, Sequence[Fact]]]) -> list[set[Fact]]:
    """For each table, those of its facts that a small part of its rows proves false, found in one job.

    Two rows are proof enough, so these need no counts. The others may still be false: only counts
    on all rows tell. Facts on columns that have no hash are never refuted here.
    """
    found: list[set[Fact]] = [set() for _ in tables]
    parts = []
    for t, (df, facts) in enumerate(tables):
        for start in range(0, len(facts), FACTS_PER_PASS):
            broken = _breaking(df, facts[start : start + FACTS_PER_PASS])
            parts.append(broken.select(F.lit(t).alias("table"), (F.col("fact") + start).alias("fact")))
    for row in reduce(DataFrame.unionByName, parts).collect() if parts else []:
        found[row["table"]].add(tables[row["table"]][1][row["fact"]])
    return found


def _hashed_batch(
    hashed: DataFrame, sets: Sequence[tuple[str, ...]], indices: list[int], number: dict[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Counts of several sets from one aggregation of their hashes."""
    entries = []
    for i in indices:
        a, b = _set_hash(sets[i], number)
        entries.append(F.struct(F.lit(i).alias(_SET), a.alias("__ta_a"), b.alias("__ta_b")))
    groups = [col(b) for b in by]
    rows = hashed.select(*groups, F.inline(F.array(*entries)))
    per_group = rows.groupBy(*groups, _SET, "__ta_a", "__ta_b").agg(F.count(F.lit(1)).alias(_ROWS))
    return per_group.groupBy(*groups, _SET).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(_ROWS).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("__ta_a").isNull(), F.col(_ROWS))), F.lit(0)).cast("long").alias("n_all_null"),
    )


def group_count_table(
    df: DataFrame,
    column_sets: Iterable[Iterable[str]],
    batch_size: int = DEFAULT_BATCH_SIZE,
    by: Sequence[str] = (),
) -> tuple[DataFrame, list[tuple[str, ...]]]:
    """Exact ``D(X)`` for every set ``X``, optionally within each group of ``by``.

    Returns ``(counts, sets)``: ``sets`` are the canonical, deduplicated sets,
    and ``counts`` has one row per set that has at least one row of input,
    with columns ``set_index`` (position in ``sets``), ``n_groups``,
    ``n_rows`` (the input row count, the same for every set) and
    ``n_all_null`` (rows whose set columns are all NULL). An empty input gives
    no rows; callers default the missing counts to 0. With ``by``, the
    counts are per group of ``by`` values and carry the ``by`` columns.
    """
    by = unique_names(by)
    require_columns(df, by)
    sets = canonical_sets(df, ([n for n in s if n not in by] for s in column_sets))
    hashed, number = _column_hashes(df, unique_names(n for s in sets for n in s), by)
    by_hash = [i for i, s in enumerate(sets) if all(number[n] >= 0 for n in s)]
    size = max(1, batch_size)
    parts = [_hashed_batch(hashed, sets, by_hash[start : start + size], number, by) for start in range(0, len(by_hash), size)]
    parts += [_single_set(df, s, i, by) for i, s in enumerate(sets) if i not in by_hash]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    keep = [col(b) for b in by] + [F.col(_SET).cast("int").alias(_SET), "n_groups", "n_rows", "n_all_null"]
    return counts.select(*keep), sets


def count_row(counts: DataFrame, n_sets: int, by: Sequence[str] = ()) -> DataFrame:
    """Fold the per-set counts into one row: ``n``, ``d0 .. d{n_sets-1}`` and ``z0 ..``.

    A global aggregate always yields one row, so an empty table still gives
    ``n = 0`` and zero group counts. With ``by``, one row per group. The
    aggregates are SQL text, so a wide fold costs one call, not one per set.
    """
    aggs = ["CAST(coalesce(max(n_rows), 0) AS BIGINT) AS n"]
    for i in range(n_sets):
        for value, name in (("n_groups", "d"), ("n_all_null", "z")):
            aggs.append(
                f"CAST(coalesce(max(CASE WHEN {_SET} = {i} THEN {value} END), 0) AS BIGINT) AS {name}{i}"
            )
    if by:
        return counts.groupBy(*[col(b) for b in by]).agg(*[F.expr(a) for a in aggs])
    return counts.selectExpr(*aggs)


def group_counts(
    df: DataFrame,
    column_sets: Iterable[Iterable[str]],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """``D(X)`` per set as ``column_set`` (names in table order, comma-joined), ``n_groups``.

    Adds a row ``*`` holding the row count. Sets absent from the counts (an
    empty table) report 0 groups.
    """
    counts, sets = group_count_table(df, column_sets, batch_size)
    row = count_row(counts, len(sets))
    entries = [F.struct(F.lit("*").alias("column_set"), F.col("n").alias("n_groups"))]
    entries += [
        F.struct(F.lit(",".join(s)).alias("column_set"), F.col(f"d{i}").alias("n_groups")) for i, s in enumerate(sets)
    ]
    return row.select(F.inline(F.array(*entries)))
