"""Repairs after a failed audit: one row a key, one value a fact, and what changed between deliveries.

All choices are made by combinable aggregates, so no key's rows are collected in one place.
NULL equals NULL in keys, and text compares exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.columns import col, quote, require_columns


def _same(left: DataFrame, right: DataFrame, names: Sequence[str], prefix: str) -> Column:
    return reduce(Column.__and__, (left[quote(n)].eqNullSafe(right[f"{prefix}{i}"]) for i, n in enumerate(names)))


def split_by_key(df: DataFrame, key: Sequence[str], latest: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two: one whole row for each key, and all other rows as often as they came.

    The row that stays has the largest values in the columns ``latest``, in this order, where NULL is
    the smallest; rows equal in these go by their other columns. Rows whose key doesn't repeat pass through.
    """
    require_columns(df, [*key, *latest])
    counts = df.groupBy(*[col(n).alias(f"__ta_k{i}") for i, n in enumerate(key)]).agg(F.count(F.lit(1)).alias("__ta_n"))
    repeated = counts.where("__ta_n > 1")
    same = _same(df, repeated, key, "__ta_k")
    copies = df.join(repeated, same, "left_semi").groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__ta_copies"))
    order = [*latest, *(c for c in df.columns if c not in latest)]
    whole = F.struct(*[col(c).alias(f"c{i}") for i, c in enumerate(order)])
    best = copies.groupBy(*[col(n).alias(f"__ta_b{i}") for i, n in enumerate(key)]).agg(F.max(whole).alias("__ta_best"))
    chosen = best.select(*[F.col("__ta_best")[f"c{order.index(c)}"].alias(c) for c in df.columns])
    kept = df.join(repeated, same, "left_anti").unionByName(chosen)
    judged = copies.join(best, _same(copies, best, key, "__ta_b"))
    left = F.col("__ta_copies") - F.when(whole == F.col("__ta_best"), 1).otherwise(0)
    aside = judged.withColumn("__ta_left", left).where("__ta_left > 0").select(
        *[col(c) for c in df.columns], F.explode(F.sequence(F.lit(1).cast("long"), F.col("__ta_left"))).alias("__ta_copy")
    )
    return kept, aside.drop("__ta_copy")


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)`` for each key whose distinct rows differ between two deliveries.

    A key is ``added``, ``removed`` or ``changed``. ``changed_columns`` names, in table order, the columns whose
    set of values over a changed key's rows differs; it is empty if values are only combined differently.
    """
    columns = before.columns
    sides = before.withColumn("__ta_side", F.lit(1)).unionByName(after.withColumn("__ta_side", F.lit(2)))
    rows = sides.groupBy(*[col(c) for c in columns]).agg(F.bit_or("__ta_side").alias("__ta_side"))
    cells = [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"), col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
        if c != key
    ]
    # Rows found in both deliveries count as well: a value may have moved from one row of a key to another.
    values = rows.select(col(key).alias("__ta_key"), "__ta_side", F.inline(F.array(*cells)))
    differing = values.groupBy("__ta_key", "position", "name", "value").agg(
        F.bit_or("__ta_side").alias("in_any"), F.bit_and("__ta_side").alias("in_all")
    )
    per_column = differing.groupBy("__ta_key", "position", "name").agg(
        (F.min("in_any") < 3).alias("differs"), F.bit_or("in_any").alias("in_any"), F.bit_and("in_all").alias("in_all")
    )
    per_key = per_column.groupBy("__ta_key").agg(
        F.bit_or("in_any").alias("in_any"),
        F.bit_and("in_all").alias("in_all"),
        F.sort_array(F.collect_list(F.when(F.col("differs"), F.struct("position", "name")))).alias("columns"),
    )
    change = F.when(F.col("in_any") == 1, "removed").when(F.col("in_any") == 2, "added").otherwise("changed")
    named = F.when(change == "changed", F.col("columns.name")).otherwise(F.array().cast("array<string>"))
    return per_key.where("in_all != 3").select(F.col("__ta_key").alias(key), change.alias("change"), named.alias("changed_columns"))


@dataclass(frozen=True)
class Entity:
    """A table to make: its key and the attributes that the key should determine."""

    name: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]


def settled_values(df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """For each entity, key and attribute, the value that most of the key's rows carry.

    ``(table_name, key_values, column_name, kept_value, n_kept, n_overruled, n_different)``: ties go to the
    smaller value, and NULL is kept only where a key has nothing else. Keys with a NULL are left out. All
    entities' facts are counted in one pass.
    """
    facts = []
    for entity in entities:
        key = F.array(*[col(k).cast("string") for k in entity.key])
        filled = reduce(Column.__and__, (col(k).isNotNull() for k in entity.key))
        for name in entity.attributes:
            number = col(name).cast("long") if df.schema[name].dataType.simpleString() != "string" else F.lit(None).cast("long")
            fact = F.struct(
                F.lit(entity.name).alias("table_name"), key.alias("key_values"), F.lit(name).alias("column_name"),
                number.alias("number"), col(name).cast("string").alias("value"),
            )
            facts.append(F.when(filled, fact))
    said = df.select(F.explode(F.array(*facts)).alias("fact")).where("fact IS NOT NULL").select("fact.*")
    of = ["table_name", "key_values", "column_name"]
    counted = said.groupBy(*of, "number", "value").agg(F.count(F.lit(1)).alias("n"))
    n = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    best = F.min(F.struct((-n).alias("n"), "number", "value")).alias("best")
    found = counted.groupBy(*of).agg(best, F.sum(n).alias("n_all"), F.count("value").alias("n_different"))
    return found.select(
        *of, F.col("best.value").alias("kept_value"), (-F.col("best.n")).alias("n_kept"),
        (F.col("n_all") + F.col("best.n")).alias("n_overruled"), "n_different",
    )


def entity_table(df: DataFrame, entity: Entity, settled: DataFrame) -> DataFrame:
    """The entity's table in the types of ``df``, one row for each key, from :func:`settled_values`."""
    own = settled.where(F.col("table_name") == entity.name).groupBy("key_values").agg(
        *[F.max(F.when(F.col("column_name") == a, F.col("kept_value"))).alias(f"a{i}") for i, a in enumerate(entity.attributes)]
    )
    keys = [F.col("key_values")[i].cast(df.schema[k].dataType).alias(k) for i, k in enumerate(entity.key)]
    return own.select(*keys, *[F.col(f"a{i}").cast(df.schema[a].dataType).alias(a) for i, a in enumerate(entity.attributes)])
