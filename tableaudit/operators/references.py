"""References between tables: foreign keys that the rows suggest, and repeated facts that contradict their owner.

To find foreign keys, all text and integer columns of all tables are compared at once. Each column's values are
counted before anything is shuffled, then brought together by value, so a value that every
column holds a million times is one row a column. A value's columns are few, and each pair
of a column and a key among them adds to a sum; no pair of columns is joined on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import col
from tableaudit.sources.scratch import stored

INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Longer texts are compared by their SHA-256, which keeps whole documents out of the shuffle.
LONGEST_VALUE = 64


def _column_values(df: DataFrame, numbers: Mapping[str, int]) -> DataFrame:
    """``(column, is_text, value, n)``: how many rows hold each value of the numbered columns."""
    cells = []
    for name, number in numbers.items():
        value, is_text = col(name).cast("string"), isinstance(df.schema[name].dataType, T.StringType)
        if is_text:
            # A digest is one character longer than any text that stands for itself.
            value = F.when(F.length(value) > LONGEST_VALUE, F.concat(F.lit("#"), F.sha2(value.cast("binary"), 256))).otherwise(value)
        cells.append(F.struct(F.lit(number).alias("column"), F.lit(is_text).alias("is_text"), value.alias("value")))
    return df.select(F.inline(F.array(*cells))).groupBy("column", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))


def foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column and key that share a value.

    A key is a column without NULLs in which no value repeats. ``n_values`` are the column's
    distinct values, ``n_missing`` those that the key lacks, and ``n_orphan_rows`` the rows that hold one
    of these; the reference ``holds`` if there are none. NULL refers to nothing. Text compares exactly and
    never equals an integer. Tables without rows, and columns of other types, give no rows.
    """
    names = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema.fields
        if isinstance(field.dataType, (T.StringType, *INTEGERS))
    ]
    numbers = {table: {c: i for i, (t, c) in enumerate(names) if t == table} for table in tables}
    parts = [_column_values(df, numbers[table]) for table, df in tables.items() if numbers[table]]
    spark = next(iter(tables.values())).sparkSession
    values = stored(reduce(DataFrame.unionByName, parts), "column-values")

    totals = values.groupBy("column").agg(F.sum("n").alias("n_rows"), F.count("value").alias("n_values"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"))
    # One row a column; the driver needs to know which columns are keys.
    known = {row["column"]: row for row in totals.collect()}
    keys = [c for c, row in known.items() if row["n_rows"] == row["n_values"]]
    columns = spark.createDataFrame(
        [(c, *names[c], row["n_values"], row["n_filled"] or 0) for c, row in known.items()],
        "column int, table_name string, column_name string, n_values bigint, n_filled bigint",
    )
    held = values.where("value IS NOT NULL").groupBy("is_text", "value").agg(F.collect_list(F.struct("column", "n")).alias("held"))
    of_keys = F.filter("held", lambda h: h["column"].isin(keys))
    shared = (
        held.where(F.size("held") > 1)
        .select("held", F.explode(of_keys).alias("key"))
        .select(F.col("key.column").alias("key"), F.inline("held"))
        .where("column != key")
        .groupBy("column", "key")
        .agg(F.count(F.lit(1)).alias("n_shared"), F.sum("n").alias("n_found"))
    )
    of = columns.select(F.col("column").alias("key"), F.col("table_name").alias("ref_table"), F.col("column_name").alias("ref_column"))
    return shared.join(F.broadcast(columns), "column").join(F.broadcast(of), "key").select(
        "table_name", "column_name", "ref_table", "ref_column", "n_values",
        (F.col("n_values") - F.col("n_shared")).alias("n_missing"),
        (F.col("n_filled") - F.col("n_found")).alias("n_orphan_rows"),
        (F.col("n_values") == F.col("n_shared")).alias("holds"),
    )


def _facts(df: DataFrame, facts: Mapping[str, Sequence[str]], value: str) -> DataFrame:
    """``(column_name, key_value, <value>)`` for each row, key column and fact that neither lacks."""
    cells = [
        F.struct(F.lit(fact).alias("column_name"), col(key).cast("string").alias("key_value"), col(fact).cast("string").alias(value))
        for key, names in facts.items()
        for fact in names
    ]
    return df.select(F.inline(F.array(*cells))).where(f"key_value IS NOT NULL AND {value} IS NOT NULL")


def contradictions(df: DataFrame, owners: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Values of ``df`` that differ from those of the table that owns the fact.

    ``owners`` maps a key column to its owner, in which no key repeats, and to the facts that ``df`` repeats
    beside the key. One row per ``column_name``, ``key_value`` and ``found_value`` has the ``owner_value``,
    ``n_rows`` with the found value and ``n_agreeing`` with the owner's. Text compares exactly. NULLs contradict
    nothing, and neither do keys or values that the owner lacks.
    """
    found = _facts(df, {key: facts for key, (_, facts) in owners.items()}, "found_value")
    counted = found.groupBy("column_name", "key_value", "found_value").agg(F.count(F.lit(1)).alias("n_rows"))
    owned = reduce(DataFrame.unionByName, (_facts(owner, {key: facts}, "owner_value") for key, (owner, facts) in owners.items()))
    agreeing = counted.select("column_name", "key_value", F.col("found_value").alias("owner_value"), F.col("n_rows").alias("n_agreeing"))
    known = owned.join(agreeing, ["column_name", "key_value", "owner_value"], "left")
    return counted.join(known, ["column_name", "key_value"]).where("found_value != owner_value").select(
        "column_name", "key_value", "found_value", "owner_value", "n_rows", F.coalesce("n_agreeing", F.lit(0).cast("long")).alias("n_agreeing")
    )
