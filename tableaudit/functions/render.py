"""Text renderings built from Spark expressions only.

* :func:`tuple_line` renders a row the way the key audit's dump prints it:
  ``(v1, v2, ...)``, NULL as ``None``, strings unquoted, arrays as
  ``[a, b]`` and structs as ``(a, b)``.
* :func:`report_lines` turns verdict rows into the six-line normal-form report.
* :func:`key_audit_lines` turns key-audit status rows into the key report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import col

NONE = "None"


def render_value(value: Column, dtype: T.DataType) -> Column:
    """Text of one value; NULL renders as ``None``."""
    if isinstance(dtype, T.ArrayType):
        inner = F.transform(value, lambda x: render_value(x, dtype.elementType))
        text = F.concat(F.lit("["), F.array_join(inner, ", "), F.lit("]"))
    elif isinstance(dtype, T.StructType):
        parts = [render_value(value.getField(f.name), f.dataType) for f in dtype.fields]
        text = F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))
    elif isinstance(dtype, T.MapType):
        entries = F.transform(
            F.map_entries(value),
            lambda e: F.concat(
                render_value(e["key"], dtype.keyType), F.lit(": "), render_value(e["value"], dtype.valueType)
            ),
        )
        text = F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(value, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, T.StringType):
        text = value
    else:
        text = value.cast("string")
    return F.when(value.isNull(), F.lit(NONE)).otherwise(text)


def tuple_line(df: DataFrame) -> Column:
    """One dump line for each row of ``df``, all columns in table order."""
    parts = [render_value(col(f.name), f.dataType) for f in df.schema.fields]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def _flag(value: Column) -> Column:
    return F.when(value, F.lit("Y")).otherwise(F.lit("N"))


def report_line_array(verdict: DataFrame, name_col: str = "table_name") -> Column:
    """The six report lines of a verdict row as an array of strings."""
    return F.array(
        F.col(name_col).cast("string"),
        F.concat(F.lit("PK\t"), F.when(F.col("pk_valid"), F.lit("valid")).otherwise(F.lit("invalid"))),
        F.concat(F.lit("1NF\t"), _flag(F.col("nf1"))),
        F.concat(F.lit("2NF\t"), _flag(F.col("nf2"))),
        F.concat(F.lit("3NF\t"), _flag(F.col("nf3"))),
        F.concat(F.lit("BCNF\t"), _flag(F.col("bcnf"))),
    )


def report_lines(verdicts: DataFrame, id_cols: list[str], name_col: str = "table_name") -> DataFrame:
    """Six rows per verdict row: ``id_cols``, ``line_no`` (0 to 5) and ``line``."""
    return verdicts.select(
        *[F.col(c) for c in id_cols],
        F.posexplode(report_line_array(verdicts, name_col)).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))


CONNECTED = "Connection Successful"


def key_audit_line_array() -> Column:
    """The key audit's report for a status row, up to its first failing check.

    Expects ``table_name``, ``status`` and ``detail``. Statuses without a
    report (``invalid_input``, ``error``) give an empty array.
    """
    status, detail = F.col("status"), F.col("detail")
    head = [F.lit(CONNECTED), F.col("table_name")]
    pk_yes = F.lit("PK:\t\tYes")
    return (
        F.when(status == "missing_table", F.array(*head, F.lit("Table does not exist.")))
        .when(
            status == "missing_key_column",
            F.array(*head, F.concat(F.lit("Primary key "), detail, F.lit(" does not exist."))),
        )
        .when(status == "duplicate_key", F.array(*head, F.lit("PK:\t\tNo")))
        .when(
            status == "missing_column",
            F.array(*head, pk_yes, F.concat(F.lit("Column "), detail, F.lit(" does not exist."))),
        )
        .when(status == "ok", F.array(*head, pk_yes, F.lit("Fetched rows:")))
        .otherwise(F.array().cast("array<string>"))
    )


def key_audit_lines(statuses: DataFrame, id_cols: list[str]) -> DataFrame:
    """Numbered key-report lines: ``id_cols``, ``line_no`` and ``line``."""
    return statuses.select(
        *[F.col(c) for c in id_cols],
        F.posexplode(key_audit_line_array()).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))
