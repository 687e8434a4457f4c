"""Column references and name-list helpers.

Audits take column names from users, so names are always quoted before they
reach Spark: a name with a dot or a backtick must stay one column name and
never become an expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference for an exact column name."""
    return F.col(quote(name))


def unique_names(names: Iterable[str]) -> list[str]:
    """Names in first-appearance order, each once."""
    seen: dict[str, None] = {}
    for name in names:
        seen.setdefault(name, None)
    return list(seen)


def missing_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Names that are not exactly (case and spaces included) columns of ``df``."""
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless every name is exactly a column of ``df``."""
    missing = missing_names(df, names)
    if missing:
        raise ValueError(f"columns not in table: {missing}")


def sql_string(text: str) -> str:
    """A SQL string literal of ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
