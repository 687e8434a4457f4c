"""Values that differ only in spelling, which break dependencies and hide repeated keys."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.functions.columns import col

#: A hyphen directly between two letters or digits.
_HYPHEN = re.compile(r"(?<=[^\W_])-(?=[^\W_])")


def plain_spelling(value: str) -> str:
    """``value`` with composed accents and lower-case letters, without inner hyphens and needless white space."""
    lowered = unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).lower())
    return " ".join(_HYPHEN.sub("", lowered).split())


def spelling_variants(df: DataFrame) -> DataFrame:
    """One row per text column and group of two or more values with the same plain spelling.

    ``main_value`` is the one in most rows (of equal ones the smaller), ``variants`` the others in binary
    order, ``n_rows`` the rows with any of them and ``n_variant_rows`` those without the main value. Rows are
    counted first, so each distinct value is respelled once. NULL belongs to no group.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        raise ValueError("no text columns")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in texts])
    counted = df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_spelling)

    groups = counted.groupBy("column_name", plain("value").alias("spelling")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("main"),
        F.sort_array(F.collect_list("value")).alias("values"),
        F.sum("n").alias("n_rows"),
    )
    return groups.where(F.size("values") > 1).select(
        "column_name",
        F.col("main.value").alias("main_value"),
        F.array_except("values", F.array("main.value")).alias("variants"),
        "n_rows",
        (F.col("n_rows") + F.col("main.n")).alias("n_variant_rows"),
    )
