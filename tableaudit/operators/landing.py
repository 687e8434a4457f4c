"""Landed JSON lines as typed rows, for tables that are audited only after loading."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tableaudit.functions.columns import col

_MOMENT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?")
_WHOLE = re.compile(r"-?[0-9]{1,19}")
_BITS = {T.IntegerType(): 31, T.LongType(): 63}


class _Number(str):
    """A JSON number as written."""


class _Members(list):
    """An object's names and values in their order, repeated names included."""


def _not_json(name: str) -> None:
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number, parse_constant=_not_json)


def _typed(value: object, kind: T.DataType) -> object:
    """``value`` as the column type ``kind``; raises ``ValueError`` if it doesn't fit."""
    if value is None:
        return None
    if kind in _BITS:
        if isinstance(value, _Number) and _WHOLE.fullmatch(value) and -(1 << _BITS[kind]) <= int(value) < 1 << _BITS[kind]:
            return int(value)
    elif type(value) is str:
        if kind == T.StringType():
            value.encode()  # half of a surrogate pair is no text
            return value
        if _MOMENT.fullmatch(value):
            return datetime.fromisoformat(value)
    raise ValueError(value)


def typed_row(line: str | None, schema: T.StructType, required: Collection[str]) -> dict[str, object] | None:
    """The row that a JSON line stands for, or ``None`` if it doesn't fit ``schema``."""
    kinds = {field.name.lower(): field for field in schema.fields}
    row: dict[str, object] = {}
    try:
        members = _DECODER.decode(line or "")
        if not isinstance(members, _Members):
            return None
        for name, value in members:
            field = kinds.get(name.strip(" ").lower())
            if field is None:
                continue
            if field.name in row:
                return None
            row[field.name] = _typed(value, field.dataType)
    except (ValueError, RecursionError):
        return None
    return None if any(row.get(name) is None for name in required) else row


def with_typed_rows(lines: DataFrame, text: str, schema: T.StructType, required: Collection[str], name: str = "loaded") -> DataFrame:
    """``lines`` with one more column ``name``: the row in ``schema`` that the JSON text stands for, or NULL.

    ``schema`` may hold strings, whole numbers and timestamps without zone. A name in the JSON object means the
    column that it equals but for case and outer spaces; other names are ignored. The row is NULL if the text is
    NULL or not exactly one JSON object, if a value has another type or is out of range, if two names mean one
    column, or if a ``required`` column has no value. Numbers with a fraction or exponent aren't whole.
    """
    unknown = {f.dataType for f in schema.fields} - {T.StringType(), T.TimestampNTZType(), *_BITS}
    if unknown:
        raise ValueError(f"unsupported column types: {sorted(map(str, unknown))}")
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([typed_row(line, schema, required) for line in texts.to_pylist()], arrow_type)

    return lines.withColumn(name, rows(col(text)))
