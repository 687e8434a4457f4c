"""Audit jobs: many requests at once, each ending in a status row.

A request names a table, a key list and a non-key list. The name checks run
as joins of the request table against the column catalog; only the small
per-request outcome comes back to the driver. Data checks are then planned
per table, so all requests on one table share one scan and one counting plan
(see :mod:`tableaudit.operators.cardinality`).

Key audit statuses, first failure wins: ``invalid_input``, ``missing_table``,
``missing_key_column``, ``duplicate_key``, ``missing_column``, ``ok``; plus
``error`` when the rows a check needs cannot be read. Normal-form audit
statuses: ``invalid_input``, ``missing_table``, ``missing_key_column``,
``missing_column``, ``error``, ``ok``; ok requests carry the verdicts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.columns import missing_names, unique_names
from tableaudit.functions.render import key_audit_lines, report_lines, tuple_line
from tableaudit.operators import catalog as cat
from tableaudit.operators.keys import key_uniqueness
from tableaudit.operators.normal_forms import VERDICT_COLUMNS, AuditCase, audit_table_cases
from tableaudit.sources.reports import write_report

TableReader = Callable[[str], "DataFrame | None"]

KEY_STATUS_SCHEMA = "spec_id bigint, table_name string, status string, detail string, n_rows bigint"
NF_STATUS_SCHEMA = (
    "spec_id bigint, table_name string, status string, detail string, n_rows bigint, "
    "pk_valid boolean, nf1 boolean, nf2 boolean, nf3 boolean, bcnf boolean, highest_form string"
)


@dataclass
class Request:
    spec_id: int
    table_name: str
    key_cols: list[str]
    nonkey_cols: list[str]
    status: str | None = None
    detail: str | None = None


def name_checks(specs: DataFrame, catalog: DataFrame, kind: str) -> list[Request]:
    """Run the name checks for requests of ``kind`` and collect one outcome per request.

    The outcome is ``status`` set for the first failing name check, or left
    ``None`` when the request goes on to the data checks.
    """
    chosen = specs.where(F.col("audit_kind") == kind)
    valid = chosen.select(cat.SPEC_ID, cat.spec_is_valid(kind == "key").alias("is_valid"))
    exists = cat.tables_exist(chosen, catalog).select(cat.SPEC_ID, "table_exists")
    miss_key = cat.first_missing(cat.missing_key_columns(chosen, catalog), "missing_key")
    miss_col = cat.first_missing(cat.missing_columns(chosen, catalog), "missing_col")
    outcome = (
        chosen.select(cat.SPEC_ID, "table_name", "key_cols", "nonkey_cols")
        .join(valid, cat.SPEC_ID, "left")
        .join(exists, cat.SPEC_ID, "left")
        .join(miss_key, cat.SPEC_ID, "left")
        .join(miss_col, cat.SPEC_ID, "left")
    )
    requests = []
    # One row per request: the request table is small by nature.
    for r in outcome.orderBy(cat.SPEC_ID).collect():
        req = Request(r.spec_id, r.table_name, list(r.key_cols or []), list(r.nonkey_cols or []))
        if not r.is_valid:
            req.status = "invalid_input"
        elif not r.table_exists:
            req.status, req.detail = "missing_table", r.table_name
        elif r.missing_key is not None:
            req.status, req.detail = "missing_key_column", r.missing_key
        elif kind == "normal_form" and r.missing_col is not None:
            req.status, req.detail = "missing_column", r.missing_col
        else:
            req.detail = r.missing_col  # the key audit reports it after the uniqueness check
        requests.append(req)
    return requests


def _readable(reader: TableReader, requests: list[Request], names_of) -> dict[str, DataFrame]:
    """Tables of the pending requests that can be read with every name a request needs."""
    frames: dict[str, DataFrame | None] = {}
    for req in requests:
        if req.status is not None:
            continue
        if req.table_name not in frames:
            frames[req.table_name] = reader(req.table_name)
        df = frames[req.table_name]
        if df is None or missing_names(df, names_of(req)):
            req.status, req.detail = "error", None
    return {k: v for k, v in frames.items() if v is not None}


def key_audit(
    spark: SparkSession,
    specs: DataFrame,
    catalog: DataFrame,
    reader: TableReader,
    dump_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Key audit of every ``key`` request; one status row per request.

    Passing tables are dumped as tuple-style text under ``dump_dir``, one
    folder ``spec_id=<id>`` per request, each table read once for all its
    requests. The report of this run replaces ``report_dir``'s content.
    """
    requests = name_checks(specs, catalog, "key")
    frames = _readable(reader, requests, lambda r: r.key_cols)
    pending = [r for r in requests if r.status is None]

    # Uniqueness of every pending key, one counting plan per table.
    parts = []
    for table in unique_names(r.table_name for r in pending):
        keys = unique_names(tuple(r.key_cols) for r in pending if r.table_name == table)
        parts.append(key_uniqueness(frames[table], [list(k) for k in keys]).withColumn("table_name", F.lit(table)))
    unique: dict[tuple[str, tuple[str, ...]], tuple[bool, int]] = {}
    if parts:
        flags = parts[0]
        for p in parts[1:]:
            flags = flags.unionByName(p)
        # One row per distinct (table, key): group counts only.
        unique = {(r.table_name, tuple(r.key_columns)): (r.is_unique, r.n_rows) for r in flags.collect()}

    n_rows: dict[int, int] = {}
    for req in pending:
        is_unique, n = unique[(req.table_name, tuple(req.key_cols))]
        if not is_unique:
            req.status, req.detail = "duplicate_key", None
        elif req.detail is not None:
            req.status = "missing_column"
        else:
            req.status = "ok"
            n_rows[req.spec_id] = n

    ok = [r for r in requests if r.status == "ok"]
    if dump_dir is not None:
        for table in unique_names(r.table_name for r in ok):
            df = frames[table]
            ids = [r.spec_id for r in ok if r.table_name == table]
            lines = df.select(tuple_line(df).alias("value"))
            # One scan per table; each line once per request on it, written by the executors.
            lines = lines.withColumn("spec_id", F.explode(F.array(*[F.lit(i).cast("long") for i in ids])))
            lines.write.mode("append").partitionBy("spec_id").text(dump_dir)

    statuses = spark.createDataFrame(
        [
            Row(
                spec_id=r.spec_id,
                table_name=r.table_name,
                status=r.status,
                detail=r.detail if r.status in ("missing_table", "missing_key_column", "missing_column") else None,
                n_rows=n_rows.get(r.spec_id),
            )
            for r in requests
        ],
        KEY_STATUS_SCHEMA,
    )
    if report_dir is not None:
        lines = key_audit_lines(statuses, ["spec_id"]).select(
            F.col("spec_id").cast("string").alias("report_key"), "line_no", "line"
        )
        write_report(lines, report_dir, mode="overwrite")
    return statuses


def normal_form_audit(
    spark: SparkSession,
    specs: DataFrame,
    catalog: DataFrame,
    reader: TableReader,
    report_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Normal-form audit of every ``normal_form`` request; one row per request.

    Requests over the same table share one counting plan. When
    ``results_dir`` is given the rows are written there first, and the report
    and the result are read from that table, so the audit runs once.
    """
    requests = name_checks(specs, catalog, "normal_form")
    frames = _readable(reader, requests, lambda r: r.key_cols + r.nonkey_cols)
    pending = [r for r in requests if r.status is None]
    failed = spark.createDataFrame(
        [
            Row(spec_id=r.spec_id, table_name=r.table_name, status=r.status, detail=r.detail)
            for r in requests
            if r.status is not None
        ],
        "spec_id bigint, table_name string, status string, detail string",
    )
    for c in VERDICT_COLUMNS:
        failed = failed.withColumn(c, F.lit(None).cast("string" if c == "highest_form" else (
            "bigint" if c == "n_rows" else "boolean")))
    result = failed
    if pending:
        cases = [
            (r.table_name, AuditCase(tuple(r.key_cols), tuple(r.nonkey_cols), case_id=str(r.spec_id), table_name=r.table_name))
            for r in pending
        ]
        verdicts = audit_table_cases(frames, cases).select(
            F.col("case_id").cast("long").alias("spec_id"),
            "table_name",
            F.lit("ok").alias("status"),
            F.lit(None).cast("string").alias("detail"),
            *VERDICT_COLUMNS,
        )
        result = failed.unionByName(verdicts)
    if results_dir is not None:
        result.write.parquet(results_dir)
        result = spark.read.parquet(results_dir)
    if report_dir is not None and pending:
        ok = result.where(F.col("status") == "ok")
        lines = report_lines(ok, ["spec_id"]).select(
            F.col("spec_id").cast("string").alias("report_key"), "line_no", "line"
        )
        write_report(lines, report_dir, mode="append")
    return result


def reader_for(spark: SparkSession, data_dir: str) -> TableReader:
    """Read tables of a Parquet data set folder by exact name."""
    from tableaudit.sources.tables import try_read_table

    return lambda name: try_read_table(spark, data_dir, name)


def spec_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A request table from ``(spec_id, audit_kind, table_name, key_cols, nonkey_cols)`` tuples."""
    return spark.createDataFrame(
        rows, "spec_id bigint, audit_kind string, table_name string, key_cols array<string>, nonkey_cols array<string>"
    )
