"""Single-request audit jobs with their reports, dumps and database reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.columns import missing_names
from tableaudit.functions.render import report_lines
from tableaudit.operators.normal_forms import VERDICT_COLUMNS, AuditCase, audit_cases, normal_form_report
from tableaudit.plans import audits
from tableaudit.plans import registrar as R
from tableaudit.sources.reports import dump_lines, read_report, write_report
from tableaudit.sources.scratch import new_run_dir, report_dir
from tableaudit.sources.tables import read_table


def audit_and_report(
    df: DataFrame,
    table_name: str,
    key: list[str],
    columns: list[str],
    report_path: str,
    results_dir: str,
    mode: str = "append",
) -> DataFrame:
    """Resolve the names, audit, store the verdict row and write its six report lines.

    The verdict row is written once to ``results_dir`` and the report is
    rendered from that stored row, so the table is audited a single time.
    Raises ``ValueError`` before reading any row when a name is not exactly a
    column of ``df``.
    """
    absent = missing_names(df, key + columns)
    if absent:
        raise ValueError(f"columns not in {table_name}: {absent}")
    verdict = normal_form_report(df, key, columns, table_name=table_name)
    verdict.write.parquet(results_dir)
    stored = df.sparkSession.read.parquet(results_dir)
    write_report(report_lines(stored, []).withColumn("report_key", F.lit(table_name)), report_path, mode=mode)
    return stored


def normal_form_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normal-form audit of enrollment's natural key, appending its report."""
    run = new_run_dir(spark, "normal-form-audit")
    df = read_table(spark, data_dir, R.ENROLLMENT)
    return audit_and_report(
        df,
        R.ENROLLMENT,
        list(R.ENROLLMENT_KEY),
        ["student_name", "course_title", "grade"],
        report_dir(spark, "normal-form-audit"),
        os.path.join(run, "result"),
    ).select("table_name", *VERDICT_COLUMNS)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key audit of course_catalog: name checks, uniqueness, row dump and a fresh report."""
    run = new_run_dir(spark, "key-audit")
    spec = audits.spec_table(
        spark, [(1, "key", R.COURSE_CATALOG, ["course_code"], ["course_title", "credits", "dept_code"])]
    )
    statuses = audits.key_audit(
        spark,
        spec,
        read_table(spark, data_dir, R.CATALOG_COLUMNS),
        audits.reader_for(spark, data_dir),
        dump_dir=os.path.join(run, "dumps"),
        report_dir=report_dir(spark, "key-audit"),
    )
    return statuses.select("table_name", "status", "detail", "n_rows")


def key_audit_row_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course_catalog row as one tuple-style text line."""
    return dump_lines(read_table(spark, data_dir, R.COURSE_CATALOG))


DELIVERY_CASES = [
    AuditCase(("enroll_id",), ("student_id", "course_code", "term", "grade"), case_id="v1"),
    AuditCase(("enroll_id",), ("course_code", "course_title"), case_id="v2"),
    AuditCase(R.ENROLLMENT_KEY, ("student_name", "course_title", "grade"), case_id="v3"),
]


def audit_delivery(deliveries: DataFrame, table_name: str, report_path: str) -> DataFrame:
    """The verdicts of one delivery; its report lines follow those of earlier deliveries."""
    run = new_run_dir(deliveries.sparkSession, "delivery-audit")
    audit_cases(deliveries, DELIVERY_CASES).withColumn("table_name", F.lit(table_name)).write.parquet(run)
    verdicts = deliveries.sparkSession.read.parquet(run)
    write_report(report_lines(verdicts, ["case_id"]).withColumnRenamed("case_id", "report_key"), report_path)
    return verdicts.select("case_id", *VERDICT_COLUMNS)


def delivery_verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries' verdicts, audited one after the other, with those that changed since the first."""
    report = report_dir(spark, "deliveries")
    first, second = (audit_delivery(read_table(spark, data_dir, name), name, report) for name in R.DELIVERIES)
    flags = ["pk_valid", "nf1", "nf2", "nf3", "bcnf"]
    before = first.select("case_id", *[F.col(f).alias(f"{f}_before") for f in flags])
    changed = F.filter(F.array(*[F.when(F.col(f) != F.col(f"{f}_before"), f) for f in flags]), lambda f: f.isNotNull())
    runs = first.withColumn("delivery", F.lit(1)).unionByName(second.withColumn("delivery", F.lit(2)))
    return runs.join(before, "case_id").select("delivery", "case_id", *VERDICT_COLUMNS, changed.alias("changed_verdicts"))


REPORT_RUNS = [
    (R.TUTORING, ["student_id", "subject"], ["tutor_id"]),
    (R.COURSE_CATALOG, ["course_code"], ["dept_code", "dept_name"]),
]


def _two_reports(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    run = new_run_dir(spark, f"report-{mode}")
    report = os.path.join(run, "report")
    for i, (table, key, cols) in enumerate(REPORT_RUNS):
        df = read_table(spark, data_dir, table)
        audit_and_report(df, table, key, cols, report, os.path.join(run, f"result-{i}"), mode=mode)
    return read_report(spark, report)


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two audits appended to one report folder, read back in write order."""
    return _two_reports(spark, data_dir, "append").select("run", "line_no", "line")


def report_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two audits written to one folder in overwrite mode; only the second remains."""
    return _two_reports(spark, data_dir, "overwrite").select("line_no", "line")
