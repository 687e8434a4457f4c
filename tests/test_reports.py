"""Reports and row dumps, read back as written."""

import os

from tableaudit.operators.normal_forms import normal_form_report
from tableaudit.plans import audits, report_jobs
from tableaudit.sources.reports import current_edition, dump_lines, read_report, write_report
from tableaudit.sources.scratch import report_dir


def test_dumped_rows_render_nulls_as_none(spark):
    schema = "id int, ok boolean, office struct<building: string, room: string>, mails array<string>, flags map<string, boolean>"
    rows = [(1, True, ("A", None), ["x", None], {"k": None}), (2, None, None, None, None), (None, False, (None, None), [], {})]
    lines = {r.line for r in dump_lines(spark.createDataFrame(rows, schema)).collect()}
    assert lines == {
        "(1, True, (A, None), [x, None], {k: None})",
        "(2, None, None, None, None)",
        "(None, False, (None, None), [], {})",
    }


def _lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no int, line string")


def test_appended_reports_follow_and_replacing_ones_stand_alone(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    read = lambda: sorted((r.run, r.line) for r in read_report(spark, path).collect())
    write_report(_lines(spark, "a", "b"), path)
    write_report(_lines(spark, "c"), path)
    assert read() == [(1, "a"), (1, "b"), (2, "c")]
    write_report(_lines(spark, "d"), path, mode="overwrite")
    write_report(_lines(spark, "e"), path)
    assert read() == [(1, "d"), (2, "e")]
    write_report(_lines(spark), path, mode="overwrite")
    assert read() == []


def test_a_second_audit_appends_and_a_second_key_audit_replaces(spark, small_dir):
    held = lambda name: read_report(spark, report_dir(spark, name)).count()
    report_jobs.normal_form_audit(spark, small_dir).collect()
    before = held("normal-form-audit")
    report_jobs.normal_form_audit(spark, small_dir).collect()
    assert held("normal-form-audit") == before + 6
    for _ in range(2):
        report_jobs.key_audit(spark, small_dir).collect()
        assert held("key-audit") == 4
        assert spark.read.parquet(current_edition(spark, report_dir(spark, "key-audit"))).count() == 4


def test_keys_whose_joined_names_are_equal_have_their_own_answers(spark, scratch_dir):
    table = spark.createDataFrame([(1, 1, 5), (1, 2, 5)], "a int, b int, `a,b` int")
    catalog = spark.createDataFrame([("db", "t", c) for c in table.columns], "table_schema string, table_name string, column_name string")
    specs = audits.spec_table(spark, [(1, "key", "t", ["a", "b"], ["a"]), (2, "key", "t", ["a,b"], ["a"])])
    dumps = os.path.join(scratch_dir, "dumps")
    got = {r.spec_id: r.status for r in audits.key_audit(spark, specs, catalog, {"t": table}.get, dump_dir=dumps).collect()}
    assert got == {1: "ok", 2: "duplicate_key"}
    assert sorted(r.value for r in spark.read.text(dumps).select("value").collect()) == ["(1, 1, 5)", "(1, 2, 5)"]


def test_deliveries_add_to_one_report(spark, small_dir):
    path = report_dir(spark, "deliveries")
    verdicts = {}
    for run in (1, 2):
        rows = report_jobs.delivery_verdict_history(spark, small_dir).collect()
        lines = sorted((r.run, r.report_key, r.line_no, r.line) for r in read_report(spark, path).collect())
        assert len(lines) == 36 * run
        assert lines[: len(verdicts)] == list(verdicts)
        verdicts = lines
    assert [line for *_, no, line in lines if no == 0] == (["enrollment_export_1"] * 3 + ["enrollment_export_2"] * 3) * 2
    by_case = {(r.delivery, r.case_id): r for r in rows}
    assert len(by_case) == len(rows) == 6
    for (delivery, case), row in by_case.items():
        table = spark.read.parquet(os.path.join(small_dir, f"enrollment_export_{delivery}.parquet"))
        spec = next(c for c in report_jobs.DELIVERY_CASES if c.case_id == case)
        assert row.n_rows == table.count()
        assert row.pk_valid == (normal_form_report(table, spec.key, spec.columns).first().pk_valid)
        flags = ("pk_valid", "nf1", "nf2", "nf3", "bcnf")
        assert row.changed_verdicts == [f for f in flags if row[f] != by_case[1, case][f]]
