"""Normal-form audits of fixed case lists over the registrar and shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.render import report_lines
from tableaudit.operators.normal_forms import VERDICT_COLUMNS, AuditCase, audit_cases, audit_table_cases
from tableaudit.plans import registrar as R
from tableaudit.sources.tables import read_table

ACTIVE_TUTORING = "tutoring (status active)"


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    tables = {}
    for name in names:
        if name == ACTIVE_TUTORING:
            tables[name] = read_table(spark, data_dir, R.TUTORING).where(F.col("status") == "active")
        else:
            tables[name] = read_table(spark, data_dir, name)
    return tables


def _run(spark, data_dir, case_list, batch_size=16) -> DataFrame:
    tables = _tables(spark, data_dir, {source for _, source, _, _ in case_list})
    cases = [
        (source, AuditCase(key, cols, case_id=cid, table_name=R.TUTORING if source == ACTIVE_TUTORING else source))
        for cid, source, key, cols in case_list
    ]
    return audit_table_cases(tables, cases, batch_size)


REGISTRAR_CASES = [
    ("e1", R.ENROLLMENT, R.ENROLLMENT_KEY, ("student_name", "course_title", "grade")),
    ("e2", R.ENROLLMENT, ("enroll_id",), ("course_code", "course_title")),
    ("e3", R.ENROLLMENT, ("course_code", "term", "section"), ("instructor_id",)),
    ("t1", R.TUTORING, ("student_id", "subject"), ("tutor_id",)),
    ("t2", ACTIVE_TUTORING, ("student_id", "subject"), ("tutor_id",)),
    ("c1", R.COURSE_CATALOG, ("course_code",), ("course_title", "credits", "dept_code", "dept_name")),
    ("i1", R.ROSTER, ("instructor_id",), ("emails", "office")),
    ("r1", R.EVENTS, ("event_id",), ("event_time", "student_id", "course_code", "action")),
]


def normal_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key validity and 1NF to BCNF for the registrar audit cases, one row per case."""
    return _run(spark, data_dir, REGISTRAR_CASES).select("case_id", "table_name", *VERDICT_COLUMNS)


def render_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-line text report of every registrar audit case, numbered from 0."""
    return report_lines(normal_form_report(spark, data_dir), ["case_id"])


FIRST_FORM_CASES = [
    ("n1", R.ENROLLMENT, ("enroll_id",), ("student_id", "course_code", "term", "grade")),
    ("n2", R.TUTORING, ("student_id", "subject"), ("tutor_id",)),
    ("n3", R.ROSTER, ("instructor_id",), ("emails", "office")),
]


def check_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """1NF as the audit defines it: no two rows equal on the declared key and columns."""
    return _run(spark, data_dir, FIRST_FORM_CASES).select("case_id", "nf1")


SECOND_FORM_CASES = [
    ("p1", ACTIVE_TUTORING, ("student_id", "tutor_id"), ("subject", "sessions")),
    ("p2", R.ENROLLMENT, R.ENROLLMENT_KEY, ("student_name", "course_title")),
    ("p3", R.COURSE_CATALOG, ("dept_code", "level"), ("credits",)),
    ("p4", R.COURSE_CATALOG, ("course_code",), ("dept_code",)),
    ("p5", R.TUTORING, ("student_id", "subject"), ("tutor_id", "tutor_name")),
]


def check_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """2NF verdicts and the partial dependencies found."""
    out = _run(spark, data_dir, SECOND_FORM_CASES)
    return out.select("case_id", "nf2", F.col("partial_dependencies").alias("dependencies"))


THIRD_FORM_CASES = [
    ("q1", R.COURSE_CATALOG, ("course_code",), ("course_title", "credits", "dept_code", "dept_name")),
    ("q2", R.COURSE_CATALOG, ("course_code",), ("dept_code", "dept_name")),
    ("q3", R.ROSTER, ("instructor_id",), ("instructor_name", "dept_code", "rank")),
    ("q4", R.ENROLLMENT, ("enroll_id",), ("course_code", "course_title")),
]


def check_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """3NF verdicts and the columns that determine all non-key columns."""
    out = _run(spark, data_dir, THIRD_FORM_CASES)
    return out.select("case_id", "nf3", F.col("transitive_dependencies").alias("dependencies"))


BCNF_CASES = [
    ("b1", ACTIVE_TUTORING, ("student_id", "subject"), ("tutor_id",)),
    ("b2", R.COURSE_CATALOG, ("course_code",), ("dept_code",)),
    ("b3", R.ROSTER, ("instructor_id",), ("instructor_name",)),
    ("b4", R.COURSE_CATALOG, ("course_code",), ("course_title",)),
]


def check_bcnf(spark: SparkSession, data_dir: str) -> DataFrame:
    """BCNF verdicts and the non-key columns that determine a key column."""
    out = _run(spark, data_dir, BCNF_CASES)
    return out.select("case_id", "bcnf", F.col("bcnf_dependencies").alias("dependencies"))


SHARED_CASES = [
    ("d01", "nation", ("n_nationkey",), ("n_regionkey",)),
    ("d02", "region", ("r_regionkey",), ("r_name",)),
    ("d03", "customer", ("c_custkey",), ("c_name", "c_nationkey", "c_acctbal", "c_mktsegment")),
    ("d04", "orders", ("o_orderkey",), ("o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority")),
    ("d05", "lineitem", ("l_orderkey", "l_linenumber"), ("l_partkey", "l_extendedprice")),
    ("d06", "lineitem", ("l_orderkey", "l_linenumber"), ("l_returnflag",)),
    ("d07", "events", ("event_id", "user_id"), ("event_type",)),
    ("d08", "documents", ("doc_id",), ("text", "lang", "n_chars")),
    ("d10", "conversations", ("conv_id", "turn"), ("role",)),
    ("d17", "embeddings", ("vec_id",), ("embedding", "label")),
]


def shared_normal_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal-form verdicts of the shared benchmark tables, one row per case."""
    return _run(spark, data_dir, SHARED_CASES).select("case_id", "table_name", *VERDICT_COLUMNS)


def documents_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the documents table: key doc_id, columns text, lang and n_chars."""
    df = read_table(spark, data_dir, "documents")
    case = AuditCase(("doc_id",), ("text", "lang", "n_chars"))
    return audit_cases(df, [case]).select(*VERDICT_COLUMNS)


def normal_form_report_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment audited within each term: key student_id, course_code; columns grade, section.

    Counting by term is one grouped computation, not one job per term: every
    column set is grouped together with the term, and the per-term counts
    feed the same verdict rules.
    """
    from tableaudit.operators.grouped import grouped_audit

    df = read_table(spark, data_dir, R.ENROLLMENT)
    case = AuditCase(("student_id", "course_code"), ("grade", "section"))
    return grouped_audit(df, ["term"], case).select("term", *VERDICT_COLUMNS)


def view_normal_form_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the section-staffing view derived from enrollment."""
    df = read_table(spark, data_dir, R.ENROLLMENT)
    names = ["course_code", "term", "section", "instructor_id", "instructor_name"]
    view = df.groupBy(*names).count().drop("count")
    case = AuditCase(("course_code", "term", "section"), ("instructor_id", "instructor_name"))
    return audit_cases(view, [case]).select(*VERDICT_COLUMNS)
