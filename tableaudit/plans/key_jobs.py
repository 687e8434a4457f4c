"""Key and duplicate audits of the registrar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.columns import col, unique_names
from tableaudit.operators import keys, profile
from tableaudit.operators.normal_forms import AuditCase, audit_table_cases
from tableaudit.plans import registrar as R
from tableaudit.sources.tables import read_table


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key values of enrollment held by more than one row, with row counts."""
    return keys.duplicate_groups(read_table(spark, data_dir, R.ENROLLMENT), R.ENROLLMENT_KEY)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows occurring more than once with every column equal, with copy counts."""
    return keys.duplicate_rows(read_table(spark, data_dir, R.ENROLLMENT))


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrollment row whose natural key another row shares, with the group size."""
    return keys.duplicate_key_rows(read_table(spark, data_dir, R.ENROLLMENT), R.ENROLLMENT_KEY)


def duplicate_key_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repeated enrollment key, the columns whose values differ in the group."""
    return keys.duplicate_key_detail(read_table(spark, data_dir, R.ENROLLMENT), R.ENROLLMENT_KEY)


CANDIDATE_KEYS = [
    (R.ENROLLMENT, ("enroll_id",)),
    (R.ENROLLMENT, R.ENROLLMENT_KEY),
    (R.EVENTS, ("event_id",)),
    (R.TUTORING, ("student_id", "subject")),
    (R.COURSE_CATALOG, ("course_code",)),
    (R.ROSTER, ("instructor_id",)),
    (R.ROSTER, ("instructor_name",)),
]


def key_uniqueness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each candidate key of the registrar tables identifies rows."""
    parts = []
    for table in unique_names(t for t, _ in CANDIDATE_KEYS):
        df = read_table(spark, data_dir, table)
        table_keys = [list(k) for t, k in CANDIDATE_KEYS if t == table]
        parts.append(
            keys.key_uniqueness(df, table_keys).select(F.lit(table).alias("table_name"), "key_name", "is_unique")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimality of the composite keys: whether each member column alone identifies rows."""
    parts = []
    for table, key in [(R.ENROLLMENT, R.ENROLLMENT_KEY), (R.TUTORING, ("student_id", "subject"))]:
        df = read_table(spark, data_dir, table)
        flags = keys.key_column_uniqueness(df, key)
        parts.append(flags.select(F.lit(table).alias("table_name"), "column_name", "n_distinct", "is_unique"))
    return parts[0].unionByName(parts[1])


PRIMARY_KEY_CASES = [
    ("k1", R.ENROLLMENT, ("enroll_id",)),
    ("k2", R.ENROLLMENT, R.ENROLLMENT_KEY),
    ("k3", R.TUTORING, ("student_id", "subject")),
    ("k4", R.COURSE_CATALOG, ("course_code",)),
    ("k5", R.COURSE_CATALOG, ("dept_code", "level")),
    ("k6", R.ROSTER, ("instructor_id",)),
    ("k7", R.EVENTS, ("event_id",)),
    ("k8", R.TUTORING, ("student_id", "student_id")),
]


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each declared key is a valid primary key, minimality included."""
    tables = {t: read_table(spark, data_dir, t) for _, t, _ in PRIMARY_KEY_CASES}
    cases = [(t, AuditCase(k, (), case_id=cid, table_name=t)) for cid, t, k in PRIMARY_KEY_CASES]
    return audit_table_cases(tables, cases).select("case_id", "pk_valid")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each registrar table."""
    parts = [
        keys.row_count(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "n_rows")
        for t in R.REGISTRAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of enrollment natural-key groups by group size."""
    return keys.group_size_histogram(read_table(spark, data_dir, R.ENROLLMENT), R.ENROLLMENT_KEY)


def top_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty enrollment export row ids that repeat most often."""
    return profile.top_repeated_values(read_table(spark, data_dir, R.ENROLLMENT), "enroll_id", k=20, min_count=2)


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent enrollment course codes with their share of rows."""
    return profile.hot_values(read_table(spark, data_dir, R.ENROLLMENT), "course_code", k=10)


def event_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated registration event ids: copies, whether content agrees, first and last landing."""
    events = read_table(spark, data_dir, R.EVENTS)
    detail = keys.duplicate_key_detail(
        events,
        ["event_id"],
        ignore=["ingest_time"],
        extra_aggs=[F.min("ingest_time").alias("first_ingest"), F.max("ingest_time").alias("last_ingest")],
    )
    return detail.select(
        "event_id",
        F.col("n_rows").alias("n_copies"),
        (F.size("differing_columns") == 0).alias("content_agrees"),
        "first_ingest",
        "last_ingest",
    )


def scan_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole enrollment table as stored."""
    return read_table(spark, data_dir, R.ENROLLMENT)


def project_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment restricted to an audit's declared key and columns, each name once."""
    df = read_table(spark, data_dir, R.ENROLLMENT)
    names = unique_names(list(R.ENROLLMENT_KEY) + ["grade", "term", "student_name"])
    return df.select(*[col(n) for n in names])


# Reference SQL of the jobs above, over views named after the tables. Tests
# run it on an independent engine and compare the rows.

DUPLICATE_KEY_GROUPS_SQL = """
SELECT student_id, course_code, term, COUNT(*) AS n_rows
FROM enrollment
GROUP BY student_id, course_code, term
HAVING COUNT(*) > 1
"""

ENROLLMENT_COLUMNS_SQL = (
    "enroll_id, student_id, student_name, student_email, major, course_code, course_title, credits, "
    "dept_code, dept_name, term, section, instructor_id, instructor_name, grade, enrolled_at, notes"
)

DUPLICATE_ROWS_SQL = f"""
SELECT {ENROLLMENT_COLUMNS_SQL}, COUNT(*) AS n_copies
FROM enrollment
GROUP BY {ENROLLMENT_COLUMNS_SQL}
HAVING COUNT(*) > 1
"""

GROUP_SIZE_HISTOGRAM_SQL = """
SELECT group_size, COUNT(*) AS n_groups
FROM (SELECT COUNT(*) AS group_size FROM enrollment GROUP BY student_id, course_code, term) g
GROUP BY group_size
"""

TOP_DUPLICATE_KEYS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, enroll_id) AS INTEGER) AS rank, enroll_id, n_rows
FROM (SELECT enroll_id, COUNT(*) AS n_rows FROM enrollment GROUP BY enroll_id HAVING COUNT(*) >= 2) c
ORDER BY n_rows DESC, enroll_id
LIMIT 20
"""

HOT_KEY_REPORT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, course_code) AS INTEGER) AS rank, course_code, n_rows,
       CAST(n_rows AS DOUBLE) / (SELECT COUNT(*) FROM enrollment) AS share
FROM (SELECT course_code, COUNT(*) AS n_rows FROM enrollment GROUP BY course_code) c
ORDER BY n_rows DESC, course_code
LIMIT 10
"""

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in R.REGISTRAR_TABLES
)


def _unique_sql(table: str, columns: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{columns}' AS key_name, NOT EXISTS "
        f"(SELECT 1 FROM {table} GROUP BY {columns} HAVING COUNT(*) > 1) AS is_unique"
    )


KEY_UNIQUENESS_FLAGS_SQL = " UNION ALL ".join(_unique_sql(t, ",".join(k)) for t, k in CANDIDATE_KEYS)
