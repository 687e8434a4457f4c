"""Audits of keys, dependencies, profiles and requests against plain Python over the same rows."""

import os
from collections import Counter, defaultdict

import pytest
from tableaudit.operators.keys import duplicate_key_detail
from tableaudit.plans import  key_jobs, profile_jobs
from tableaudit.plans import registrar as R

from .reference import duckdb_rows


class Table:
    """All rows of a Parquet table, read without Spark."""

    def __init__(self, data_dir, name):
        self.types = {row[0]: row[1] for row in duckdb_rows(data_dir, f"DESCRIBE {name}")}
        self.columns = list(self.types)
        self.rows = [tuple(map(_plain, row)) for row in duckdb_rows(data_dir, f"SELECT * FROM {name}")]

    def pick(self, *names):
        at = [self.columns.index(n) for n in names]
        return [tuple(row[i] for i in at) for row in self.rows]

    def groups(self, *names):
        held = defaultdict(list)
        for key, row in zip(self.pick(*names), self.rows):
            held[key].append(row)
        return held


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _found(df):
    return Counter(tuple(map(_plain, row)) for row in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def enrollment(data_dir):
    return Table(data_dir, "enrollment")


def test_whole_rows(spark, data_dir, enrollment):
    scanned = key_jobs.scan_enrollment(spark, data_dir)
    assert scanned.columns == enrollment.columns
    assert _found(scanned) == Counter(enrollment.rows)
    declared = key_jobs.project_declared(spark, data_dir)
    assert declared.columns == ["student_id", "course_code", "term", "grade", "student_name"]
    assert _found(declared) == Counter(enrollment.pick(*declared.columns))


def test_rows_and_differences_of_repeated_keys(spark, data_dir, enrollment):
    repeated = {key: rows for key, rows in enrollment.groups(*R.ENROLLMENT_KEY).items() if len(rows) > 1}
    assert _found(key_jobs.duplicate_key_rows(spark, data_dir)) == Counter((*row, len(rows)) for rows in repeated.values() for row in rows)
    wanted = Counter(
        (*key, len(rows), tuple(c for i, c in enumerate(enrollment.columns) if c not in R.ENROLLMENT_KEY and len({r[i] for r in rows}) > 1))
        for key, rows in repeated.items()
    )
    assert _found(key_jobs.duplicate_key_detail(spark, data_dir)) == wanted


def test_differences_with_nulls_in_key_and_values(spark):
    rows = [(None, "a", None), (None, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, None, None), (2, None, None), (3, "a", "a")]
    df = spark.createDataFrame(rows, "k int, v string, w string")
    assert _found(duplicate_key_detail(df, ["k"])) == Counter([(None, 2, ("w",)), (1, 2, ("v",)), (2, 2, ())])


def test_redelivered_events(spark, data_dir):
    events = Table(data_dir, "registration_events")
    landed = events.columns.index("ingest_time")
    wanted = Counter(
        (key[0], len(rows), len({r[:landed] + r[landed + 1 :] for r in rows}) == 1, min(r[landed] for r in rows), max(r[landed] for r in rows))
        for key, rows in events.groups("event_id").items()
        if len(rows) > 1
    )
    assert _found(key_jobs.event_redelivery_audit(spark, data_dir)) == wanted


def test_key_columns_alone(spark, data_dir, enrollment):
    wanted = Counter()
    for name, table, key in (("enrollment", enrollment, R.ENROLLMENT_KEY), ("tutoring", Table(data_dir, "tutoring"), ("student_id", "subject"))):
        for column in key:
            distinct = len(set(table.pick(column)))
            wanted[name, column, distinct, distinct == len(table.rows)] += 1
    assert _found(key_jobs.key_column_uniqueness(spark, data_dir)) == wanted


def _errors(table, dependencies):
    for lhs, rhs in dependencies:
        groups = defaultdict(Counter)
        for left, right in zip(table.pick(*lhs), table.pick(*rhs)):
            groups[left][right] += 1
        yield ",".join(lhs), ",".join(rhs), sum(counts.total() - max(counts.values()) for counts in groups.values())


def test_column_profiles(spark, data_dir, enrollment):
    n_rows, wanted = len(enrollment.rows), Counter()
    for position, column in enumerate(enrollment.columns, 1):
        values = [value for value, in enrollment.pick(column)]
        wanted[column, position, n_rows, values.count(None), len(set(values)), len(set(values)) == n_rows] += 1
    assert _found(profile_jobs.column_profile(spark, data_dir)) == wanted
