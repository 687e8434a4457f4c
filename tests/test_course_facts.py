"""Versions, overlaps, contradictions and landed lines against plain Python over the same rows."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from tableaudit.operators.landing import typed_row
from tableaudit.operators.periods import overlaps
from tableaudit.operators.references import contradictions
from tableaudit.operators.versions import versions
from tableaudit.plans import repair_jobs as jobs

from .reference import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _records(data_dir, name):
    columns = [row[0] for row in duckdb_rows(data_dir, f"DESCRIBE {name}")]
    return [dict(zip(columns, row)) for row in duckdb_rows(data_dir, f"SELECT * FROM {name}")]


def _most(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v.encode() if isinstance(v, str) else v), default=None)


def test_course_versions(spark, data_dir):
    courses = defaultdict(lambda: defaultdict(list))
    for row in _records(data_dir, "enrollment"):
        year, season = row["term"][:4], row["term"][4:]
        if len(year) == 4 and year.isascii() and year.isdigit() and season in ("SP", "SU", "FA"):
            courses[row["course_code"]][year, ("SP", "SU", "FA").index(season)].append(row)
    wanted = []
    for course, terms in courses.items():
        facts = [[_most(r[c] for r in terms[t]) for c in ("course_title", "credits", "dept_code")] for t in sorted(terms)]
        known = [i for i, fact in enumerate(facts) if fact[1] is not None]
        credits = [facts[max((k for k in known if k <= i), default=min(known))][1] if known else None for i in range(len(facts))]
        runs = []
        for i, term in enumerate(sorted(terms)):
            fact = (facts[i][0], credits[i], facts[i][2])
            name = terms[term][0]["term"]
            if runs and runs[-1][2] == fact:
                runs[-1][1], runs[-1][3] = name, runs[-1][3] + len(terms[term])
            else:
                runs.append([name, name, fact, len(terms[term])])
        wanted += [(course, first, last, *fact, n) for first, last, fact, n in runs]
    found = [tuple(row) for row in jobs.course_versions(spark, data_dir).collect()]
    assert Counter(found) == Counter(wanted)


def test_returning_values_and_gaps_in_versions(spark):
    rows = [("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 4, "y"), ("a", 5, "x"), ("b", 1, None), (None, 1, "x"), ("a", None, "z")]
    df = spark.createDataFrame(rows, "k string, year int, v string")
    found = {tuple(r) for r in versions(df, "k", "year", df["year"], ["v"]).collect()}
    assert found == {("a", 1, 3, "x", 3), ("a", 4, 4, "y", 1), ("a", 5, 5, "x", 1), ("b", 1, 1, None, 1), (None, 1, 1, "x", 1)}


def _conflicts(rows):
    """Stretches with two or more open ``(start, end, holder)`` rows, judged between each two successive moments."""
    rows = [r for r in rows if r[1] is None or r[1] > r[0]]
    moments = sorted({m for r in rows for m in r[:2] if m is not None})
    stretches, running = [], None
    for moment in moments:
        open_now = [r for r in rows if r[0] <= moment and (r[1] is None or r[1] > moment)]
        if len(open_now) > 1:
            if running is None:
                running = [moment, None, 0, set()]
                stretches.append(running)
            running[2] = max(running[2], len(open_now))
            running[3] |= {r[2] for r in open_now}
        elif running is not None:
            running[1], running = moment, None
    return [(start, end, most, tuple(sorted(held - {None}))) for start, end, most, held in stretches]


def test_overlapping_assignments(spark, data_dir):
    groups = defaultdict(list)
    for row in {tuple(r.items()): r for r in _records(data_dir, "tutoring")}.values():
        groups[row["student_id"], row["subject"]].append((row["first_session"], row["last_session"], row["tutor_id"]))
    wanted = {(*key, *found) for key, rows in groups.items() for found in _conflicts(rows)}
    found = [(*row[:5], tuple(row[5])) for row in jobs.overlapping_assignments(spark, data_dir).collect()]
    assert len(found) == len(wanted)
    assert set(found) == wanted


def test_many_overlaps_of_one_key(spark):
    rows = [(i % 7, i, i * 5 % 60, None if i % 29 == 28 else i * 5 % 60 + i * i % 13 - 1, None if i % 11 == 0 else i % 5) for i in range(90)]
    df = spark.createDataFrame(rows, "k int, row int, since int, until int, who long")
    groups = defaultdict(list)
    for key, _, since, until, who in rows:
        groups[key].append((since, until, who))
    wanted = sorted((key, *found) for key, own in groups.items() for found in _conflicts(own))
    found = sorted((*row[:4], tuple(row[4])) for row in overlaps(df.union(df), ["k"], "since", "until", "who").collect())
    assert found == wanted


def test_contradictions_of_catalog_and_roster(spark, data_dir):
    enrollment = _records(data_dir, "enrollment")
    wanted = {}
    for key, table, facts in (
        ("course_code", "course_catalog", ("course_title", "credits", "dept_code", "dept_name")),
        ("instructor_id", "instructor_roster", ("instructor_name",)),
    ):
        owner = {row[key]: row for row in _records(data_dir, table)}
        for fact in facts:
            said = Counter((row[key], row[fact]) for row in enrollment if row[key] in owner and row[fact] is not None)
            for (value, found), n in said.items():
                if found != owner[value][fact]:
                    wanted[fact, str(value), str(found)] = (str(owner[value][fact]), n, said[value, owner[value][fact]])
    assert wanted
    found = jobs.reference_data_conflicts(spark, data_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == wanted
    assert len(found) == len(wanted)


def test_nulls_contradict_nothing(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (1, "a"), (2, "a"), (3, "a")], "k int, v string")
    owner = spark.createDataFrame([(1, "A"), (2, None), (None, "b")], "k int, v string")
    assert [tuple(r) for r in contradictions(df, {"k": (owner, ["v"])}).collect()] == [("v", "1", "a", "A", 1, 0)]


def test_landed_lines_load_or_are_set_aside(spark, data_dir, scratch_dir):
    lines = _records(data_dir, "enrollment_landing")
    loaded = jobs.load_enrollment_landing(spark, data_dir, scratch_dir)
    assert loaded.columns == ["line_id", *jobs.ENROLLMENT_SCHEMA.names]
    rows = {row["line_id"]: row.asDict() for row in loaded.collect()}
    aside = spark.read.parquet(f"{scratch_dir}/set-aside").collect()
    by_id = {line["line_id"]: line for line in lines}
    assert len(rows) + len(aside) == len(lines)
    assert rows.keys() | {row["line_id"] for row in aside} == by_id.keys()
    assert all(row.asDict() == by_id[row["line_id"]] for row in aside)
    for line_id, row in rows.items():
        said = {name.strip().lower(): value for name, value in json.loads(by_id[line_id]["record"]).items()}
        for name in jobs.ENROLLMENT_SCHEMA.names:
            value = said.get(name)
            assert row[name] == (dt.datetime.fromisoformat(value) if name == "enrolled_at" else value)
    for row in aside:
        try:
            said = json.loads(row["record"] or "")
        except ValueError:
            continue
        names = [name.strip().lower() for name in said] if isinstance(said, dict) else []
        lacks = any(name not in names for name in jobs.ENROLLMENT_REQUIRED)
        assert lacks or len(set(names)) < len(names) or typed_row(row["record"], jobs.ENROLLMENT_SCHEMA, ()) is None


# Lines made up for this test.
_WHOLE = {
    "enroll_id": 1, "student_name": "A", "course_code": "C", "course_title": "T", "dept_code": "D", "dept_name": "N",
    "term": "2024FA", "enrolled_at": "2024-05-01 13:36:38",
}


@pytest.mark.parametrize(
    "change,fits",
    [
        ('"GRADE ": "A"', True), ('"credits": 3', True), ('"credits": null', True), ('"other": {"credits": "x"}', True),
        ('"other": {"a": 1, "a": 2}', True), ('"other": 1e400', True), ('"notes": "\\u00e9\\ud83d\\ude00"', True), ('"credits": -2147483648', True),
        ('"credits": 3.0', False), ('"credits": 3e0', False), ('"credits": "3"', False), ('"credits": true', False), ('"credits": 2147483648', False),
        ('"notes": 3', False), ('"notes": []', False), ('"notes": "\\ud83d"', False), ('"notes": "a", "Notes": null', False),
        ('"notes": "a", "notes": "a"', False), ('"term": "2024FA"', False), ('"other": NaN', False), ('"other": 01', False), ("'notes': 1", False),
    ],
)
def test_which_values_fit(change, fits):
    line = json.dumps(_WHOLE)[:-1] + f", {change}}}"
    assert (typed_row(line, jobs.ENROLLMENT_SCHEMA, jobs.ENROLLMENT_REQUIRED) is not None) == fits


def test_which_lines_and_moments_fit():
    def loads(line):
        return typed_row(line, jobs.ENROLLMENT_SCHEMA, jobs.ENROLLMENT_REQUIRED) is not None

    line = json.dumps(_WHOLE)
    assert loads(line) and loads(f" {line}\n")
    assert not any(map(loads, (None, "", "null", "[]", f"[{line}]", line + line, line[:-1], line + "x", "\ufeff" + line, "[" * 100_000)))
    for moment, fits in {
        "2024-05-01 13:36:38.5": True, "2024-05-01 13:36:38.123456": True, "2024-05-01 13:36:38.": False, "2024-05-01 13:36:38.1234567": False,
        "2024-05-01T13:36:38": False, "2024-02-30 13:36:38": False, "2024-05-01 24:00:00": False, "2024-05-01": False, "2024-05-01 13:36:38Z": False,
    }.items():
        assert loads(json.dumps(_WHOLE | {"enrolled_at": moment})) == fits, moment
    assert not any(loads(json.dumps({k: v for k, v in _WHOLE.items() if k != name})) for name in _WHOLE)
