"""Repairs and foreign keys against plain Python over the same rows."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from tableaudit.operators.repairs import row_changes, split_by_key
from tableaudit.operators.spelling import plain_spelling
from tableaudit.plans import registrar as R
from tableaudit.plans import repair_jobs as jobs
from tableaudit.plans.profile_jobs import approx_fd_holds

from .reference import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _table(data_dir, name):
    columns = [row[0] for row in duckdb_rows(data_dir, f"DESCRIBE {name}")]
    return columns, duckdb_rows(data_dir, f"SELECT * FROM {name}")


def test_foreign_keys(spark, data_dir):
    columns = {}
    for table in R.ALL_TABLES:
        types = {row[0]: row[1] for row in duckdb_rows(data_dir, f"DESCRIBE {table}")}
        names, rows = _table(data_dir, table)
        for i, name in enumerate(names):
            if types[name] in ("VARCHAR", "INTEGER", "BIGINT"):
                columns[table, name] = types[name] == "VARCHAR", Counter(row[i] for row in rows)
    keys = {c: held for c, (_, held) in columns.items() if held and None not in held and set(held.values()) == {1}}
    wanted = set()
    for column, (is_text, held) in columns.items():
        values = {v: n for v, n in held.items() if v is not None}
        for key, there in keys.items():
            if key != column and columns[key][0] == is_text and values.keys() & there.keys():
                orphans = [n for v, n in values.items() if v not in there]
                wanted.add((*column, *key, len(values), len(orphans), sum(orphans), not orphans))
    assert {tuple(row) for row in jobs.foreign_key_discovery(spark, data_dir).collect()} == wanted


def test_one_row_a_key(spark, data_dir):
    columns, rows = _table(data_dir, "enrollment")
    at = [columns.index(c) for c in (*R.ENROLLMENT_KEY, "enrolled_at", "enroll_id")]
    latest = {}
    for row in rows:
        key, order = tuple(row[i] for i in at[:3]), (row[at[3]], row[at[4]])
        latest[key] = max(order, latest.get(key, order))
    enrollment = spark.read.parquet(os.path.join(data_dir, "enrollment.parquet"))
    kept, aside = (part.collect() for part in split_by_key(enrollment, R.ENROLLMENT_KEY, ["enrolled_at", "enroll_id"]))
    assert {tuple(row[i] for i in at[:3]): (row[at[3]], row[at[4]]) for row in kept} == latest
    assert len(kept) == len(latest)
    assert Counter(map(tuple, kept + aside)) == Counter(rows)
    again = jobs.enforce_natural_key(spark, data_dir)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, kept))
    assert split_by_key(again, R.ENROLLMENT_KEY, ["enrolled_at", "enroll_id"])[1].isEmpty()


def test_changes_between_deliveries(spark, data_dir):
    sides = [defaultdict(set), defaultdict(set)]
    for side, name in zip(sides, R.DELIVERIES):
        columns, rows = _table(data_dir, name)
        for row in rows:
            side[row[columns.index("enroll_id")]].add(row)
    wanted = {}
    for i in sides[0].keys() | sides[1].keys():
        before, after = (side.get(i, set()) for side in sides)
        if before != after:
            differing = [c for k, c in enumerate(columns) if {r[k] for r in before} != {r[k] for r in after}]
            wanted[i] = ("changed", differing) if before and after else ("added" if after else "removed", [])
    assert {r[0]: (r[1], r[2]) for r in jobs.delivery_change_audit(spark, data_dir).collect()} == wanted
    first, second = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in R.DELIVERIES)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {r[0]: (r[1], r[2]) for r in row_changes(second, first, "enroll_id").collect()}
    assert back == {i: (swapped[change], names) for i, (change, names) in wanted.items()}
    assert row_changes(first, first.union(first), "enroll_id").isEmpty()


def test_values_only_combined_differently(spark):
    before = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", None)], "id int, x string, y int")
    after = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, "a", 0)], "id int, x string, y int")
    assert sorted(map(tuple, row_changes(before, after, "id").collect())) == [(1, "changed", []), (2, "changed", ["y"])]


def test_separate_tables(spark, data_dir, scratch_dir):
    columns, rows = _table(data_dir, "enrollment")
    conflicts = {tuple(r[:3]): tuple(r[3:]) for r in ((r[0], tuple(r[1]), *r[2:]) for r in jobs.normalize_enrollment(spark, data_dir, f"{scratch_dir}/tables").collect())}
    wanted = {}
    for entity in jobs.ENTITIES:
        said = defaultdict(lambda: [Counter() for _ in entity.attributes])
        for row in rows:
            key = tuple(row[columns.index(k)] for k in entity.key)
            if None not in key:
                for counts, a in zip(said[key], entity.attributes):
                    counts.update([] if row[columns.index(a)] is None else [row[columns.index(a)]])
        table = {}
        for key, of in said.items():
            chosen = []
            for name, counts in zip(entity.attributes, of):
                best = min(counts, key=lambda v: (-counts[v], v.encode() if isinstance(v, str) else v), default=None)
                chosen.append(best)
                if len(counts) > 1:
                    n = counts[best]
                    wanted[entity.name, tuple(map(str, key)), name] = (str(best), n, counts.total() - n)
            table[key] = tuple(chosen)
        stored = spark.read.parquet(f"{scratch_dir}/tables/{entity.name}.parquet").collect()
        assert {tuple(r[: len(entity.key)]): tuple(r[len(entity.key) :]) for r in stored} == table
        assert len(stored) == len(table)
    assert conflicts == wanted
    registrations = spark.read.parquet(f"{scratch_dir}/tables/registration.parquet").collect()
    assert Counter(map(tuple, registrations)) == Counter({tuple(r[columns.index(c)] for c in jobs.REGISTRATION) for r in rows})


def test_spelling_variants(spark, data_dir):
    wanted = {}
    for column, kind, *_ in duckdb_rows(data_dir, "DESCRIBE enrollment"):
        groups = defaultdict(Counter)
        for value, n in duckdb_rows(data_dir, f"SELECT {column}, COUNT(*) FROM enrollment WHERE {column} IS NOT NULL GROUP BY 1") if kind == "VARCHAR" else ():
            letters = list(unicodedata.normalize("NFC", value).lower())
            kept = [c for i, c in enumerate(letters) if not (c == "-" and 0 < i < len(letters) - 1 and letters[i - 1].isalnum() and letters[i + 1].isalnum())]
            groups[" ".join("".join(kept).split())][value] += n
        for held in groups.values():
            if len(held) > 1:
                main = min(held, key=lambda v: (-held[v], v.encode()))
                others = sorted(held.keys() - {main}, key=str.encode)
                wanted[column, main] = (others, held.total(), held.total() - held[main])
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.spelling_variants(spark, data_dir).collect()} == wanted


def test_spelling_keeps_what_is_more_than_spelling():
    assert plain_spelling(" CORE-1000 ") == plain_spelling("core1000") == plain_spelling("Core\u00a01000".replace("\u00a0", "")) == "core1000"
    assert plain_spelling("A-") == "a-" != plain_spelling("A")
    assert plain_spelling("Jose\u0301  B") == plain_spelling("JOS\u00c9 b")
    assert plain_spelling("a--b") == "a--b"


def test_estimated_dependencies(spark, data_dir):
    columns, rows = _table(data_dir, "enrollment")
    found = approx_fd_holds(spark, data_dir).collect()
    assert len(found) == len(columns) * (len(columns) - 1)
    for lhs, rhs, approx_lhs, approx_pairs, worth in found:
        a, b = columns.index(lhs), columns.index(rhs)
        values, pairs = len({row[a] for row in rows}), len({(row[a], row[b]) for row in rows})
        assert abs(approx_lhs - values) <= max(1, 0.02 * values)
        assert abs(approx_pairs - pairs) <= max(1, 0.02 * pairs)
        assert worth or values != pairs
        assert not worth or pairs < 1.1 * values
