"""Key and dependency discovery against a brute force over every column set."""

import random
from itertools import combinations

import pytest
from tableaudit.operators import discovery as D
from tableaudit.operators.cardinality import group_count_table

SCHEMA = "a int, b string, c int, d string, e int"

# Small tables with NULLs, repeated rows, a constant column and keys of one,
# two and three columns.
TABLES = {
    "mixed": [
        (1, "x", 10, "p", 7),
        (2, "x", 10, "q", 7),
        (3, "y", 20, "p", 7),
        (3, "y", 20, "p", 7),
        (4, None, 20, "q", 7),
        (None, None, 30, "p", 7),
        (5, "z", None, None, 7),
    ],
    "triple_key": [
        (1, "x", 1, "p", 1),
        (1, "x", 2, "q", 2),
        (1, "y", 1, "q", 3),
        (1, "y", 2, "p", 4),
        (2, "x", 1, "q", 5),
        (2, "x", 2, "p", 6),
        (2, "y", 1, "p", 7),
        (2, "y", 2, "q", 8),
    ],
    "no_key": [
        (1, "x", 1, "p", 1),
        (1, "x", 1, "p", 1),
        (1, "x", 1, "p", 1),
    ],
    "empty": [],
}
COLUMNS = ["a", "b", "c", "d", "e"]


def _distinct(rows, names):
    idx = [COLUMNS.index(n) for n in names]
    return {tuple(r[i] for i in idx) for r in rows}


def brute_keys(rows, max_size=3):
    total = len(set(rows))
    keys = []
    for size in range(1, max_size + 1):
        for combo in combinations(COLUMNS, size):
            if any(set(k) <= set(combo) for k in keys):
                continue
            if len(_distinct(rows, combo)) == total:
                keys.append(combo)
    return sorted(keys)


def brute_fds(rows, max_lhs=2):
    def holds(x, a):
        return len(_distinct(rows, x)) == len(_distinct(rows, list(x) + [a])) if x else len(_distinct(rows, [a])) <= 1

    found = []
    for a in COLUMNS:
        for size in range(0, max_lhs + 1):
            for x in combinations([c for c in COLUMNS if c != a], size):
                if any(set(y) <= set(x) for y, b in found if b == a):
                    continue
                if holds(x, a):
                    found.append((x, a))
    return sorted(found)


@pytest.mark.parametrize("name", sorted(TABLES))
def test_candidate_keys_match_brute_force(spark, name):
    rows = TABLES[name]
    counter = D.LatticeCounter(spark.createDataFrame(rows, SCHEMA))
    assert sorted(D.candidate_keys(counter, 3)) == brute_keys(rows)


@pytest.mark.parametrize("name", sorted(TABLES))
def test_minimal_dependencies_match_brute_force(spark, name):
    rows = TABLES[name]
    counter = D.LatticeCounter(spark.createDataFrame(rows, SCHEMA))
    got = sorted((fd.lhs, fd.rhs) for fd in D.minimal_dependencies(counter, 2))
    assert got == brute_fds(rows)


def test_synthesis_is_lossless_and_preserves_dependencies(spark):
    rows = TABLES["mixed"]
    counter = D.LatticeCounter(spark.createDataFrame(rows, SCHEMA))
    fds = D.minimal_dependencies(counter, 2)
    relations = D.synthesize_3nf(counter, fds)
    # Some relation's columns imply every column: the natural join is lossless.
    assert any(D.closure(r.columns, fds) >= set(COLUMNS) for r in relations)
    # Every dependency follows from the dependencies held inside single relations.
    held = [fd for fd in fds if any(set(fd.lhs) | {fd.rhs} <= set(r.columns) for r in relations)]
    for fd in fds:
        assert fd.rhs in D.closure(fd.lhs, held)


def brute_textbook(rows):
    """Candidate keys and forms from every dependency between column sets."""
    total = len(set(rows))
    size = lambda x: len(_distinct(rows, x)) if x else min(1, total)
    subsets = [x for n in range(len(COLUMNS) + 1) for x in combinations(COLUMNS, n)]
    unique = [set(x) for x in subsets if size(x) == total]
    keys = [k for k in unique if not any(o < k for o in unique)]
    prime = set().union(*keys)
    broken = [(set(x), a) for x in subsets if size(x) < total for a in COLUMNS if a not in x and size(x) == size((*x, a))]
    nf3 = not any(a not in prime for _, a in broken)
    nf2 = not any(a not in prime and any(x < k for k in keys) for x, a in broken)
    return sorted(map(sorted, keys)), nf2, nf3, not broken


def test_textbook_forms_match_brute_force(spark):
    rng = random.Random(6)
    tables = dict(TABLES)
    for i in range(8):
        tables[i] = [(rng.randint(1, 3), rng.choice("xyz"), rng.randint(1, 2), rng.choice(["p", None]), rng.randint(1, 4)) for _ in range(rng.choice([5, 9, 20]))]
    for rows in tables.values():
        v = D.textbook_normal_form(spark.createDataFrame(rows, SCHEMA))
        assert (sorted(map(sorted, v.candidate_keys)), v.nf2, v.nf3, v.bcnf) == brute_textbook(rows), rows


def test_design_keeps_columns_that_only_a_large_key_determines(spark):
    rows = [(a, b, c, (a * b + c) % 3) for a in range(3) for b in range(3) for c in range(3)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int")
    counter = D.LatticeCounter(table)
    relations = D.synthesize_3nf(counter, D.minimal_dependencies(counter, 2))
    joined = None
    for r in relations:
        part = table.select(*r.columns).distinct()
        joined = part if joined is None else joined.join(part, [c for c in r.columns if c in joined.columns])
    assert sorted(map(tuple, joined.select("a", "b", "c", "d").collect())) == sorted(rows)


def brute_keys_within(rows, by, max_size=2):
    """Minimal sets outside ``by`` unique among the distinct rows of every ``by`` group."""
    b = COLUMNS.index(by)
    others = [c for c in COLUMNS if c != by]
    groups = {}
    for r in set(rows):
        groups.setdefault(r[b], []).append(r)
    keys = []
    for size in range(1, max_size + 1):
        for combo in combinations(others, size):
            if any(set(k) <= set(combo) for k in keys):
                continue
            if all(len(_distinct(g, combo)) == len(g) for g in groups.values()):
                keys.append(combo)
    total = len(set(rows))
    return sorted((k, len(groups), len(_distinct(rows, k)) == total) for k in keys)


@pytest.mark.parametrize("name", sorted(TABLES))
@pytest.mark.parametrize("by", ["a", "b", "e"])
def test_keys_within_groups_match_brute_force(spark, name, by):
    rows = TABLES[name]
    got = D.keys_within_groups(spark.createDataFrame(rows, SCHEMA), [by], max_size=2)
    assert sorted((k.columns, k.n_groups, k.unique_overall) for k in got) == brute_keys_within(rows, by)


def test_keys_within_groups_need_group_columns(spark):
    with pytest.raises(ValueError):
        D.keys_within_groups(spark.createDataFrame(TABLES["mixed"], SCHEMA), [])


# Dependencies of three columns: d = a + b + c modulo 2 in the first, and e follows d there.
WIDE = [(a, f"{b}", c, f"{(a + b + c) % 2}", 10 + (a + b + c) % 2 * (i % 2)) for i in range(3) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
WIDER = [(i, f"{i % 3}", i % 4, f"{(i % 3) * (i % 4) % 5}", None if i % 5 == 0 else i % 7) for i in range(60)]


@pytest.mark.parametrize("rows", [*TABLES.values(), WIDE, WIDER], ids=[*TABLES, "wide", "wider"])
def test_designs_are_in_3nf_and_lossless(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    counter = D.LatticeCounter(df)
    relations = D.split_into_3nf(counter, D.synthesize_3nf(counter, D.minimal_dependencies(counter, max_lhs=2)))
    assert {c for r in relations for c in r.columns} == set(COLUMNS)
    for relation in relations:
        assert D.textbook_normal_form(df.select(*relation.columns)).nf3, relation
    check = D.join_check(df, relations).first()
    assert tuple(check) == (len(set(rows)), len(set(rows)), 0, 0, True)


def test_a_lossy_design_is_noticed(spark):
    df = spark.createDataFrame(TABLES["triple_key"], SCHEMA)
    # No table holds e, which alone tells the rows apart, with more than one other column.
    lossy = [D.Relation(["a", "b", "c"], ["a", "b", "c"], "key", [frozenset("abc")]), D.Relation(["a", "d", "e"], ["a"], "key", [frozenset("a")])]
    check = D.join_check(df, lossy).first()
    assert check.n_spurious > 0 and check.n_missing == 0 and not check.is_lossless


@pytest.mark.parametrize("seed", [1, 2])
def test_keys_found_after_comparing_neighbors(spark, seed):
    """A batch of one set makes the search compare neighbors before it counts sets of three columns."""
    pick, names = random.Random(seed), "abcdef"
    rows = [tuple(pick.choice([None, *range(2 + i)]) for i in range(len(names))) for _ in range(25)]
    rows += rows[:5]
    unique = [s for n in (1, 2, 3, 4) for s in combinations(range(len(names)), n) if len({tuple(r[i] for i in s) for r in rows}) == len(set(rows))]
    wanted = {tuple(names[i] for i in s) for s in unique if not any(set(u) < set(s) for u in unique)}
    counter = D.LatticeCounter(spark.createDataFrame(rows, ", ".join(f"{c} int" for c in names)), batch_size=1)
    assert wanted and set(D.candidate_keys(counter, max_size=4)) == wanted


@pytest.fixture
def counted(monkeypatch):
    """The column sets whose values are counted on all rows, each of which moves most of a large table."""
    sets = []

    def count(df, column_sets, *more, **named):
        sets.extend(map(frozenset, column_sets))
        return group_count_table(df, sets[-len(column_sets):], *more, **named)

    monkeypatch.setattr(D, "group_count_table", count)
    return sets


def test_a_design_counts_no_column_sets(spark, counted):
    counter = D.LatticeCounter(spark.createDataFrame(WIDER, SCHEMA))
    relations = D.split_into_3nf(counter, D.synthesize_3nf(counter, D.minimal_dependencies(counter, 2)))
    assert relations and not counted


def test_candidate_keys_count_no_column_sets(spark, counted):
    keys = D.candidate_keys(D.LatticeCounter(spark.createDataFrame(WIDER, SCHEMA)), 3)
    assert keys == brute_keys(WIDER) and not counted


def test_keys_within_groups_count_the_groups_alone(spark, counted):
    found = D.keys_within_groups(spark.createDataFrame(WIDER, SCHEMA), ["b"], max_size=2)
    assert sorted((k.columns, k.n_groups, k.unique_overall) for k in found) == brute_keys_within(WIDER, "b")
    assert counted == [{"b"}]


def test_textbook_forms_count_the_whole_rows_alone(spark, counted):
    verdict = D.textbook_normal_form(spark.createDataFrame(WIDER, SCHEMA))
    assert verdict.n_distinct_rows == len(set(WIDER)) and counted == [set(COLUMNS)]


def test_joining_a_design_moves_only_columns_to_join_on(spark):
    df = spark.createDataFrame(TABLES["triple_key"], SCHEMA)
    design = [D.Relation(["a", "e"], ["e"], "key", [frozenset("e")]), D.Relation(["b", "c", "d", "e"], ["e"], "dependency", [frozenset("e")])]
    assert D.rejoined(df, design).columns == ["__ta_a", "__ta_b"]
    assert tuple(D.join_check(df, design).first()) == (8, 8, 0, 0, True)
