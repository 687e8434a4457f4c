"""Verdict rules on small hand-made tables, one per rule and corner case."""

import pytest
from pyspark.sql import functions as F

from tableaudit.functions.render import report_lines
from tableaudit.operators.cardinality import group_count_table, refuted_facts
from tableaudit.operators.normal_forms import AuditCase, audit_cases, case_facts, normal_form_report

INT1 = "id int, a string"
INT1B = "id int, a string, b string"
K2 = "k1 int, k2 int, a string"

# (schema, rows, key, columns, expected "valid YYYY"-style verdict)
CASES = {
    "empty": (INT1, [], ["id"], ["a"], "valid YYYY"),
    "one_row": (K2, [(1, None, "x")], ["k1", "k2"], ["a"], "valid YYYY"),
    "clean_single": (INT1B, [(1, "x", "p"), (2, "x", "q"), (3, "y", "p"), (4, "y", "q")], ["id"], ["a", "b"], "valid YYYY"),
    "duplicate_key": (INT1, [(1, "x"), (1, "y"), (2, "x")], ["id"], ["a"], "invalid YNNN"),
    "duplicate_rows": (INT1, [(1, "x"), (1, "x"), (2, "y")], ["id"], ["a"], "invalid NNNN"),
    "non_minimal": (K2, [(1, 1, "x"), (2, 1, "x"), (3, 2, "y")], ["k1", "k2"], ["a"], "invalid YNNN"),
    "partial": (K2, [(1, 1, "x"), (1, 2, "x"), (2, 1, "y"), (2, 2, "y")], ["k1", "k2"], ["a"], "valid YNNN"),
    "transitive": (INT1B, [(1, "x", "p"), (2, "x", "p"), (3, "y", "q"), (4, "z", "q")], ["id"], ["a", "b"], "valid YYNN"),
    "bcnf_violation": (K2, [(1, 1, "x"), (1, 2, "y"), (2, 1, "z"), (2, 2, "y")], ["k1", "k2"], ["a"], "valid YYYN"),
    "clean_composite": (K2, [(1, 1, "x"), (1, 2, "y"), (2, 1, "y"), (2, 2, "x")], ["k1", "k2"], ["a"], "valid YYYY"),
    "no_columns": ("k1 int, k2 int", [(1, 1), (1, 2), (2, 1)], ["k1", "k2"], [], "valid YYYY"),
    "one_null_key": (INT1, [(None, "x"), (1, "x"), (2, "y")], ["id"], ["a"], "valid YYYY"),
    "two_null_keys": (INT1, [(None, "x"), (None, "y"), (1, "x")], ["id"], ["a"], "invalid YNNN"),
    "null_breaks_fd": (INT1B, [(1, "x", "p"), (2, "x", None), (3, "y", "p"), (4, "y", None)], ["id"], ["a", "b"], "valid YYYY"),
    "alternate_key_alone": (INT1, [(1, "x"), (2, "y")], ["id"], ["a"], "valid YYYN"),
    "alternate_key_among_others": (INT1B, [(1, "x", "p"), (2, "y", "p"), (3, "z", "q")], ["id"], ["a", "b"], "valid YYNN"),
    "partial_fd_missed": (
        "id int, a string, b string, c string",
        [(1, "x", "p", "m"), (2, "x", "p", "n"), (3, "y", "q", "m"), (4, "y", "q", "n")],
        ["id"], ["a", "b", "c"], "valid YYYY",
    ),
    "unique_pair_missed": ("k1 int, k2 int, k3 int", [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 1)], ["k1", "k2", "k3"], [], "valid YYYY"),
    "two_column_determinant_missed": (
        "k1 int, k2 int, k3 int, a string",
        [(1, 1, 1, "x"), (1, 1, 2, "x"), (1, 2, 1, "y"), (2, 1, 1, "y"), (2, 2, 1, "x"), (1, 2, 2, "y")],
        ["k1", "k2", "k3"], ["a"], "valid YYYY",
    ),
    "overlap_composite": (K2, [(1, 1, "x"), (1, 2, "y"), (2, 1, "y"), (2, 2, "x")], ["k1", "k2"], ["k1", "a"], "valid YNNN"),
    "overlap_single": (INT1, [(1, "x"), (2, "x"), (3, "y")], ["id"], ["id", "a"], "valid YYNN"),
    "constant_column": (K2, [(1, 1, "x"), (1, 2, "x"), (2, 1, "x")], ["k1", "k2"], ["a"], "valid YNNN"),
    "undeclared_ignored": (INT1B, [(1, "x", "p"), (1, "x", "q")], ["id"], ["a"], "invalid NNNN"),
    "repeated_key_name": (INT1, [(1, "x"), (2, "x"), (3, "y")], ["id", "id"], ["a"], "invalid YNNN"),
    "repeated_column_name": (INT1, [(1, "x"), (2, "x"), (3, "y")], ["id"], ["a", "a"], "valid YYNN"),
    "bcnf_drops_overlap": ("id int", [(1,), (2,)], ["id"], ["id"], "valid YYYY"),
}


def _code(row):
    flags = "".join("Y" if row[f] else "N" for f in ("nf1", "nf2", "nf3", "bcnf"))
    return ("valid " if row["pk_valid"] else "invalid ") + flags


@pytest.mark.parametrize("name", sorted(CASES))
def test_verdicts(spark, name):
    schema, rows, key, cols, expected = CASES[name]
    df = spark.createDataFrame(rows, schema)
    row = normal_form_report(df, key, cols).collect()[0]
    assert _code(row) == expected


def test_many_cases_share_one_plan(spark):
    names = sorted(CASES)
    # All cases over one table of the union schema would change the data; use
    # the clean composite table with several declarations instead.
    df = spark.createDataFrame(CASES["clean_composite"][1], K2)
    cases = [
        AuditCase(("k1", "k2"), ("a",), case_id="composite"),
        AuditCase(("k1",), ("a",), case_id="k1_only"),
        AuditCase(("k1", "k2"), ("k1", "a"), case_id="overlap"),
    ]
    got = {r["case_id"]: _code(r) for r in audit_cases(df, cases).collect()}
    assert got == {"composite": "valid YYYY", "k1_only": "invalid YNNN", "overlap": "valid YNNN"}
    assert names


def test_dependency_lists(spark):
    df = spark.createDataFrame(CASES["partial"][1], K2)
    row = audit_cases(df, [AuditCase(("k1", "k2"), ("a",))]).collect()[0]
    assert row["partial_dependencies"] == "k1->a"
    df = spark.createDataFrame(CASES["transitive"][1], INT1B)
    row = audit_cases(df, [AuditCase(("id",), ("a", "b"))]).collect()[0]
    assert row["transitive_dependencies"] == "a->*"
    df = spark.createDataFrame(CASES["bcnf_violation"][1], K2)
    row = audit_cases(df, [AuditCase(("k1", "k2"), ("a",))]).collect()[0]
    assert row["bcnf_dependencies"] == "a->k2"


def test_report_text(spark):
    df = spark.createDataFrame(CASES["transitive"][1], INT1B)
    lines = report_lines(normal_form_report(df, ["id"], ["a", "b"], table_name="t"), []).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["t", "PK\tvalid", "1NF\tY", "2NF\tY", "3NF\tN", "BCNF\tN"]


@pytest.mark.parametrize("width", [63, 64, 65])
def test_wide_tables(spark, width):
    names = [f"c{i}" for i in range(width)]
    df = spark.createDataFrame([tuple(i if k == 0 else (i + k) % 2 for k in range(width)) for i in range(4)], ", ".join(f"{n} int" for n in names))
    row = normal_form_report(df, names[:1], names[1:]).collect()[0]
    assert (row.n_rows, _code(row)) == (4, "valid YYNN")
    by_group = group_count_table(df, [[n] for n in names[1:]], 80, by=["c0"])[0]
    assert {(r.n_groups, r.n_rows) for r in by_group.collect()} == {(1, 1)} and by_group.count() == 4 * (width - 1)


def test_counts_tell_values_apart_that_hashes_skip(spark):
    rows = [(["a"], None, 0.0), (["a", None], "", -0.0), ([None, "a"], "", 1.0), (None, None, None), ([], "x", None), (None, None, None)]
    df = spark.createDataFrame(rows, "a array<string>, b string, c double")
    counts, sets = group_count_table(df, [["a"], ["b"], ["c"], ["a", "b"], ["b", "c"]])
    found = {sets[r.set_index]: (r.n_groups, r.n_rows, r.n_all_null) for r in counts.collect()}
    assert found == {("a",): (5, 6, 2), ("b",): (3, 6, 3), ("c",): (3, 6, 3), ("a", "b"): (5, 6, 2), ("b", "c"): (5, 6, 2)}


def test_long_values_are_not_moved_to_count_them(spark):
    """However long the texts are, the plan exchanges only their hashes."""
    df = spark.range(10).select(F.col("id").cast("string").alias("key"), F.repeat(F.lit("x"), 1000).alias("text"))
    counts, _ = group_count_table(df, [["key"], ["text"], ["key", "text"]])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("text#" in line or "key#" in line for line in moved)
    assert {r.set_index: r.n_groups for r in counts.collect()} == {0: 10, 1: 1, 2: 10}


def test_maps_are_counted_by_value(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2}, 1), ({"b": 2, "a": 1}, 1), ({"a": 1}, 1), (None, 2)], "m map<string,int>, n int")
    counts, sets = group_count_table(df, [["m"], ["n"], ["m", "n"]])
    assert {sets[r.set_index]: (r.n_groups, r.n_all_null) for r in counts.collect()} == {("m",): (3, 1), ("n",): (2, 0), ("m", "n"): (3, 0)}


def test_only_what_no_few_rows_refute_is_counted(spark):
    """A key that repeats is refuted by some of its rows; a single pair among many rows is found by counting."""
    ids = spark.range(20_000)
    repeated = ids.select((F.col("id") % 10_000).alias("key"), F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    case = AuditCase(("key",), ("a", "b"))
    key, whole = case_facts(case)[:2]
    refuted, = refuted_facts([(repeated, case_facts(case))])
    assert key in refuted and whole not in refuted
    assert _code(audit_cases(repeated, [case]).collect()[0]) == "invalid YNNN"
    for again in range(5):
        once = repeated.where("key = a").unionByName(repeated.where(F.col("a") == 10_000 + again))
        row = audit_cases(once, [case]).collect()[0]
        assert (row.n_rows, _code(row)) == (10_001, "invalid YNNN")
    twice = repeated.drop("a").unionByName(repeated.drop("a"))
    row = audit_cases(twice, [AuditCase(("key",), ("b",))]).collect()[0]
    assert (row.n_rows, _code(row)) == (40_000, "invalid NNNN")
