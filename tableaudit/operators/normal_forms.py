"""Key validity and the audit's 1NF, 2NF, 3NF and BCNF verdicts.

The verdicts are the audit's own, not the textbook ones. With ``N`` rows,
``D(X)`` the number of distinct combinations of ``X`` (NULL equal to NULL),
key list ``K`` and non-key list ``C`` (lengths count repeated names):

* every verdict is true when ``N <= 1``;
* ``pk_valid``: ``D(K) = N`` and, when ``|K| > 1``, no single key column has
  ``D(k) = N`` (minimality is tested one column at a time);
* ``nf1``: ``D(K ∪ C) = N`` — no duplicate rows over the declared columns;
* ``nf2``: ``pk_valid``, ``nf1`` and not (``|K| > 1`` and some ``k``, ``c``
  with ``D(k) = D(k, c)``), a partial dependency;
* ``nf3``: ``nf2`` and not (``|C| > 1`` and some ``c`` with ``D(c) = D(C)``),
  a column that determines all the others;
* ``bcnf``: ``nf3`` and no ``c`` in ``C - K``, ``k`` in ``K`` with
  ``D(c) = D(c, k)``.

Most declared keys and possible dependencies of a table are false, and a few rows
prove it. So these are refuted first, on a small part of the rows, and only the
sets that the rest needs are counted on all rows, in one plan by
:func:`tableaudit.operators.cardinality.group_count_table` that cases over the
same table share. The verdicts are then plain boolean expressions over one
row of counts, so nothing but that row is ever aggregated on one task.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame

from tableaudit.functions.columns import quote, require_columns, sql_string, unique_names
from tableaudit.operators.cardinality import DEFAULT_BATCH_SIZE, Fact, count_row, group_count_table, refuted_facts

VERDICT_COLUMNS = ["n_rows", "pk_valid", "nf1", "nf2", "nf3", "bcnf", "highest_form"]
DEPENDENCY_COLUMNS = ["partial_dependencies", "transitive_dependencies", "bcnf_dependencies"]


@dataclass(frozen=True)
class AuditCase:
    """One audit request: a declared key and declared non-key columns.

    ``key`` and ``columns`` are kept as given, repeats included, because
    their lengths take part in the verdicts.
    """

    key: tuple[str, ...]
    columns: tuple[str, ...] = ()
    case_id: str | None = None
    table_name: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", tuple(self.key))
        object.__setattr__(self, "columns", tuple(self.columns))
        if not self.key:
            raise ValueError("an audit needs at least one key column")
        if any(name == "" for name in self.key + self.columns):
            raise ValueError("column names must not be empty")


def key_sets(case: AuditCase) -> list[frozenset]:
    """Sets for the key verdict: ``K`` and, for a composite key, each ``{k}``."""
    sets = [frozenset(case.key)]
    if len(case.key) > 1:
        sets += [frozenset([k]) for k in unique_names(case.key)]
    return sets


def first_form_sets(case: AuditCase) -> list[frozenset]:
    return [frozenset(case.key + case.columns)]


def dependency_sets(case: AuditCase) -> list[frozenset]:
    """Sets for the 2NF, 3NF and BCNF probes."""
    keys, cols = unique_names(case.key), unique_names(case.columns)
    sets: list[frozenset] = []
    if len(case.key) > 1:
        sets += [frozenset([k]) for k in keys]
        sets += [frozenset([k, c]) for k, c in product(keys, cols)]
    if len(case.columns) > 1:
        sets += [frozenset([c]) for c in cols]
        sets.append(frozenset(cols))
    for c in cols:
        if c not in case.key:
            sets.append(frozenset([c]))
            if len(case.key) > 1:
                sets += [frozenset([c, k]) for k in keys]
    return sets


def required_sets(case: AuditCase) -> list[frozenset]:
    return key_sets(case) + first_form_sets(case) + dependency_sets(case)


def case_facts(case: AuditCase) -> list[Fact]:
    """What the verdicts of ``case`` ask of the rows, the key first and the whole of the declared columns second."""
    keys, cols = unique_names(case.key), unique_names(case.columns)
    composite = len(case.key) > 1
    facts: list[Fact] = [(frozenset(keys), None), (frozenset(keys + cols), None)]
    if composite:
        facts += [(frozenset([k]), None) for k in keys]
        facts += [(frozenset([k]), frozenset([c])) for k, c in product(keys, cols)]
    if len(case.columns) > 1:
        facts += [(frozenset([c]), frozenset(cols)) for c in cols]
    for c in cols:
        if c not in case.key:
            facts += [(frozenset([c]), frozenset([k]) if composite else None) for k in keys]
    return unique_names(facts)


def _open_sets(case: AuditCase, refuted: Collection[Fact]) -> list[frozenset]:
    """Sets to count once ``refuted`` is known; without a key, only 1NF is still open."""
    facts = case_facts(case)
    if facts[0] in refuted:
        facts = facts[1:2]
    return [s for x, y in facts if (x, y) not in refuted for s in ([x] if y is None else [x, x | y])]


def _joined_when(items: Sequence[tuple[str, str]]) -> str:
    """SQL: the labels whose condition holds, sorted by binary string order, ';'-joined."""
    if not items:
        return "''"
    ordered = sorted(dict(items).items())
    return "concat_ws(';', " + ", ".join(f"CASE WHEN {cond} THEN {sql_string(label)} END" for label, cond in ordered) + ")"


def _any(conds: Sequence[str]) -> str:
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def verdict_facts_sql(
    case: AuditCase, d: Callable[[frozenset], str], n: str, refuted: Collection[Fact] = ()
) -> dict[str, str]:
    """The flat facts every verdict is made of, as SQL text over one row of counts.

    ``D(X)`` is the column named ``d(X)`` and ``N`` is ``n``. The facts are
    ``pk_valid``, ``nf1`` and the three dependency lists (the labels whose
    probe succeeds, sorted by binary string order, ';'-joined). Each is short
    and independent of the others; :func:`verdict_sql_from_facts` combines
    them, so no verdict's text is ever nested inside another's. What is in
    ``refuted`` is false without a count.
    """
    keys, cols = unique_names(case.key), unique_names(case.columns)
    composite = len(case.key) > 1
    small = f"({n} <= 1)"

    def holds(x, y=None) -> str:
        x, y = frozenset(x), None if y is None else frozenset(y)
        if (x, y) in refuted:
            return "false"
        return f"{quote(d(x))} = {n if y is None else quote(d(x | y))}"

    unique = holds(case.key)
    if unique == "false":
        # No dependency matters without a valid key.
        keys, cols = [], []
    pk_core = [unique]
    if composite:
        pk_core += [f"NOT ({holds([k])})" for k in keys]
    partial = []
    if composite:
        partial = [(f"{k}->{c}", holds([k], [c])) for k, c in product(keys, cols)]
    determinants = []
    if len(case.columns) > 1:
        determinants = [(f"{c}->*", holds([c], cols)) for c in cols]
    # With a single-column key, BCNF is only asked of a unique key, which a column determines
    # exactly if it is unique itself; the pair needs no count.
    violations = [(f"{c}->{k}", holds([c], [k] if composite else None)) for c in cols if c not in case.key for k in keys]
    return {
        "pk_valid": f"({small} OR ({' AND '.join(pk_core)}))",
        "nf1": f"({small} OR {holds(case.key + case.columns)})",
        "partial": _joined_when(partial),
        "determinants": _joined_when(determinants),
        "violations": _joined_when(violations),
    }


def verdict_sql_from_facts(fact: Callable[[str], str], n: str) -> dict[str, str]:
    """Verdict expressions as SQL text over the facts, named ``fact(name)``, and ``N`` as ``n``."""
    small = f"({n} <= 1)"
    large = f"NOT {small}"
    pk, nf1 = quote(fact("pk_valid")), quote(fact("nf1"))
    lists = {name: quote(fact(name)) for name in ("partial", "determinants", "violations")}
    no_partial, no_determinant, no_violation = (f"({lists[name]} = '')" for name in lists)
    nf2 = f"({small} OR ({pk} AND {nf1} AND {no_partial}))"
    nf3 = f"({small} OR ({pk} AND {nf1} AND {no_partial} AND {no_determinant}))"
    bcnf = f"({small} OR ({pk} AND {nf1} AND {no_partial} AND {no_determinant} AND {no_violation}))"
    highest = f"CASE WHEN {bcnf} THEN 'BCNF' WHEN {nf3} THEN '3NF' WHEN {nf2} THEN '2NF' WHEN {nf1} THEN '1NF' ELSE 'NONE' END"
    return {
        "n_rows": n,
        "pk_valid": pk,
        "nf1": nf1,
        "nf2": nf2,
        "nf3": nf3,
        "bcnf": bcnf,
        "highest_form": highest,
        "partial_dependencies": f"CASE WHEN {large} AND {pk} AND {nf1} THEN {lists['partial']} ELSE '' END",
        "transitive_dependencies": f"CASE WHEN {large} AND {nf2} THEN {lists['determinants']} ELSE '' END",
        "bcnf_dependencies": f"CASE WHEN {large} AND {nf3} THEN {lists['violations']} ELSE '' END",
    }


_FACT = "__ta_fact_"


def select_verdicts(
    row: DataFrame,
    case: AuditCase,
    d: Callable[[frozenset], str],
    n: str,
    keep: Sequence[str] = (),
    names: Sequence[str] = tuple(VERDICT_COLUMNS),
) -> DataFrame:
    """The columns ``keep`` and the verdict columns ``names`` of ``case``, per row of counts.

    Two projections: the facts, then the verdicts over them, which keeps each
    generated expression small however many columns the case declares.
    """
    facts = verdict_facts_sql(case, d, n)
    staged = row.selectExpr(*[quote(k) for k in keep], *([quote(n)] if n not in keep else []),
                            *[f"{text} AS {_FACT}{name}" for name, text in facts.items()])
    verdict = verdict_sql_from_facts(lambda name: _FACT + name, quote(n))
    return staged.selectExpr(*[quote(k) for k in keep], *[f"{verdict[c]} AS {c}" for c in names])


def audit_cases(
    df: DataFrame,
    cases: Sequence[AuditCase],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """One verdict row per case, all cases over the same table ``df``.

    Columns: ``case_id``, ``table_name``, the verdict columns and the three
    dependency lists. Two short jobs refute what a few rows can refute; the
    column sets that all cases still need are counted in one shared, lazy plan.
    """
    if not cases:
        raise ValueError("no audit cases")
    return audit_table_cases({"": df}, [("", case) for case in cases], batch_size)


def _refuted(tables: Sequence[tuple[DataFrame, Sequence[AuditCase]]]) -> list[set[Fact]]:
    """What few rows refute for each table: keys and whole rows first, the rest only for keys still open."""
    for df, cases in tables:
        for case in cases:
            require_columns(df, case.key + case.columns)
    found = refuted_facts([(df, unique_names(f for case in cases for f in case_facts(case)[:2])) for df, cases in tables])
    rest = [
        (df, unique_names(f for case in cases if case_facts(case)[0] not in known for f in case_facts(case)[2:]))
        for (df, cases), known in zip(tables, found)
    ]
    return [known | more for known, more in zip(found, refuted_facts(rest))]


def _verdicts(df: DataFrame, cases: Sequence[AuditCase], refuted: Collection[Fact], batch_size: int) -> DataFrame:
    """The rows of :func:`audit_cases`, given what is refuted already."""
    # The empty set still counts the rows.
    wanted = unique_names(s for case in cases for s in _open_sets(case, refuted)) or [frozenset()]
    counts, sets = group_count_table(df, [sorted(s) for s in wanted], batch_size)
    index = {frozenset(s): i for i, s in enumerate(sets)}
    row = count_row(counts, len(sets))

    def d(names: frozenset) -> str:
        return f"d{index[frozenset(names)]}"

    facts = ["n"]
    structs = []
    for j, case in enumerate(cases):
        prefix = f"{_FACT}{j}_"
        facts += [f"{text} AS {prefix}{name}" for name, text in verdict_facts_sql(case, d, "n", refuted).items()]
        verdict = verdict_sql_from_facts(lambda name, prefix=prefix: prefix + name, "n")
        fields = [
            f"'case_id', CAST({_literal(case.case_id)} AS STRING)",
            f"'table_name', CAST({_literal(case.table_name)} AS STRING)",
        ]
        fields += [f"{sql_string(c)}, {verdict[c]}" for c in VERDICT_COLUMNS + DEPENDENCY_COLUMNS]
        structs.append("named_struct(" + ", ".join(fields) + ")")
    # One SQL expression per stage for every case: a long case list costs two calls.
    return row.selectExpr(*facts).selectExpr(f"inline(array({', '.join(structs)}))")


def _literal(value: str | None) -> str:
    return "NULL" if value is None else sql_string(value)


def audit_table_cases(
    tables: dict[str, DataFrame],
    cases: Sequence[tuple[str, AuditCase]],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Audit cases over several tables: ``cases`` pairs a key of ``tables`` with a case.

    Cases over the same table share one counting plan, and two short jobs before
    it refute what they can for all tables; tables are combined with ``unionByName``. Case order within the result is not guaranteed.
    """
    by_source: dict[str, list[AuditCase]] = {}
    for source, case in cases:
        by_source.setdefault(source, []).append(case)
    refuted = _refuted([(tables[source], group) for source, group in by_source.items()])
    parts = [_verdicts(tables[source], group, known, batch_size) for (source, group), known in zip(by_source.items(), refuted)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def normal_form_report(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] = (),
    table_name: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """The full verdict for one table as one row: ``table_name`` and the verdict columns."""
    case = AuditCase(tuple(key), tuple(columns), table_name=table_name)
    return audit_cases(df, [case], batch_size).select("table_name", *VERDICT_COLUMNS)


def _single_verdict(df, key, columns, name, dependencies=None):
    case = AuditCase(tuple(key), tuple(columns))
    out = audit_cases(df, [case]).select(name, *([dependencies] if dependencies else []))
    if dependencies:
        out = out.withColumnRenamed(dependencies, "dependencies")
    return out


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row, ``pk_valid``."""
    return _single_verdict(df, key, (), "pk_valid")


def check_1nf(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row, ``nf1``."""
    return _single_verdict(df, key, columns, "nf1")


def check_2nf(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row, ``nf2`` and the partial dependencies found."""
    return _single_verdict(df, key, columns, "nf2", "partial_dependencies")


def check_3nf(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row, ``nf3`` and the columns that determine all non-key columns."""
    return _single_verdict(df, key, columns, "nf3", "transitive_dependencies")


def check_bcnf(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row, ``bcnf`` and the non-key columns that determine a key column."""
    return _single_verdict(df, key, columns, "bcnf", "bcnf_dependencies")
