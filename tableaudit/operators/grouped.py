"""The normal-form audit run separately within each group of a table.

Instead of one job per group, every column set is counted together with the
group columns in one plan, giving ``D(X)`` per group; the verdict rules then
apply to each group's row of counts. The number of groups never reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableaudit.functions.columns import unique_names
from tableaudit.operators.cardinality import DEFAULT_BATCH_SIZE, count_row, group_count_table
from tableaudit.operators.normal_forms import DEPENDENCY_COLUMNS, VERDICT_COLUMNS, AuditCase, required_sets, select_verdicts


def grouped_audit(
    df: DataFrame, by: Sequence[str], case: AuditCase, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """One verdict row per distinct ``by`` combination, over that group's rows alone."""
    by = unique_names(by)
    overlap = set(by) & set(case.key + case.columns)
    if overlap:
        raise ValueError(f"group columns cannot be audited columns: {sorted(overlap)}")
    wanted = unique_names(required_sets(case))
    counts, sets = group_count_table(df, [sorted(s) for s in wanted], batch_size, by=by)
    index = {frozenset(s): i for i, s in enumerate(sets)}
    rows = count_row(counts, len(sets), by=by)

    def d(names: frozenset) -> str:
        return f"d{index[frozenset(names)]}"

    return select_verdicts(rows, case, d, "n", keep=by, names=VERDICT_COLUMNS + DEPENDENCY_COLUMNS)
