"""Exact, distributed audits of table keys, functional dependencies and normal forms.

Every verdict is a comparison of exact group counts computed by Spark: the
number of distinct value combinations of a column set, with NULL grouped as an
ordinary value. See :mod:`tableaudit.operators.cardinality` for the one
operator that computes them and :mod:`tableaudit.operators.normal_forms` for
the verdict rules.
"""

from tableaudit.operators.cardinality import group_count_table, group_counts
from tableaudit.operators.normal_forms import AuditCase, audit_cases, normal_form_report

__all__ = [
    "AuditCase",
    "audit_cases",
    "group_count_table",
    "normal_form_report",
]
