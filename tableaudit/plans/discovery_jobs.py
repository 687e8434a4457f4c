"""Key and dependency discovery over the registrar tables, and what follows
from it: textbook normal forms and a proposed 3NF design of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators import discovery as D
from tableaudit.plans import registrar as R
from tableaudit.sources.tables import read_table


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal set of at most three columns identifying enrollment's distinct rows."""
    counter = D.LatticeCounter(read_table(spark, data_dir, R.ENROLLMENT))
    keys = D.candidate_keys(counter, max_size=3)
    return spark.createDataFrame([(",".join(k), len(k)) for k in keys], "key_columns string, size int")


def key_discovery_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal sets of at most two columns that identify enrollment's distinct rows
    within every term, to see whether a key that fails overall holds per term.

    ``n_terms`` is the number of terms; ``unique_overall`` tells whether the
    set also identifies the rows across terms.
    """
    keys = D.keys_within_groups(read_table(spark, data_dir, R.ENROLLMENT), ["term"], max_size=2)
    return spark.createDataFrame(
        [(",".join(k.columns), len(k.columns), k.n_groups, k.unique_overall) for k in keys],
        "key_columns string, size int, n_terms bigint, unique_overall boolean",
    )


def minimal_fd_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """All minimal dependencies of tutoring with determinants of at most two columns."""
    counter = D.LatticeCounter(read_table(spark, data_dir, R.TUTORING))
    fds = D.minimal_dependencies(counter, max_lhs=2)
    return spark.createDataFrame(
        [(",".join(fd.lhs), fd.rhs, len(fd.lhs)) for fd in fds], "lhs string, rhs string, lhs_size int"
    )


TEXTBOOK_TABLES = [R.TUTORING, R.COURSE_CATALOG, R.ENROLLMENT]


def textbook_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook classification of tutoring, course_catalog and enrollment, one row each."""
    frames = [
        D.verdict_frame(spark, name, D.textbook_normal_form(read_table(spark, data_dir, name)))
        for name in TEXTBOOK_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _enrollment_design(enrollment: DataFrame) -> tuple[D.LatticeCounter, list[D.Dependency], list[D.Relation]]:
    """A lossless design of enrollment whose tables are all in 3NF, whatever the size of the dependencies."""
    counter = D.LatticeCounter(enrollment)
    fds = D.minimal_dependencies(counter, max_lhs=2)
    return counter, fds, D.split_into_3nf(counter, D.synthesize_3nf(counter, fds))


def decomposition_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lossless 3NF design of enrollment from all dependencies that its rows satisfy.

    One row per proposed table: its columns, its key, why it exists
    (``dependency``, ``key`` or ``constant``), the dependencies with determinants of at most
    two columns that it holds and the number of distinct rows it would store.
    """
    counter, fds, relations = _enrollment_design(read_table(spark, data_dir, R.ENROLLMENT))
    sizes = D.relation_counts(counter, relations)
    rows = []
    for i, (rel, size) in enumerate(zip(relations, sizes)):
        held = sorted(
            f"{','.join(fd.lhs)}->{fd.rhs}"
            for fd in fds
            if fd.lhs and set(fd.lhs) | {fd.rhs} <= set(rel.columns)
        )
        rows.append((i, rel.columns, rel.key, rel.origin, held, size))
    return spark.createDataFrame(
        rows,
        "relation_id int, columns array<string>, key array<string>, origin string, "
        "dependencies array<string>, n_distinct_rows bigint",
    )


def normalized_enrollment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the proposed 3NF tables, filled from enrollment and joined, give back its rows.

    One row: the tables' columns, the distinct rows of enrollment and of the join, and how
    many of either the other lacks.
    """
    enrollment = read_table(spark, data_dir, R.ENROLLMENT)
    _, _, relations = _enrollment_design(enrollment)
    proposed = F.array(*[F.lit(",".join(r.columns)) for r in relations]).alias("proposed_tables")
    return D.join_check(enrollment, relations).select(proposed, "*")
