"""Repairs of the registrar's data: loading landed lines, references and contradictions between tables,
one row a registration, changes between deliveries and over the years, and the export as separate tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableaudit.operators import repairs, spelling
from tableaudit.operators.landing import with_typed_rows
from tableaudit.operators.periods import overlaps
from tableaudit.operators.references import contradictions, foreign_keys
from tableaudit.operators.versions import versions
from tableaudit.plans import registrar as R
from tableaudit.sources.scratch import new_run_dir, stored
from tableaudit.sources.tables import read_table


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of any table refer to which keys, and how many rows point to nothing."""
    return foreign_keys({name: read_table(spark, data_dir, name) for name in R.ALL_TABLES})


def enforce_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment with one row per student, course and term, the latest; the others go to a table of their own."""
    enrollment = read_table(spark, data_dir, R.ENROLLMENT)
    kept, aside = repairs.split_by_key(enrollment, R.ENROLLMENT_KEY, ["enrolled_at", "enroll_id"])
    run = new_run_dir(spark, "enforce-natural-key")
    for name, rows in (("kept", kept), ("set-aside", aside)):
        rows.write.parquet(os.path.join(run, name))
    return spark.read.schema(kept.schema).parquet(os.path.join(run, "kept"))


def delivery_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations added, removed or changed between two deliveries of the same term, and in which columns."""
    return repairs.row_changes(*(read_table(spark, data_dir, name) for name in R.DELIVERIES), key="enroll_id")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of enrollment's text columns that differ only in case, accents' form, hyphens or white space."""
    return spelling.spelling_variants(read_table(spark, data_dir, R.ENROLLMENT))


ENTITIES = [
    repairs.Entity("student", ("student_id",), ("student_name", "student_email", "major")),
    repairs.Entity("course", ("course_code",), ("course_title", "credits", "dept_code")),
    repairs.Entity("department", ("dept_code",), ("dept_name",)),
    repairs.Entity("instructor", ("instructor_id",), ("instructor_name",)),
    repairs.Entity("section", ("course_code", "term", "section"), ("instructor_id",)),
]
REGISTRATION = ["enroll_id", "student_id", "course_code", "term", "section", "grade", "enrolled_at", "notes"]


def normalize_enrollment(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes enrollment as six linked tables into ``output`` and returns the conflicts that were settled.

    ``output`` must not hold these tables yet; without it, they go to a new folder on the shared storage.
    """
    enrollment = read_table(spark, data_dir, R.ENROLLMENT)
    output = output or new_run_dir(spark, "normalized-enrollment")
    settled = stored(repairs.settled_values(enrollment, ENTITIES), "settled-values")
    for entity in ENTITIES:
        repairs.entity_table(enrollment, entity, settled).write.parquet(os.path.join(output, f"{entity.name}.parquet"))
    enrollment.select(*REGISTRATION).distinct().write.parquet(os.path.join(output, "registration.parquet"))
    return settled.where("n_different > 1").drop("n_different")


def course_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's title, credits and department with the first and last term in which they applied.

    Terms are a year and SP, SU or FA, which follow each other in this order; rows with another term are left out.
    """
    season = F.substring("term", 5, 2)
    order = F.when(
        F.col("term").rlike(r"\A[0-9]{4}(SP|SU|FA)\z"),
        F.concat(F.substring("term", 1, 4), F.when(season == "SP", "1").when(season == "SU", "2").otherwise("3")),
    )
    return versions(read_table(spark, data_dir, R.ENROLLMENT), "course_code", "term", order, ["course_title", "credits", "dept_code"])


def overlapping_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times in which a student had two or more tutoring assignments in one subject."""
    found = overlaps(read_table(spark, data_dir, R.TUTORING), ["student_id", "subject"], "first_session", "last_session", "tutor_id")
    return found.withColumnRenamed("holders", "tutor_ids")


def reference_data_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts in enrollment that contradict the course catalog or the instructor roster."""
    owners = {
        "course_code": (read_table(spark, data_dir, R.COURSE_CATALOG), ["course_title", "credits", "dept_code", "dept_name"]),
        "instructor_id": (read_table(spark, data_dir, R.ROSTER), ["instructor_name"]),
    }
    return contradictions(read_table(spark, data_dir, R.ENROLLMENT), owners)


_TEXT, _INT, _LONG = T.StringType(), T.IntegerType(), T.LongType()
ENROLLMENT_TYPES = {
    "enroll_id": _LONG, "student_id": _LONG, "student_name": _TEXT, "student_email": _TEXT, "major": _TEXT, "course_code": _TEXT,
    "course_title": _TEXT, "credits": _INT, "dept_code": _TEXT, "dept_name": _TEXT, "term": _TEXT, "section": _INT, "instructor_id": _LONG,
    "instructor_name": _TEXT, "grade": _TEXT, "enrolled_at": T.TimestampNTZType(), "notes": _TEXT,
}
ENROLLMENT_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in ENROLLMENT_TYPES.items()])
#: Columns without which a registration can't be audited.
ENROLLMENT_REQUIRED = ("enroll_id", "student_name", "course_code", "course_title", "dept_code", "dept_name", "term", "enrolled_at")


def load_enrollment_landing(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Landed lines as rows of enrollment, with their line numbers; lines that don't fit go to a table of their own.

    That table is ``set-aside`` in ``output``, which must not hold it yet; without ``output``, it lies in a new
    folder on the shared storage. Each line is parsed once.
    """
    lines = read_table(spark, data_dir, R.LANDING)
    typed = with_typed_rows(lines, "record", ENROLLMENT_SCHEMA, ENROLLMENT_REQUIRED)
    # What a loaded line said is in its row already, so its text isn't stored again.
    text = F.when(F.col("loaded").isNull(), F.col("record")).alias("record")
    parsed = stored(typed.select(*[text if c == "record" else c for c in lines.columns], "loaded"), "typed-lines")
    output = output or new_run_dir(spark, "enrollment-landing")
    parsed.where("loaded IS NULL").select(*lines.columns).write.parquet(os.path.join(output, "set-aside"))
    return parsed.where("loaded IS NOT NULL").select("line_id", "loaded.*")
