"""Table names and declared keys of the registrar data set.

The registrar exports are audited against the keys and dependencies the
registrar intends: one registration per student, course and term; one title
and credit value per course; one name per student and instructor.
"""

from __future__ import annotations

ENROLLMENT = "enrollment"
EVENTS = "registration_events"
TUTORING = "tutoring"
COURSE_CATALOG = "course_catalog"
ROSTER = "instructor_roster"
AUDIT_SPECS = "audit_specs"
CATALOG_COLUMNS = "catalog_columns"

#: Two deliveries of one term, a week apart, the first one first.
DELIVERIES = ("enrollment_export_1", "enrollment_export_2")

#: JSON lines of enrollment before they are loaded.
LANDING = "enrollment_landing"

REGISTRAR_TABLES = [ENROLLMENT, EVENTS, TUTORING, COURSE_CATALOG, ROSTER]

SHARED_TABLES = [
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "conversations",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
]

ALL_TABLES = REGISTRAR_TABLES + [AUDIT_SPECS, CATALOG_COLUMNS] + SHARED_TABLES

ENROLLMENT_KEY = ("student_id", "course_code", "term")

# The dependencies the registrar's export is meant to satisfy (determinant, dependent).
ENROLLMENT_DEPENDENCIES = [
    (("student_id",), ("student_name",)),
    (("student_id",), ("major",)),
    (("course_code",), ("course_title",)),
    (("course_code",), ("credits",)),
    (("dept_code",), ("dept_name",)),
    (("instructor_id",), ("instructor_name",)),
    (("course_code", "term", "section"), ("instructor_id",)),
]
