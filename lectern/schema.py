"""Fixed schemas, value sets and limits of the academy tables.

The schema is declared, never inferred.  Integrity rules, CSV parsing and the
catalog DDL all read their column lists from here so they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEACHER = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), False),
        T.StructField("last_name", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("bio", T.StringType(), True),
    ]
)

STUDENT = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), False),
        T.StructField("last_name", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("registration_date", T.DateType(), False),
    ]
)

COURSE = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("level", T.StringType(), False),
        T.StructField("credits", T.IntegerType(), False),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("teacher_id", T.LongType(), False),
    ]
)

ENROLLMENT = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("student_id", T.LongType(), False),
        T.StructField("course_id", T.LongType(), False),
        T.StructField("enrollment_date", T.DateType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("final_grade", T.StringType(), True),
    ]
)

# The four stored tables, parents before children.
TABLES: dict[str, T.StructType] = {
    "teacher": TEACHER,
    "course": COURSE,
    "student": STUDENT,
    "enrollment": ENROLLMENT,
}

# Order used when listing the tables in reports (and by the catalog DDL).
REPORT_ORDER = ["teacher", "student", "course", "enrollment"]

# Children first: the order in which tables are dropped.
DROP_ORDER = ["enrollment", "course", "student", "teacher"]

REGISTRATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("course_ids", T.ArrayType(T.LongType())),
    ]
)

GRADE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("new_grade", T.StringType()),
        T.StructField("new_status", T.StringType()),
    ]
)

DELETION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("target_id", T.LongType()),
    ]
)

CSV_RECORDS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

COURSE_CAPACITY = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("seats", T.IntegerType()),
    ]
)

INPUTS: dict[str, T.StructType] = {
    "registration_requests": REGISTRATION_REQUESTS,
    "grade_updates": GRADE_UPDATES,
    "deletion_requests": DELETION_REQUESTS,
    "csv_records": CSV_RECORDS,
    "course_capacity": COURSE_CAPACITY,
}

# Allowed values of the CHECK constraints, compared exactly.
LEVELS = ["Beginner", "Intermediate", "Advanced"]
STATUSES = ["active", "completed", "dropped"]
GRADES = ["A", "B", "C", "D", "E", "F"]

# Grade points of the average-grade report: A is 5 down to F at 0.
GRADE_POINTS = {"A": 5, "B": 4, "C": 3, "D": 2, "E": 1, "F": 0}

# Earliest allowed registration date.
MIN_REGISTRATION_DATE = "2000-01-01"

# Default credits of a course inserted without a credits value.
DEFAULT_CREDITS = 3

# Declared maximum lengths in characters, per table and column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "teacher": {"first_name": 50, "last_name": 50, "email": 100},
    "student": {"first_name": 50, "last_name": 50, "email": 100},
    "course": {"title": 100, "level": 20},
    "enrollment": {"status": 20, "final_grade": 5},
}


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that may not be null, in schema order."""
    return [f.name for f in TABLES[table].fields if not f.nullable]


def nullable_schema(schema: T.StructType) -> T.StructType:
    """The same columns with every field nullable, as stored files are read."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
