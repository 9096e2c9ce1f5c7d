"""Approximate distinct student counts with HyperLogLog sketches.

A sketch starts as a short list of hashes and grows to its full size only for
groups with many students, so thousands of small courses cost little in the
shuffle. Sketches merge across tasks and groups without counting anyone twice.
With 2**14 registers the relative standard deviation is below 1%, which keeps
every estimate well inside 5% of the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.academy import Academy

LOG2_REGISTERS = 14


def approx_distinct_students_per_course(a: Academy, log2_registers: int = LOG2_REGISTERS) -> DataFrame:
    """Estimated distinct students per course in any status; 0 for empty courses."""
    sketches = a.enrollment.groupBy("course_id").agg(F.hll_sketch_agg("student_id", log2_registers).alias("s"))
    return a.course.join(sketches, F.col("id") == F.col("course_id"), "left").select(
        "id", "title", F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("double").alias("distinct_students")
    )


def approx_active_students(a: Academy, log2_registers: int = LOG2_REGISTERS) -> DataFrame:
    """Estimated distinct students with an active enrollment, per course level
    as stored (scope ``level``) and for the whole academy (scope ``all``).

    The overall row merges the levels' sketches. It is a global aggregation, so
    it exists (as 0) even when no enrollment is active.
    """
    active = a.enrollment.filter(F.col("status") == "active").select("student_id", "course_id")
    levels = a.course.select(F.col("id").alias("course_id"), "level")
    sketches = active.join(levels, "course_id").groupBy("level").agg(
        F.hll_sketch_agg("student_id", log2_registers).alias("s")
    )

    def estimate(sketch):
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("active_students")

    per_level = sketches.select(F.lit("level").alias("scope"), "level", estimate("s"))
    overall = sketches.agg(F.hll_union_agg("s").alias("s")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("level"), estimate("s")
    )
    return per_level.unionByName(overall)


# Exact counts the estimates are judged against.
EXACT_DISTINCT_STUDENTS_PER_COURSE_SQL = """
SELECT c.id, c.title, COUNT(DISTINCT e.student_id)::DOUBLE AS distinct_students
FROM course c LEFT JOIN enrollment e ON e.course_id = c.id
GROUP BY c.id, c.title
"""

EXACT_ACTIVE_STUDENTS_SQL = """
WITH a AS (SELECT e.student_id, c.level FROM enrollment e JOIN course c ON c.id = e.course_id
           WHERE e.status = 'active')
SELECT 'level' AS scope, level, COUNT(DISTINCT student_id)::DOUBLE AS active_students FROM a GROUP BY level
UNION ALL
SELECT 'all', NULL, COUNT(DISTINCT student_id)::DOUBLE FROM a
"""
