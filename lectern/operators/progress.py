"""How many students learn on each day, and the certificates that they earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import Academy
from lectern.operators.writes import update_grades

PASSING_GRADES = [g for g in S.GRADES if g != "F"]


def _changes(spans: DataFrame, key: str, count: str) -> DataFrame:
    """By how much the number of different keys with a span (first_day to last_day) changes on each day.

    Each span is cut back to the days that no earlier one of its key covers, so a key counts once a day.
    """
    earlier = Window.partitionBy(key).orderBy("first_day", "last_day").rowsBetween(Window.unboundedPreceding, -1)
    new = spans.select(key, "first_day", "last_day").distinct().withColumn("covered", F.max("last_day").over(earlier))
    new = new.withColumn("first_day", F.greatest("first_day", F.date_add("covered", 1))).filter("first_day <= last_day")
    return new.select(
        F.inline(F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias(count)),
            F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias(count)),
        ))
    )


def daily_learners(a: Academy) -> DataFrame:
    """Students learning on each day, courses in which someone learns, and students who learn for the first time.

    An active or completed enrollment in a course with both dates makes its student a learner from the
    course's start, or from the enrollment if that is later, to the course's end. Every day from the first
    with a learner to the last has a row. Enrollments without a student don't count.
    """
    course = a.course.filter("start_date IS NOT NULL AND end_date IS NOT NULL")
    spans = (
        a.enrollment.filter(F.col("status").isin("active", "completed") & F.col("student_id").isNotNull())
        .join(course.select(F.col("id").alias("course_id"), "start_date", "end_date"), "course_id")
        .select("student_id", "course_id", F.greatest("start_date", "enrollment_date").alias("first_day"), F.col("end_date").alias("last_day"))
        .filter("first_day <= last_day")
    )
    begin = spans.groupBy("student_id").agg(F.min("first_day").alias("day")).select("day", F.lit(1).alias("new_learners"))
    counts = ("learners", "courses", "new_learners")
    changes = (
        _changes(spans, "student_id", "learners")
        .unionByName(_changes(spans, "course_id", "courses"), allowMissingColumns=True)
        .unionByName(begin, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    )
    # One row per calendar day from here on. The last change is the day after the last learner.
    days = changes.agg(F.min("day").alias("a"), F.date_sub(F.max("day"), 1).alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")
    return (
        days.join(changes, "day", "left")
        .fillna(0, list(counts))
        .select("day", *(F.sum(c).over(so_far).alias(c) for c in counts[:2]), "new_learners")
        .orderBy("day")
    )


DAILY_LEARNERS_SQL = """
WITH spans AS (
  SELECT e.student_id, e.course_id, greatest(c.start_date, e.enrollment_date) AS a, c.end_date AS b
  FROM enrollment e JOIN course c ON c.id = e.course_id
  WHERE e.status IN ('active', 'completed') AND e.student_id IS NOT NULL
    AND c.start_date IS NOT NULL AND greatest(c.start_date, e.enrollment_date) <= c.end_date),
days AS (SELECT unnest(generate_series(min(a)::TIMESTAMP, max(b)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM spans),
begun AS (SELECT day, COUNT(*) AS n FROM (SELECT MIN(a) AS day FROM spans GROUP BY student_id) GROUP BY day)
SELECT d.day, COUNT(DISTINCT student_id) AS learners, COUNT(DISTINCT course_id) AS courses, COALESCE(MAX(n), 0) AS new_learners
FROM days d LEFT JOIN spans ON d.day BETWEEN a AND b LEFT JOIN begun ON begun.day = d.day
GROUP BY d.day ORDER BY d.day
"""


def update_certificates(a: Academy, updates: DataFrame) -> DataFrame:
    """Issue, replace, withdraw or keep certificates after grade updates.

    A completed enrollment graded A to E earns one, if its student and course have rows of their own; the
    best grade counts where a student completed a course more than once. Rows of one student id are copies.
    """
    after = update_grades(a.enrollment, updates).enrollment

    def earned(enrollment: DataFrame, column: str) -> DataFrame:
        passed = (F.col("status") == "completed") & F.col("final_grade").isin(PASSING_GRADES)
        return enrollment.filter(passed).select("student_id", "course_id", F.col("final_grade").alias(column))

    grades = (
        earned(a.enrollment, "old_grade")
        .unionByName(earned(after, "new_grade"), allowMissingColumns=True)
        .groupBy("student_id", "course_id")
        .agg(F.min("old_grade").alias("old_grade"), F.min("new_grade").alias("new_grade"))
    )
    name = F.concat("first_name", F.lit(" "), "last_name").alias("student_name")
    students = a.student.dropDuplicates(["id"]).select(F.col("id").alias("student_id"), name)
    courses = a.course.select(F.col("id").alias("course_id"), "title")
    action = (
        F.when(F.col("old_grade").isNull(), "issue")
        .when(F.col("new_grade").isNull(), "withdraw")
        .when(F.col("old_grade") != F.col("new_grade"), "replace")
        .otherwise("keep")
    )
    return grades.join(courses, "course_id").join(students, "student_id").select(
        "student_id", "course_id", "student_name", "title", "old_grade", "new_grade", action.alias("action")
    )


def certificate_register(changes: DataFrame) -> DataFrame:
    """The certificates that hold after the changes of :func:`update_certificates`."""
    held = changes.filter(F.col("new_grade").isNotNull())
    return held.select("student_id", "course_id", "student_name", "title", F.col("new_grade").alias("grade"))
