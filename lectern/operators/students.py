"""Student accounts held more than once, and the students' standing."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import Academy, checkpointed
from lectern.functions import grade_points


@dataclass(frozen=True)
class MergedStudents:
    """What became of each account, and the tables after the merge."""

    accounts: DataFrame
    student: DataFrame
    enrollment: DataFrame


def merge_duplicate_students(a: Academy) -> MergedStudents:
    """Merge accounts that share an email into the one with the lowest id.

    Emails are equal without the spaces around them and with A to Z in lower
    case. A null or empty one matches no other. Enrollments move to the account
    that stays; nothing else about them changes. Rows of one id are copies, of
    which the new student table has one.
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    ids = a.student.dropDuplicates(["id"]).select("id", F.when(email != "", email).alias("same"))
    groups = (
        ids.filter(F.col("same").isNotNull())
        .groupBy("same")
        .agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    known = checkpointed(
        ids.join(groups, "same", "left").select(
            "id", F.coalesce("kept_id", "id").alias("kept_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
        )
    )
    gone = known.filter(F.col("id") != F.col("kept_id")).select(F.col("id").alias("student_id"), "kept_id")
    moved = (
        a.enrollment.join(gone, "student_id", "left_semi")
        .groupBy(F.col("student_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("enrollments_moved"))
    )
    student_id = F.coalesce("kept_id", "student_id").alias("student_id")
    return MergedStudents(
        accounts=known.join(moved, "id", "left").fillna(0, ["enrollments_moved"]),
        student=a.student.join(gone.select(F.col("student_id").alias("id")), "id", "left_anti").dropDuplicates(["id"]),
        enrollment=a.enrollment.join(gone, "student_id", "left").select(
            *(student_id if c == "student_id" else F.col(c) for c in a.enrollment.columns)
        ),
    )


def student_standing(a: Academy) -> DataFrame:
    """Each student's grade average over completed courses, weighted by credits, and rank by it.

    An enrollment counts if it is completed with a grade from A to F in a course
    with credits, and its student has a row; exact copies count once. Averages
    are rounded half up in exact arithmetic, and equal ones share a rank.

    Ranks come from the number of students per average, of which there are few,
    so students are never sorted.
    """
    credits = a.course.filter(F.col("credits") > 0).select(F.col("id").alias("course_id"), "credits")
    graded = a.enrollment.filter((F.col("status") == "completed") & F.col("final_grade").isin(S.GRADES)).distinct()
    points = grade_points("final_grade") * F.col("credits")
    averages = (
        graded.join(credits, "course_id")
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("graded_courses"),
            F.sum("credits").alias("credits"),
            F.sum(points).cast("bigint").alias("points"),
        )
        .join(a.student.select(F.col("id").alias("student_id")), "student_id", "left_semi")
        .withColumn("hundredths", F.expr("(200 * points + credits) div (2 * credits)"))
    )
    above = Window.orderBy(F.col("hundredths").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = averages.groupBy("hundredths").count().select(
        "hundredths", (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).alias("class_rank")
    )
    return averages.join(F.broadcast(ranks), "hundredths").select(  # at most 501 averages
        "student_id",
        "graded_courses",
        "credits",
        (F.col("hundredths").cast("decimal(20,0)") / 100).cast("decimal(3,2)").alias("grade_points"),
        "class_rank",
    )


STUDENT_STANDING_SQL = """
WITH graded AS (
  SELECT DISTINCT e.*, c.credits AS worth,
         CASE e.final_grade WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3
                            WHEN 'D' THEN 2 WHEN 'E' THEN 1 WHEN 'F' THEN 0 END AS points
  FROM enrollment e JOIN course c ON c.id = e.course_id
  WHERE e.status = 'completed' AND c.credits > 0 AND e.student_id IN (SELECT id FROM student)),
averages AS (
  SELECT student_id, COUNT(*) AS n, SUM(worth)::BIGINT AS credits,
         (200 * SUM(points * worth)::BIGINT + SUM(worth)::BIGINT) // (2 * SUM(worth)::BIGINT) AS hundredths
  FROM graded WHERE points IS NOT NULL GROUP BY student_id)
SELECT student_id, n AS graded_courses, credits, (hundredths::DECIMAL(20, 0) / 100)::DECIMAL(3, 2) AS grade_points,
       RANK() OVER (ORDER BY hundredths DESC) AS class_rank
FROM averages
"""
