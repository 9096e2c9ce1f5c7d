"""Time slots for the final exams of running courses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.academy import Academy, checkpointed


def _give_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lowest slot free for each course, given the places of the clashing courses before it.

    Courses come in order of their places, which count from 1.
    """
    slots = [0]
    for batch in batches:
        for before in batch["before"]:
            taken = {slots[place] for place in before}
            slots.append(next(s for s in range(1, len(taken) + 2) if s not in taken))
        yield batch.drop(columns="before").assign(slot=slots[-len(batch):] if len(batch) else [])


def schedule_exams(a: Academy, as_of: dt.date | str) -> DataFrame:
    """A slot for the exam of every course that runs on a day, so that no student sits two exams at once.

    Students with an active enrollment sit a course's exam. The largest courses
    choose first (equal ones by id) and take the lowest slot in which no
    clashing course before them lies.

    Clashes are found and counted by joins over all enrollments. What remains is
    one row per running course with the places of the courses it clashes with. The
    catalog bounds both, so the choice itself, in which each course waits for
    those before it, runs through these rows in a single task.
    """
    day = F.lit(as_of).cast("date")
    running = a.course.filter((F.col("start_date") <= day) & (F.col("end_date") >= day)).select(F.col("id").alias("course_id"))
    sits = checkpointed(
        a.enrollment.filter((F.col("status") == "active") & F.col("student_id").isNotNull())
        .select("student_id", "course_id")
        .join(running, "course_id", "left_semi")
        .distinct()
    )
    sizes = sits.groupBy("course_id").agg(F.count(F.lit(1)).alias("students"))
    first = Window.orderBy(F.col("students").desc(), "course_id")
    courses = checkpointed(
        running.join(sizes, "course_id", "left").fillna(0, ["students"]).withColumn("place", F.row_number().over(first))
    )
    placed = sits.join(courses, "course_id").select("student_id", "place")
    clashes = (
        placed.join(placed.withColumnRenamed("place", "other"), "student_id")
        .filter("place != other")
        .select("place", "other")
        .distinct()
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("clashes"), F.collect_list(F.when(F.col("other") < F.col("place"), F.col("other"))).alias("before"))
    )
    return (
        courses.join(clashes, "place", "left")
        .select("course_id", "students", F.coalesce("clashes", F.lit(0)).alias("clashes"), "place", F.coalesce("before", F.array().cast("array<int>")).alias("before"))
        .repartition(1)
        .sortWithinPartitions("place")
        .mapInPandas(_give_slots, "course_id long, students long, clashes long, place int, slot int")
        .select("course_id", "slot", "students", "clashes")
    )
