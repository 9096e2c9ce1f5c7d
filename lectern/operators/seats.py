"""Seats and waitlists of courses with a limited number of places."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.academy import Academy, checkpointed
from lectern.functions import utc_date
from lectern.operators.ids import assign_ids, high_water_mark
from lectern.operators.writes import judge_registrations

# Students per block when requests for a course are numbered.
QUEUE_BLOCK = 100_000


# Days relative to a course's start between which students enroll.
FIRST_DAY, LAST_DAY = -30, 20


def course_seats(a: Academy, capacity: DataFrame) -> DataFrame:
    """(course_id, title, end_date, seats, seats_taken) per course.

    Seats are null where no limit is set. Taken are as many as there are
    distinct students with a stored enrollment whose status is exactly active.
    """
    taken = (
        a.enrollment.filter((F.col("status") == "active") & F.col("student_id").isNotNull())
        .select("course_id", "student_id")
        .distinct()
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("seats_taken"))
    )
    return (
        a.course.select(F.col("id").alias("course_id"), "title", "end_date")
        .join(capacity, "course_id", "left")
        .join(taken, "course_id", "left")
        .select("course_id", "title", "end_date", "seats", F.coalesce("seats_taken", F.lit(0)).alias("seats_taken"))
    )


@dataclass(frozen=True)
class SeatAllocation:
    """Outcome per request and course, the enrollments it creates and the waitlists."""

    outcomes: DataFrame
    enrollments: DataFrame
    waitlists: DataFrame


def allocate_course_seats(a: Academy, requests: DataFrame, capacity: DataFrame) -> SeatAllocation:
    """Give the courses chosen by newly registered students out, first come, first served.

    Requests that registration rejects and ids without a course row have no
    outcome. ``closed`` is a course that ended before the UTC day on which the
    request arrived. Of the other requests, each is ``enrolled`` while the
    course has a free seat, then ``waitlisted`` with its place in the line.

    New students' ids follow the order of arrival. Requests for a course are
    numbered within blocks of ids, and the blocks' totals are added up, so a
    course that everyone wants is shared out among tasks.
    """
    _, accepted = judge_registrations(a, requests)
    day = utc_date("received_at", requests.schema["received_at"].dataType)
    asked = accepted.select(
        "request_id", "student_id", day.alias("day"), F.posexplode(F.array_distinct("course_ids")).alias("pos", "course_id")
    ).join(course_seats(a, capacity).drop("title"), "course_id")
    asked = asked.withColumns(
        {
            "closed": F.coalesce(F.col("end_date") < F.col("day"), F.lit(False)),
            "free": F.greatest(F.col("seats") - F.col("seats_taken"), F.lit(0)),
            "block": F.floor(F.col("student_id") / QUEUE_BLOCK),
        }
    )
    block = ["course_id", "closed", "block"]
    earlier = Window.partitionBy("course_id", "closed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = asked.groupBy(block).count().select(*block, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(block).orderBy("student_id"))
    seated = F.col("seats").isNull() | (F.col("place") <= F.col("free"))
    outcome = F.when(F.col("closed"), "closed").when(seated, "enrolled").otherwise("waitlisted")
    judged = checkpointed(
        asked.join(before, block)
        .withColumn("place", place)
        .withColumn("outcome", outcome)
        .withColumn("waitlist_position", F.when(F.col("outcome") == "waitlisted", F.col("place") - F.col("free")))
        .select("request_id", "course_id", "student_id", "outcome", "waitlist_position", "day", "pos")
    )
    enrolled = judged.filter(F.col("outcome") == "enrolled").select("student_id", "pos", "course_id", "day")
    enrollments = assign_ids(enrolled, ["student_id", "pos"], high_water_mark(a.enrollment), id_col="id").select(
        "id",
        "student_id",
        "course_id",
        F.col("day").alias("enrollment_date"),
        F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("final_grade"),
    )
    waitlists = judged.filter(F.col("outcome") == "waitlisted").select(
        "course_id", "waitlist_position", "student_id", "request_id"
    )
    return SeatAllocation(judged.drop("day", "pos"), enrollments, waitlists)


def course_waitlist_pressure(a: Academy, requests: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per course, the requests that name it, and those that find it full or closed.

    Every distinct request counts, also one that registration would reject, and
    none takes a seat from another. A request is closed if it arrived after the
    UTC day on which the course ended. The others are full if all seats are taken.
    """
    day = utc_date("received_at", requests.schema["received_at"].dataType)
    named = (
        requests.dropDuplicates(["request_id"])
        .select(day.alias("day"), F.explode(F.array_distinct("course_ids")).alias("course_id"))
        .groupBy("course_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ends = a.course.select(F.col("id").alias("course_id"), "end_date")
    per_course = named.join(ends, "course_id").groupBy("course_id").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("day") > F.col("end_date"), F.col("n")).otherwise(0)).alias("closed_requests"),
    )
    full = F.coalesce(F.col("seats_taken") >= F.col("seats"), F.lit(False))
    return (
        course_seats(a, capacity)
        .join(per_course, "course_id", "left")
        .fillna(0, ["requests", "closed_requests"])
        .select(
            "course_id",
            "title",
            "seats",
            "seats_taken",
            "requests",
            F.when(full, F.col("requests") - F.col("closed_requests")).otherwise(F.lit(0)).alias("full_requests"),
            "closed_requests",
        )
    )


def forecast_course_size(a: Academy, as_of: dt.date | str) -> DataFrame:
    """Enrollments known on a day, and expected in the end, for each course open for enrollment then.

    Students enroll from 30 days before a course's start to 20 days after. Past
    courses show which share of enrollments is there by each day of that span, how
    large courses get, and how much their sizes differ. A course with few known
    enrollments is expected to become like past ones; the more are known, and the
    more past sizes differ, the more its own number counts. Only enrollments
    dated up to ``as_of`` are used. An id stored more than once counts once.
    """
    day = F.lit(as_of).cast("date")
    courses = a.course.select(F.col("id").alias("course_id"), F.date_diff(day, "start_date").alias("age"))
    known = checkpointed(
        a.enrollment.filter(F.col("enrollment_date") <= day)
        .groupBy("course_id", "id")
        .agg(F.min("enrollment_date").alias("first_day"))
        .groupBy("course_id", F.date_diff(day, "first_day").alias("days_ago"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sizes = known.groupBy("course_id").agg(F.sum("n").alias("n"))
    past = courses.filter(F.col("age") > LAST_DAY)
    size = F.coalesce("n", F.lit(0))
    typical = past.join(sizes, "course_id", "left").agg(F.avg(size).alias("mean"), F.var_samp(size).alias("variance"))

    # One row per day relative to the start: all enrollments made up to then.
    at = F.greatest(F.least(F.col("age") - F.col("days_ago"), F.lit(LAST_DAY)), F.lit(FIRST_DAY))
    made = past.join(known, "course_id").groupBy(at.alias("at")).agg(F.sum("n").alias("n"))
    days = a.course.sparkSession.range(FIRST_DAY, LAST_DAY + 1).select(F.col("id").cast("int").alias("age"))
    so_far = Window.orderBy("age")
    shares = days.join(made, F.col("age") == F.col("at"), "left").select(
        "age", F.try_divide(F.sum(size).over(so_far), F.sum(size).over(Window.partitionBy())).alias("share")
    )
    # Sizes as draws from a gamma distribution of past sizes: spread 0 means all alike.
    spread = F.greatest(F.try_divide(F.col("variance") - F.col("mean"), F.col("mean") ** 2), F.lit(0.0))
    missing = (1 - F.col("share")) * (1 + spread * F.col("known_enrollments"))
    to_come = F.try_divide(missing, F.try_divide(F.lit(1), "mean") + spread * F.col("share"))
    return (
        courses.filter(F.col("age").between(FIRST_DAY, LAST_DAY - 1))
        .join(sizes, "course_id", "left")
        .withColumn("known_enrollments", size)
        .join(shares, "age")
        .crossJoin(typical)  # one row
        .select(
            "course_id",
            "known_enrollments",
            (F.col("known_enrollments") + F.coalesce(to_come, F.lit(0.0))).alias("expected_enrollments"),
        )
    )
