"""Batch writes: registration, grade updates and deletes.

Tables are immutable files, so every write takes the current tables and a
DataFrame of requests and returns new tables plus a per-request outcome.
Requests that a one-at-a-time application would process in arrival order
are resolved with joins and aggregations instead of a loop:

* "first valid request wins" is a ``min`` over an order struct per key, a
  partial aggregation that a hot key cannot skew;
* "last valid update wins" is ``max_by`` over the same struct;
* cascades attribute each removed child row to the earliest request that
  removes its parent, with ``least`` over the parents' deleting requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import Academy, checkpoint_base
from lectern.functions import strip_ws, utc_date
from lectern.functions.columns import WHITE_SPACE_CLASS
from lectern.operators.ids import assign_ids, high_water_mark
from lectern.operators.keys import block_of, stored_ids, stored_texts


def _arrival(df: DataFrame, id_col: str) -> Column:
    return F.struct(F.col("received_at"), F.col(id_col))


# ---------------------------------------------------------------------------
# Registration


@dataclass(frozen=True)
class Registration:
    """Outcome of a registration batch."""

    outcomes: DataFrame
    new_students: DataFrame
    new_enrollments: DataFrame
    rejected: DataFrame
    student: DataFrame
    enrollment: DataFrame


def _empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def registration_reason() -> Column:
    """The first form-level reason a request is rejected, or null."""
    empty = _empty
    return (
        F.when(empty("first_name") | empty("last_name") | empty("email"), F.lit("missing_field"))
        .when(
            (F.length("first_name") > 50)
            | (F.length("last_name") > 50)
            | (F.length("email") > 100),
            F.lit("too_long"),
        )
        .when(
            F.col("registration_date").isNull()
            | (F.col("registration_date") < F.lit(S.MIN_REGISTRATION_DATE).cast("date")),
            F.lit("bad_date"),
        )
    )


def judge_registrations(a: Academy, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every distinct request with the reason it is rejected for or null, the accepted ones with a ``student_id``)."""
    checkpoint_base(a.student.sparkSession)
    req = requests.dropDuplicates(["request_id"]).withColumn("_form", registration_reason())
    # Copies of a request change neither which emails are taken nor who is first.
    eligible = requests.filter(registration_reason().isNull()).select("request_id", "received_at", "email")
    stored_emails = stored_texts(eligible.select("email"), a.student.select("email"))
    eligible = eligible.join(stored_emails.withColumn("_stored", F.lit(True)), "email", "left")
    first_per_email = (
        eligible.filter(F.col("_stored").isNull())
        .groupBy("email")
        .agg(F.min(_arrival(eligible, "request_id")).alias("_first"))
        .select(F.col("_first.request_id").alias("request_id"), F.lit(True).alias("_winner"))
    )
    # Judged once: ids, enrollments, outcomes and rejects all read these rows.
    judged = (
        req.join(first_per_email, "request_id", "left")
        .withColumn(
            "reason",
            F.coalesce(
                F.col("_form"),
                F.when(F.col("_winner").isNull(), F.lit("duplicate_email")),
            ),
        )
        .checkpoint()
    )
    accepted = judged.filter(F.col("reason").isNull())
    return judged, assign_ids(accepted, ["received_at", "request_id"], high_water_mark(a.student), id_col="student_id")


def register_students(a: Academy, requests: DataFrame) -> Registration:
    """Register new students and enroll them in their chosen courses.

    Requests count once per ``request_id`` and are judged in (received_at,
    request_id) order.  The first reason found rejects a request:
    ``missing_field`` (null or empty name or email; blanks pass),
    ``too_long``, ``bad_date`` (null or before 2000-01-01) or
    ``duplicate_email`` (exactly equal to a stored email or to an earlier
    accepted request's).  Accepted requests get student ids above the stored
    maximum in arrival order.  Each distinct existing course id chosen gives
    an active, ungraded enrollment dated on the UTC day the request arrived;
    unknown course ids are skipped and counted.
    """
    judged, accepted = judge_registrations(a, requests)
    received_type = requests.schema["received_at"].dataType
    choices = accepted.select(
        "request_id",
        "student_id",
        utc_date("received_at", received_type).alias("enrollment_date"),
        "course_ids",
    )
    enrolled = enroll_students(a, choices, "request_id", new_students=accepted.select("student_id"))
    new_enrollments = enrolled.new_enrollments
    per_request = enrolled.per_choice.select(
        "request_id", F.col("enrollments_created").alias("created"), F.col("courses_skipped").alias("skipped")
    )
    rejected = judged.filter(F.col("reason").isNotNull())
    outcomes = (
        accepted.select("request_id", "reason", "student_id")
        .unionByName(rejected.select("request_id", "reason"), allowMissingColumns=True)
        .join(per_request, "request_id", "left")
        .select(
            "request_id",
            F.col("reason").isNull().alias("accepted"),
            "reason",
            "student_id",
            F.coalesce("created", F.lit(0)).cast("int").alias("enrollments_created"),
            F.coalesce("skipped", F.lit(0)).cast("int").alias("courses_skipped"),
        )
    )
    new_students = accepted.select(
        F.col("student_id").alias("id"), "first_name", "last_name", "email", "registration_date"
    )
    return Registration(
        outcomes=outcomes,
        new_students=new_students,
        new_enrollments=new_enrollments,
        rejected=rejected.drop("_form", "_winner"),
        student=a.student.unionByName(new_students),
        enrollment=a.enrollment.unionByName(new_enrollments),
    )


# ---------------------------------------------------------------------------
# Column defaults


def apply_defaults(table: str, rows: DataFrame) -> DataFrame:
    """Give rows to insert into ``table`` every column, in schema order.

    A column the rows omit gets its default: ``credits`` is 3 and any other
    optional column is null.  A column that is present keeps its values, so
    an explicit null credits stays null (and breaks the not-null rule).
    """
    out = []
    for f in S.TABLES[table].fields:
        if f.name in rows.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "credits":
            out.append(F.lit(S.DEFAULT_CREDITS).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*out)


# ---------------------------------------------------------------------------
# Enrollment in chosen courses


@dataclass(frozen=True)
class Enrollment:
    """New enrollment rows and, per choice, how many were created or skipped."""

    new_enrollments: DataFrame
    per_choice: DataFrame


def enroll_students(
    a: Academy,
    choices: DataFrame,
    key: str = "choice_id",
    new_students: DataFrame | None = None,
) -> Enrollment:
    """Enroll students in the courses they chose.

    ``choices`` has one row per ``key`` with ``student_id``,
    ``enrollment_date`` and ``course_ids``.  Each distinct course id that has
    a course row gives one active, ungraded enrollment; unknown course ids
    are skipped and counted once each.  A choice whose student is neither in
    the student table nor in ``new_students`` (students created in the same
    batch) creates nothing.  New ids continue above the largest enrollment id,
    ordered by student id, then the course's position in the choice.
    """
    known_students = stored_ids(choices.select("student_id"), a.student.select("id"))
    if new_students is not None:
        known_students = known_students.unionByName(new_students.select("student_id"))
    valid = choices.join(known_students.distinct(), "student_id", "left_semi")
    picked = valid.select(
        key,
        "student_id",
        "enrollment_date",
        F.posexplode(F.array_distinct("course_ids")).alias("pos", "course_id"),
    )
    course_ids = (
        a.course.select(F.col("id").alias("course_id"))
        .join(picked.select("course_id").distinct(), "course_id", "left_semi")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    picked = picked.join(course_ids, "course_id", "left")
    new_enrollments = assign_ids(
        picked.filter(F.col("_known").isNotNull()).select("student_id", "pos", "course_id", "enrollment_date"),
        ["student_id", "pos"],
        high_water_mark(a.enrollment),
        id_col="id",
    ).select(
        "id",
        "student_id",
        "course_id",
        "enrollment_date",
        F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("final_grade"),
    )
    per_choice = picked.groupBy(key).agg(
        F.sum(F.col("_known").isNotNull().cast("int")).alias("enrollments_created"),
        F.sum(F.col("_known").isNull().cast("int")).alias("courses_skipped"),
    )
    return Enrollment(new_enrollments=new_enrollments, per_choice=per_choice)


# ---------------------------------------------------------------------------
# Grade updates


@dataclass(frozen=True)
class GradeUpdate:
    """Outcome of a grade-update batch."""

    enrollment: DataFrame
    rejected: DataFrame
    unknown: DataFrame


def grade_update_reason() -> Column:
    """Why an update is rejected, or null; uses the stripped grade ``grade``."""
    return (
        F.when(F.col("grade").isNull() | (F.col("grade") == ""), F.lit("missing_grade"))
        .when(~F.col("grade").isin(S.GRADES), F.lit("bad_grade"))
        .when(
            F.col("new_status").isNotNull() & ~F.col("new_status").isin(S.STATUSES),
            F.lit("bad_status"),
        )
    )


def judged_updates(updates: DataFrame) -> DataFrame:
    """Every update, copies included, with its stripped ``grade`` and the reason it is rejected for, or null."""
    return updates.withColumn("grade", strip_ws("new_grade")).withColumn("reason", grade_update_reason())


def latest_valid_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-enrollment winning grade and status, rejected updates with a reason)."""
    u = judged_updates(updates)
    valid = u.filter(F.col("reason").isNull())
    order = _arrival(valid, "update_id")
    latest = valid.groupBy("enrollment_id").agg(
        F.max_by("grade", order).alias("new_final_grade"),
        F.max_by("new_status", F.when(F.col("new_status").isNotNull(), order)).alias("new_status"),
        F.max(order).alias("last_update"),
    )
    return latest, u.filter(F.col("reason").isNotNull()).drop("grade").dropDuplicates(["update_id"])


def apply_grade_updates(enrollment: DataFrame, latest: DataFrame, changed: Observation | None = None) -> DataFrame:
    """Merge per-id winning grades and statuses into ``enrollment``; every row
    sharing an updated id changes.

    ``changed`` learns, as ``rows``, how many rows get another value while the
    result is written.  Rows are joined by blocks of consecutive ids, which so
    stay together in the written files.
    """
    new = F.struct(F.col("new_final_grade").alias("final_grade"), F.col("new_status").alias("status"))
    blocks = (
        latest.filter(F.col("enrollment_id").isNotNull())
        .groupBy(block_of("enrollment_id").alias("_block"))
        .agg(F.map_from_entries(F.collect_list(F.struct("enrollment_id", new))).alias("_updates"))
    )
    rows = enrollment.join(blocks, block_of("id") == F.col("_block"), "left").withColumn("_new", F.try_element_at("_updates", F.col("id")))
    merged = {c: F.coalesce(F.col(f"_new.{c}"), F.col(c)) for c in ("status", "final_grade")}
    if changed is not None:
        same = F.col("status").eqNullSafe(merged["status"]) & F.col("final_grade").eqNullSafe(merged["final_grade"])
        rows = rows.observe(changed, F.count_if(~same).alias("rows"))
    return rows.select("id", "student_id", "course_id", "enrollment_date", *(value.alias(c) for c, value in merged.items()))


def update_grades(enrollment: DataFrame, updates: DataFrame, changed: Observation | None = None) -> GradeUpdate:
    """Apply valid grade and status updates by enrollment id.

    Updates count once per ``update_id``.  The grade is stripped of white
    space and must be exactly one of A to F; a non-null status must be exactly
    active, completed or dropped.  Per id, the last valid grade in
    (received_at, update_id) order wins, and the last valid non-null status.
    Valid updates to unknown ids change nothing and are reported in ``unknown``.
    ``changed`` counts changed rows, see :func:`apply_grade_updates`.
    """
    latest, rejected = latest_valid_updates(updates)
    valid = judged_updates(updates).filter(F.col("reason").isNull() & F.col("enrollment_id").isNotNull())
    known_ids = stored_ids(valid.select("enrollment_id"), enrollment.select("id"))
    return GradeUpdate(
        enrollment=apply_grade_updates(enrollment, latest, changed),
        rejected=rejected,
        unknown=valid.join(known_ids, "enrollment_id", "left_anti").select(updates.columns).dropDuplicates(["update_id"]),
    )


def enrollment_history(enrollment: DataFrame, updates: DataFrame) -> DataFrame:
    """Every status and grade of each enrollment id, with the time from and to which it held.

    Version 0 is what is stored; a value in which the stored rows of an id
    differ is null there. Each valid update (see :func:`update_grades`) that
    changes the grade or status adds a version, in (received_at, update_id)
    order. ``valid_from`` is null for version 0 and ``valid_to`` for the latest.
    """
    def agreed(c: str) -> Column:
        one = (F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1)))
        return F.when(one, F.min(c)).alias(c)

    stored = enrollment.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("enrollment_id")).agg(
        agreed("status"), agreed("final_grade")
    )
    valid = (
        updates.dropDuplicates(["update_id"])
        .withColumn("grade", strip_ws("new_grade"))
        .filter(grade_update_reason().isNull())
        .select(
            "enrollment_id",
            F.col("new_status").alias("status"),
            F.col("grade").alias("final_grade"),
            F.col("received_at").alias("valid_from"),
            "update_id",
        )
    )
    known = valid.join(stored.select("enrollment_id"), "enrollment_id", "left_semi").withColumn("first", F.lit(False))
    events = stored.withColumn("first", F.lit(True)).unionByName(known, allowMissingColumns=True)
    order = Window.partitionBy("enrollment_id").orderBy(F.col("first").desc(), "valid_from", "update_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.withColumn("status", F.last("status", ignorenulls=True).over(so_far))
    same = F.col("status").eqNullSafe(F.lag("status").over(order)) & F.col("final_grade").eqNullSafe(
        F.lag("final_grade").over(order)
    )
    versions = states.withColumn("same", same & ~F.col("first")).filter(~F.col("same"))
    return versions.select(
        "enrollment_id",
        (F.row_number().over(order) - 1).alias("version"),
        "status",
        "final_grade",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
    )


# ---------------------------------------------------------------------------
# Deletes by id


def requested_ids(requests: DataFrame, table: str) -> DataFrame:
    """Distinct target ids of delete requests naming exactly ``table``."""
    return (
        requests.filter(F.col("target_table") == F.lit(table))
        .select(F.col("target_id").alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


@dataclass(frozen=True)
class Deletion:
    """Per-id outcome and the tables after a delete."""

    outcomes: DataFrame
    academy: Academy


def _delete_with_cascade(a: Academy, ids: DataFrame, table: str, child_key: str) -> Deletion:
    ids = ids.select("id").distinct()
    parent_rows = a.table(table).join(ids, "id", "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    deleted = parent_rows.select("id")
    children = (
        a.enrollment.join(deleted.withColumnRenamed("id", child_key), child_key, "left_semi")
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias("children"))
        .withColumnRenamed(child_key, "id")
    )
    outcomes = (
        ids.join(parent_rows, "id", "left")
        .join(children, "id", "left")
        .select(
            F.col("id").alias(f"{table}_id"),
            F.col("rows").isNotNull().alias("deleted"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias(f"{table}_rows_removed"),
            F.coalesce("children", F.lit(0)).cast("bigint").alias("enrollments_removed"),
        )
    )
    after = a.with_tables(
        **{
            table: a.table(table).join(deleted, "id", "left_anti"),
            "enrollment": a.enrollment.join(
                deleted.withColumnRenamed("id", child_key), child_key, "left_anti"
            ),
        }
    )
    return Deletion(outcomes=outcomes, academy=after)


def delete_students(a: Academy, ids: DataFrame) -> Deletion:
    """Delete students by id and cascade to their enrollments.

    Enrollments of a student id that has no student row are not touched.
    """
    return _delete_with_cascade(a, ids, "student", "student_id")


def delete_courses(a: Academy, ids: DataFrame) -> Deletion:
    """Delete courses by id and cascade to their enrollments."""
    return _delete_with_cascade(a, ids, "course", "course_id")


def delete_teachers(a: Academy, ids: DataFrame) -> Deletion:
    """Delete teachers by id, refusing any teacher who still has a course."""
    ids = ids.select("id").distinct()
    present = a.teacher.join(ids, "id", "left_semi").select("id").distinct().withColumn("_found", F.lit(True))
    blocking = (
        a.course.join(ids.withColumnRenamed("id", "teacher_id"), "teacher_id", "left_semi")
        .groupBy("teacher_id")
        .agg(F.count(F.lit(1)).alias("blocking"))
        .withColumnRenamed("teacher_id", "id")
    )
    judged = ids.join(present, "id", "left").join(blocking, "id", "left").select(
        F.col("id").alias("teacher_id"),
        F.when(F.col("_found").isNull(), F.lit("not_found"))
        .when(F.coalesce("blocking", F.lit(0)) > 0, F.lit("refused"))
        .otherwise(F.lit("deleted"))
        .alias("outcome"),
        F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking_courses"),
    )
    gone = judged.filter(F.col("outcome") == "deleted").select(F.col("teacher_id").alias("id"))
    return Deletion(
        outcomes=judged, academy=a.with_tables(teacher=a.teacher.join(gone, "id", "left_anti"))
    )


# ---------------------------------------------------------------------------
# Delete requests in arrival order


def apply_deletion_requests(a: Academy, requests: DataFrame) -> Deletion:
    """Process delete requests in (received_at, request_id) order.

    A student or course is deleted by the first request naming an id that
    exists; its enrollments go with it, each counted for the earliest
    request that removed its student or course.  A teacher request is
    refused while any course of that teacher has not been deleted by an
    earlier request; the first request after the teacher's last course went
    deletes the teacher.  Any other request is ``not_found``.
    """
    checkpoint_base(a.student.sparkSession)
    r = requests.dropDuplicates(["request_id"]).withColumn("_ord", _arrival(requests, "request_id"))

    def first_delete(table: str) -> DataFrame:
        asked = r.filter(F.col("target_table") == table)
        present = (
            a.table(table)
            .select(F.col("id").alias("target_id"))
            .join(asked.select("target_id").distinct(), "target_id", "left_semi")
            .distinct()
        )
        return (
            asked
            .join(present, "target_id", "left_semi")
            .groupBy("target_id")
            .agg(F.min("_ord").alias("_del"))
            .checkpoint()
        )

    # One row per deleted id, materialised: the outcomes and all four new
    # tables read them.
    first_student = first_delete("student")
    first_course = first_delete("course")

    removed = (
        a.enrollment.select("student_id", "course_id")
        .join(first_student.withColumnRenamed("target_id", "student_id").withColumnRenamed("_del", "_s"), "student_id", "left")
        .join(first_course.withColumnRenamed("target_id", "course_id").withColumnRenamed("_del", "_c"), "course_id", "left")
        .select(F.least("_s", "_c").alias("_by"))
        .filter(F.col("_by").isNotNull())
        .groupBy(F.col("_by.request_id").alias("request_id"))
        .agg(F.count(F.lit(1)).alias("_removed"))
    )

    course_gone = a.course.select(F.col("id").alias("course_id"), "teacher_id").join(
        first_course.withColumnRenamed("target_id", "course_id"), "course_id", "left"
    )
    teacher_state = (
        a.teacher.select(F.col("id").alias("target_id"))
        .distinct()
        .join(
            course_gone.groupBy(F.col("teacher_id").alias("target_id")).agg(
                F.max(F.col("_del").isNull().cast("int")).alias("_kept"),
                F.max("_del").alias("_last_course"),
            ),
            "target_id",
            "left",
        )
        .withColumn("_teacher", F.lit(True))
    )
    t_req = (
        r.filter(F.col("target_table") == "teacher")
        .join(teacher_state, "target_id", "left")
        .withColumn(
            "_free",
            F.col("_teacher").isNotNull()
            & (F.coalesce("_kept", F.lit(0)) == 0)
            & (F.col("_last_course").isNull() | (F.col("_ord") > F.col("_last_course"))),
        )
    )
    first_teacher = (
        t_req.filter("_free").groupBy("target_id").agg(F.min("_ord").alias("_del")).checkpoint()
    )
    t_out = t_req.join(first_teacher, "target_id", "left").select(
        "request_id",
        F.when(F.col("_teacher").isNull(), F.lit("not_found"))
        .when(F.col("_ord") == F.col("_del"), F.lit("deleted"))
        .when(F.col("_del").isNotNull() & (F.col("_ord") > F.col("_del")), F.lit("not_found"))
        .otherwise(F.lit("refused"))
        .alias("outcome"),
    )

    def sc_outcomes(table: str, first: DataFrame) -> DataFrame:
        return (
            r.filter(F.col("target_table") == table)
            .join(first, "target_id", "left")
            .select(
                "request_id",
                F.when(F.col("_ord") == F.col("_del"), F.lit("deleted"))
                .otherwise(F.lit("not_found"))
                .alias("outcome"),
            )
        )

    decided = (
        sc_outcomes("student", first_student)
        .unionByName(sc_outcomes("course", first_course))
        .unionByName(t_out)
    )
    outcomes = (
        r.join(decided, "request_id", "left")
        .join(removed, "request_id", "left")
        .select(
            "request_id",
            "target_table",
            "target_id",
            F.coalesce("outcome", F.lit("not_found")).alias("outcome"),
            F.when(F.col("outcome") == "deleted", F.coalesce("_removed", F.lit(0)))
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("enrollments_removed"),
        )
    )
    gone_students = first_student.select(F.col("target_id").alias("student_id"))
    gone_courses = first_course.select(F.col("target_id").alias("course_id"))
    gone_teachers = first_teacher.select(F.col("target_id").alias("id"))
    after = Academy(
        teacher=a.teacher.join(gone_teachers, "id", "left_anti"),
        student=a.student.join(gone_students.withColumnRenamed("student_id", "id"), "id", "left_anti"),
        course=a.course.join(gone_courses.withColumnRenamed("course_id", "id"), "id", "left_anti"),
        enrollment=a.enrollment.join(gone_students, "student_id", "left_anti").join(
            gone_courses, "course_id", "left_anti"
        ),
    )
    return Deletion(outcomes=outcomes, academy=after)


# ---------------------------------------------------------------------------
# DuckDB statements of what the batch writes return.

REGISTER_STUDENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM registration_requests ORDER BY request_id),
f AS (
  SELECT *, CASE
    WHEN first_name IS NULL OR first_name = '' OR last_name IS NULL OR last_name = ''
         OR email IS NULL OR email = '' THEN 'missing_field'
    WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100 THEN 'too_long'
    WHEN registration_date IS NULL OR registration_date < DATE '2000-01-01' THEN 'bad_date'
  END AS form FROM r),
w AS (
  SELECT arg_min(request_id, (received_at, request_id)) AS rid FROM f
  WHERE form IS NULL AND email NOT IN (SELECT email FROM student WHERE email IS NOT NULL)
  GROUP BY email),
j AS (
  SELECT f.*, COALESCE(form, CASE WHEN request_id IN (SELECT rid FROM w) THEN NULL
                                  ELSE 'duplicate_email' END) AS reason FROM f),
acc AS (
  SELECT request_id, course_ids,
         (SELECT COALESCE(max(id), 0) FROM student)
           + row_number() OVER (ORDER BY received_at, request_id) AS student_id
  FROM j WHERE reason IS NULL),
ch AS (SELECT DISTINCT a.request_id, u.cid FROM acc a, unnest(a.course_ids) AS u(cid)),
cnt AS (
  SELECT request_id,
         SUM(CASE WHEN cid IN (SELECT id FROM course) THEN 1 ELSE 0 END) AS created,
         SUM(CASE WHEN cid IN (SELECT id FROM course) THEN 0 ELSE 1 END) AS skipped
  FROM ch GROUP BY request_id)
SELECT j.request_id, j.reason IS NULL AS accepted, j.reason, acc.student_id::BIGINT AS student_id,
       COALESCE(cnt.created, 0)::INTEGER AS enrollments_created,
       COALESCE(cnt.skipped, 0)::INTEGER AS courses_skipped
FROM j LEFT JOIN acc USING (request_id) LEFT JOIN cnt USING (request_id)
"""

UPDATE_GRADES_SQL = f"""
WITH u AS (SELECT DISTINCT ON (update_id) * FROM grade_updates ORDER BY update_id),
g AS (
  SELECT *, regexp_replace(new_grade, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS grade
  FROM u),
v AS (
  SELECT * FROM g
  WHERE grade IN ('A', 'B', 'C', 'D', 'E', 'F')
    AND (new_status IS NULL OR new_status IN ('active', 'completed', 'dropped'))),
l AS (
  SELECT enrollment_id,
         arg_max(grade, (received_at, update_id)) AS ng,
         arg_max(new_status, (received_at, update_id)) FILTER (WHERE new_status IS NOT NULL) AS ns
  FROM v GROUP BY enrollment_id)
SELECT e.id, e.student_id, e.course_id, e.enrollment_date,
       COALESCE(l.ns, e.status) AS status, COALESCE(l.ng, e.final_grade) AS final_grade
FROM enrollment e LEFT JOIN l ON l.enrollment_id = e.id
"""


def _delete_sql(table: str) -> str:
    return f"""
WITH ids AS (SELECT DISTINCT target_id AS id FROM deletion_requests
             WHERE target_table = '{table}' AND target_id IS NOT NULL),
pr AS (SELECT id, COUNT(*) AS n FROM {table} WHERE id IN (SELECT id FROM ids) GROUP BY id),
er AS (SELECT {table}_id AS id, COUNT(*) AS n FROM enrollment
       WHERE {table}_id IN (SELECT id FROM pr) GROUP BY {table}_id)
SELECT ids.id AS {table}_id, pr.n IS NOT NULL AS deleted,
       COALESCE(pr.n, 0)::BIGINT AS {table}_rows_removed,
       COALESCE(er.n, 0)::BIGINT AS enrollments_removed
FROM ids LEFT JOIN pr USING (id) LEFT JOIN er USING (id)
"""


DELETE_STUDENTS_SQL = _delete_sql("student")
DELETE_COURSES_SQL = _delete_sql("course")

DELETE_TEACHERS_SQL = """
WITH ids AS (SELECT DISTINCT target_id AS id FROM deletion_requests
             WHERE target_table = 'teacher' AND target_id IS NOT NULL),
b AS (SELECT teacher_id AS id, COUNT(*) AS n FROM course GROUP BY teacher_id)
SELECT ids.id AS teacher_id,
       CASE WHEN ids.id NOT IN (SELECT id FROM teacher WHERE id IS NOT NULL) THEN 'not_found'
            WHEN COALESCE(b.n, 0) > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       COALESCE(b.n, 0)::BIGINT AS blocking_courses
FROM ids LEFT JOIN b USING (id)
"""
