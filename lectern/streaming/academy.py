"""Continuous registration, grade updates and alerts, deletes, CSV import and counters.

Each job takes the tables as they stood at the start (``base``), a stream of
input rows, and a ``state`` folder shared by all executors.  Every
micro-batch runs the batch job's logic on ``base`` plus the changes of the
micro-batches before it and records its own changes as a new partition:

* registrations: new students and enrollments;
* grade updates: the enrollment rows it upserted, by id;
* grade alerts: the updates it accepted and the alerts that they raise;
* deletes: tombstones of the deleted ids;
* CSV import: the loaded rows;
* counters: Structured Streaming's own aggregation state, with the complete
  counts written per micro-batch.

Input delivered twice (a request, an update or a whole file, also across a
restart) is dropped by ``dropDuplicates`` on the stream's key before it
reaches a micro-batch: Spark keeps the keys already seen in its checkpointed
state store, so each input row is looked up once instead of being compared
with every earlier outcome.  Input arrives in ``received_at`` order, so
applying micro-batches one after another ends where the batch job ends.

After every ``fold_every`` micro-batches the changes are folded into new copies
of the tables, from which later micro-batches and restarts start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lectern import schema as S
from lectern.academy import Academy
from lectern.functions import strip_ws
from lectern.functions.columns import WHITE_SPACE_CLASS
from lectern.operators import writes as W
from lectern.sources import csv_files as V
from lectern.streaming.batches import FOLD_EVERY, BatchLog, Folds, run_until_caught_up

OUTCOME = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("enrollments_created", T.IntegerType()),
        T.StructField("courses_skipped", T.IntegerType()),
    ]
)

DELETION_OUTCOME = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("enrollments_removed", T.LongType()),
    ]
)

FILE_OUTCOME = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("data_records", T.LongType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("first_bad_record", T.LongType()),
    ]
)

GRADE_ALERT = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("previous_update_id", T.LongType()),
        T.StructField("old_grade", T.StringType()),
        T.StructField("new_grade", T.StringType()),
    ]
)

TOMBSTONE = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("id", T.LongType())])


def _with_reason(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])


def _nullable(schema: T.StructType) -> T.StructType:
    return S.nullable_schema(schema)


# ---------------------------------------------------------------------------
# Registrations


class RegistrationStream:
    """State of a continuous registration job under ``state``."""

    def __init__(self, spark: SparkSession, state: str, fold_every: int = FOLD_EVERY):
        self.folds = Folds(spark, f"{state}/folded", ["student", "enrollment"], fold_every)
        self.outcomes = BatchLog(spark, f"{state}/outcomes", OUTCOME)
        self.students = BatchLog(spark, f"{state}/students", _nullable(S.STUDENT))
        self.enrollments = BatchLog(spark, f"{state}/enrollments", _nullable(S.ENROLLMENT))
        self.rejected = BatchLog(spark, f"{state}/rejected", _with_reason(S.REGISTRATION_REQUESTS))
        self.checkpoint = f"{state}/checkpoint"

    def academy(self, base: Academy, before: int | None = None) -> Academy:
        folded, tables = self.folds.latest(before)
        base = base.with_tables(**tables)
        return base.with_tables(
            student=base.student.unionByName(self.students.rows(before, folded)),
            enrollment=base.enrollment.unionByName(self.enrollments.rows(before, folded)),
        )


def stream_registrations(
    base: Academy, requests: DataFrame, state: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Register students continuously as form submissions arrive."""
    st = RegistrationStream(base.teacher.sparkSession, state, fold_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        reg = W.register_students(st.academy(base, batch_id), batch)
        st.outcomes.write(reg.outcomes, batch_id)
        st.students.write(reg.new_students, batch_id)
        st.enrollments.write(reg.new_enrollments, batch_id)
        st.rejected.write(reg.rejected, batch_id)
        st.folds.fold(batch_id, lambda before: vars(st.academy(base, before)))

    once = requests.dropDuplicates(["request_id"])
    return run_until_caught_up(once, process, st.checkpoint, available_now=available_now)


# ---------------------------------------------------------------------------
# Grade updates


class GradeStream:
    """State of a continuous grade-update job under ``state``."""

    def __init__(self, spark: SparkSession, state: str, fold_every: int = FOLD_EVERY):
        self.folds = Folds(spark, f"{state}/folded", ["enrollment"], fold_every)
        self.changes = BatchLog(spark, f"{state}/changes", _nullable(S.ENROLLMENT))
        self.rejected = BatchLog(spark, f"{state}/rejected", _with_reason(S.GRADE_UPDATES))
        self.checkpoint = f"{state}/checkpoint"

    def enrollment(self, base: DataFrame, before: int | None = None) -> DataFrame:
        """``base`` with every upserted id replaced by its latest rows."""
        folded, tables = self.folds.latest(before)
        base = tables.get("enrollment", base)
        changed = self.changes.between(folded, before)
        # The last micro-batch that touched each id: a partial aggregation, so
        # an id with very many stored copies does not land in one task.
        last = changed.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
        latest = changed.join(last, ["id", "batch_id"], "left_semi").drop("batch_id")
        return base.join(last.select("id"), "id", "left_anti").unionByName(latest)


def stream_grade_updates(
    base: DataFrame, updates: DataFrame, state: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Apply grade and status updates continuously, upserting enrollments by id."""
    st = GradeStream(base.sparkSession, state, fold_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        latest, rejected = W.latest_valid_updates(batch)
        current = st.enrollment(base, batch_id)
        touched = current.join(
            latest.select(F.col("enrollment_id").alias("id")), "id", "left_semi"
        )
        st.changes.write(W.apply_grade_updates(touched, latest), batch_id)
        st.rejected.write(rejected, batch_id)
        st.folds.fold(batch_id, lambda before: {"enrollment": st.enrollment(base, before)})

    once = updates.dropDuplicates(["update_id"])
    return run_until_caught_up(once, process, st.checkpoint, available_now=available_now)


# ---------------------------------------------------------------------------
# Grade alerts

ALERT_SPAN = dt.timedelta(hours=24)


class AlertStream:
    """State of a continuous grade-alert job under ``state``."""

    def __init__(self, spark: SparkSession, state: str, fold_every: int = FOLD_EVERY):
        self.folds = Folds(spark, f"{state}/folded", ["grade_updates"], fold_every)
        self.updates = BatchLog(spark, f"{state}/updates", S.GRADE_UPDATES)
        self.judged = BatchLog(spark, f"{state}/judged", GRADE_ALERT)
        self.checkpoint = f"{state}/checkpoint"

    def recent(self, before: int | None = None) -> DataFrame:
        """Accepted updates of earlier micro-batches, at least those of the last 24 hours."""
        folded, tables = self.folds.latest(before)
        since = self.updates.rows(before, folded)
        return tables["grade_updates"].unionByName(since) if tables else since

    def alerts(self) -> DataFrame:
        """The alerts that hold: the last judgement of each update, if it is an alert."""
        judgement = F.struct(*GRADE_ALERT.names)
        last = self.judged.all().groupBy("update_id").agg(F.max_by(judgement, "batch_id").alias("last"))
        return last.select("last.*").filter(F.col("previous_update_id").isNotNull())


def _judge_updates(updates: DataFrame) -> DataFrame:
    """Alerts among ``updates`` that a ``fresh`` row raises, or changes by coming before an older one.

    An older row that is no alert any more has a null ``previous_update_id``.
    """
    in_order = Window.partitionBy("enrollment_id").orderBy("received_at", "update_id")
    previous = F.lag(F.struct("update_id", "received_at", "new_grade", "fresh")).over(in_order)
    soon = F.col("received_at") <= F.col("previous.received_at") + F.lit(ALERT_SPAN)
    alert = F.coalesce(soon & (F.col("new_grade") != F.col("previous.new_grade")), F.lit(False))
    return (
        updates.withColumn("previous", previous)
        .withColumn("alert", alert)
        .filter((F.col("fresh") & F.col("alert")) | (~F.col("fresh") & F.col("previous.fresh")))
        .select(
            "update_id",
            "enrollment_id",
            "received_at",
            F.when(F.col("alert"), F.col("previous.update_id")).alias("previous_update_id"),
            F.col("previous.new_grade").alias("old_grade"),
            "new_grade",
        )
    )


def stream_grade_alerts(
    enrollment: DataFrame, updates: DataFrame, state: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Raise an alert when a stored enrollment's grade is changed again within 24 hours.

    Only updates that a grade update would accept count. Each is compared with
    the one just before it in (received_at, update_id) order, whichever
    micro-batch brought that. A micro-batch reads back only the updates of the 24
    hours before its first one, and only those are kept when the log is folded.
    """
    st = AlertStream(enrollment.sparkSession, state, fold_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = batch.withColumn("grade", strip_ws("new_grade")).filter(W.grade_update_reason().isNull())
        valid = valid.withColumn("new_grade", F.col("grade")).drop("grade")
        stored = enrollment.select(F.col("id").alias("enrollment_id"))
        stored = stored.join(valid.select("enrollment_id"), "enrollment_id", "left_semi").distinct()
        st.updates.write(valid.join(stored, "enrollment_id", "left_semi"), batch_id)

        fresh = st.updates.rows(batch_id + 1, batch_id - 1)
        begin = fresh.select(F.min("received_at") - F.lit(ALERT_SPAN)).scalar()
        earlier = st.recent(batch_id).filter(F.col("received_at") >= begin)
        earlier = earlier.join(fresh.select("enrollment_id"), "enrollment_id", "left_semi")
        both = fresh.withColumn("fresh", F.lit(True)).unionByName(earlier.withColumn("fresh", F.lit(False)))
        st.judged.write(_judge_updates(both), batch_id)
        st.folds.fold(batch_id, lambda before: {"grade_updates": last_day(st.recent(before))})

    def last_day(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("received_at") >= rows.select(F.max("received_at") - F.lit(ALERT_SPAN)).scalar())

    once = updates.dropDuplicates(["update_id"])
    return run_until_caught_up(once, process, st.checkpoint, available_now=available_now)


GRADE_ALERTS_SQL = f"""
WITH valid AS (
  SELECT update_id, enrollment_id, received_at,
         regexp_replace(new_grade, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS grade
  FROM (SELECT DISTINCT ON (update_id) * FROM grade_updates ORDER BY update_id)
  WHERE enrollment_id IN (SELECT id FROM enrollment)
    AND (new_status IS NULL OR new_status IN ('active', 'completed', 'dropped'))),
pairs AS (
  SELECT *, lag(update_id) OVER w AS previous_update_id, lag(grade) OVER w AS old_grade, lag(received_at) OVER w AS earlier
  FROM valid WHERE grade IN ('A', 'B', 'C', 'D', 'E', 'F')
  WINDOW w AS (PARTITION BY enrollment_id ORDER BY received_at, update_id))
SELECT update_id, enrollment_id, received_at, previous_update_id, old_grade, grade AS new_grade
FROM pairs WHERE grade <> old_grade AND received_at <= earlier + INTERVAL 24 HOURS
"""


# ---------------------------------------------------------------------------
# Delete requests


class DeletionStream:
    """State of a continuous delete-request job under ``state``."""

    def __init__(self, spark: SparkSession, state: str, fold_every: int = FOLD_EVERY):
        self.folds = Folds(spark, f"{state}/folded", S.TABLES, fold_every)
        self.outcomes = BatchLog(spark, f"{state}/outcomes", DELETION_OUTCOME)
        self.tombstones = BatchLog(spark, f"{state}/tombstones", TOMBSTONE)
        self.checkpoint = f"{state}/checkpoint"

    def academy(self, base: Academy, before: int | None = None) -> Academy:
        folded, tables = self.folds.latest(before)
        base = base.with_tables(**tables)
        gone = self.tombstones.rows(before, folded)

        def ids(table: str, as_col: str = "id") -> DataFrame:
            return gone.filter(F.col("table_name") == table).select(F.col("id").alias(as_col))

        return Academy(
            teacher=base.teacher.join(ids("teacher"), "id", "left_anti"),
            student=base.student.join(ids("student"), "id", "left_anti"),
            course=base.course.join(ids("course"), "id", "left_anti"),
            enrollment=base.enrollment.join(ids("student", "student_id"), "student_id", "left_anti").join(
                ids("course", "course_id"), "course_id", "left_anti"
            ),
        )


def stream_deletion_requests(
    base: Academy, requests: DataFrame, state: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Apply delete requests continuously with cascades and refusals."""
    st = DeletionStream(base.teacher.sparkSession, state, fold_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        res = W.apply_deletion_requests(st.academy(base, batch_id), batch)
        st.outcomes.write(res.outcomes, batch_id)
        done = st.outcomes.all().filter(F.col("batch_id") == batch_id)
        st.tombstones.write(
            done.filter(F.col("outcome") == "deleted").select(
                F.col("target_table").alias("table_name"), F.col("target_id").alias("id")
            ),
            batch_id,
        )
        st.folds.fold(batch_id, lambda before: vars(st.academy(base, before)))

    once = requests.dropDuplicates(["request_id"])
    return run_until_caught_up(once, process, st.checkpoint, available_now=available_now)


# ---------------------------------------------------------------------------
# CSV import


class CsvStream:
    """State of a continuous CSV import under ``state``."""

    def __init__(self, spark: SparkSession, state: str, fold_every: int = FOLD_EVERY):
        self.folds = Folds(spark, f"{state}/folded", S.TABLES, fold_every)
        self.files = BatchLog(spark, f"{state}/files", FILE_OUTCOME)
        self.added = {t: BatchLog(spark, f"{state}/added_{t}", _nullable(S.TABLES[t])) for t in S.TABLES}
        self.checkpoint = f"{state}/checkpoint"

    def academy(self, base: Academy, before: int | None = None) -> Academy:
        folded, tables = self.folds.latest(before)
        base = base.with_tables(**tables)
        return Academy(**{t: base.table(t).unionByName(self.added[t].rows(before, folded)) for t in S.TABLES})


def stream_csv_import(
    base: Academy, records: DataFrame, state: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Load CSV import files as they arrive, each whole file at once."""
    st = CsvStream(base.teacher.sparkSession, state, fold_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        res = V.load_csv_files(st.academy(base, batch_id), batch)
        st.files.write(res.files, batch_id)
        for t in S.TABLES:
            st.added[t].write(res.added[t], batch_id)
        st.folds.fold(batch_id, lambda before: vars(st.academy(base, before)))

    once = records.dropDuplicates(["source_file", "record_no"])
    return run_until_caught_up(once, process, st.checkpoint, available_now=available_now)


# ---------------------------------------------------------------------------
# Counters


def _stream_counts(
    grouped: DataFrame, value: str, state: str, schema: T.StructType, available_now: bool
) -> StreamingQuery:
    spark = grouped.sparkSession
    log = BatchLog(spark, f"{state}/counts", schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    writer = (
        grouped.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


COURSE_COUNT = T.StructType([T.StructField("course_id", T.LongType()), T.StructField("n", T.LongType())])
STATUS_COUNT = T.StructType([T.StructField("status", T.StringType()), T.StructField("n", T.LongType())])


def stream_enrollment_counts(enrollments: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Keep enrollment rows per course up to date as rows arrive."""
    grouped = (
        enrollments.filter(F.col("student_id").isNotNull())
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _stream_counts(grouped, "n", state, COURSE_COUNT, available_now)


def stream_status_distribution(enrollments: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Keep enrollments per status up to date as rows arrive."""
    grouped = enrollments.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return _stream_counts(grouped, "n", state, STATUS_COUNT, available_now)


def latest_counts(spark: SparkSession, state: str, schema: T.StructType) -> DataFrame:
    """The counts written by the latest micro-batch."""
    log = BatchLog(spark, f"{state}/counts", schema)
    rows = log.all()
    return rows.filter(F.col("batch_id") == rows.select(F.max("batch_id")).scalar()).drop("batch_id")


def enrollment_counts(course: DataFrame, state: str) -> DataFrame:
    """Current enrollment rows per course, zeros for courses without rows."""
    counts = latest_counts(course.sparkSession, state, COURSE_COUNT)
    return (
        course.join(counts, F.col("id") == F.col("course_id"), "left")
        .select("id", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("student_count"))
        .orderBy(F.col("student_count").desc(), F.col("title").asc_nulls_last(), F.col("id").asc())
    )


def status_counts(spark: SparkSession, state: str) -> DataFrame:
    """Current enrollments per status."""
    return (
        latest_counts(spark, state, STATUS_COUNT)
        .select("status", F.col("n").cast("bigint").alias("enrollment_count"))
        .orderBy(F.col("enrollment_count").desc(), F.col("status").asc_nulls_last())
    )

