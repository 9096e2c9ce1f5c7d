"""Every job as ``job(spark, path, **params)`` over a folder of Parquet tables.

``path`` holds one ``<table>.parquet`` per table.  Parameters are keyword
arguments with the defaults the dashboard uses; dates default to the
academy's reporting day, :data:`REPORTING_DATE`.  Jobs that write new tables
put them in a fresh folder under ``spark.checkpoint.dir`` (see
:func:`lectern.academy.work_dir`) unless given ``out``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import read_academy, read_table, table_path, work_dir, write_academy
from lectern.operators import approx as A
from lectern.operators import exams as E
from lectern.operators import generate as G
from lectern.operators import ids as D
from lectern.operators import integrity as I
from lectern.operators import progress as PR
from lectern.operators import repair as RE
from lectern.operators import seats as SE
from lectern.operators import students as SU
from lectern.operators import teaching as TE
from lectern.operators import writes as W
from lectern.sources import catalog as C
from lectern.sources import csv_files as V
from lectern.sources import sql as Q
from lectern.streaming import academy as ST
from lectern.streaming.batches import BatchLog, read_table_stream
from lectern.operators import reports as R

# The day the academy's data describe as "today": reports that depend on
# the date use it unless given another ``as_of``.
REPORTING_DATE = dt.date(2025, 1, 15)


# --- reports -----------------------------------------------------------------


def course_overview(
    spark: SparkSession,
    path: str,
    teacher_id: int | None = None,
    levels: Sequence[str] | None = None,
    start_from: dt.date | str | None = None,
    start_to: dt.date | str | None = None,
) -> DataFrame:
    return R.course_overview(read_academy(spark, path), teacher_id, levels, start_from, start_to)


def course_overview_default_view(spark: SparkSession, path: str) -> DataFrame:
    return R.course_overview_default_view(read_academy(spark, path))


def top_courses_by_enrollment(
    spark: SparkSession,
    path: str,
    teacher_id: int | None = None,
    levels: Sequence[str] | None = None,
    start_from: dt.date | str | None = None,
    start_to: dt.date | str | None = None,
    k: int = 10,
) -> DataFrame:
    return R.top_courses_by_enrollment(
        read_academy(spark, path), teacher_id, levels, start_from, start_to, k
    )


def students_per_course(spark: SparkSession, path: str) -> DataFrame:
    return R.students_per_course(read_academy(spark, path))


def status_distribution(spark: SparkSession, path: str) -> DataFrame:
    return R.status_distribution(read_academy(spark, path))


def active_per_level(spark: SparkSession, path: str) -> DataFrame:
    return R.active_per_level(read_academy(spark, path))


def courses_per_teacher(spark: SparkSession, path: str) -> DataFrame:
    return R.courses_per_teacher(read_academy(spark, path))


def insight_previews(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return R.insight_previews(read_academy(spark, path), n)


def course_roster(spark: SparkSession, path: str, course_id: int = 42) -> DataFrame:
    return R.course_roster(read_academy(spark, path), course_id)


def roster_by_title(spark: SparkSession, path: str, term: str = "python") -> DataFrame:
    return R.roster_by_title(read_academy(spark, path), term)


def student_transcript(spark: SparkSession, path: str, email: str | None = None) -> DataFrame:
    return R.student_transcript(read_academy(spark, path), email)


def student_enrollments(spark: SparkSession, path: str, student_id: int = 1) -> DataFrame:
    return R.student_enrollments(read_academy(spark, path), student_id)


def course_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return R.course_status_counts(read_academy(spark, path))


def teacher_status_counts(spark: SparkSession, path: str, teacher_id: int = 5) -> DataFrame:
    return R.teacher_status_counts(read_academy(spark, path), teacher_id)


def teacher_status_counts_all(spark: SparkSession, path: str) -> DataFrame:
    return R.teacher_status_counts_all(read_academy(spark, path))


def upcoming_courses(
    spark: SparkSession, path: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Courses that start after a day, today unless given."""
    return R.upcoming_courses(read_academy(spark, path), as_of or dt.date.today())


def ongoing_courses(
    spark: SparkSession, path: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Courses that run on a day, today unless given."""
    return R.ongoing_courses(read_academy(spark, path), as_of or dt.date.today())


def top_completed_courses(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return R.top_completed_courses(read_academy(spark, path), k)


def avg_grade_per_course(spark: SparkSession, path: str) -> DataFrame:
    return R.avg_grade_per_course(read_academy(spark, path))


def search_students(
    spark: SparkSession, path: str, term: str = "a berg", limit: int = 50
) -> DataFrame:
    return R.search_students(read_academy(spark, path), term, limit)


def student_search_with_history(
    spark: SparkSession, path: str, term: str = "a berg", limit: int = 50
) -> DataFrame:
    return R.student_search_with_history(read_academy(spark, path), term, limit)


def sample_students(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return R.sample_students(read_academy(spark, path), n)


def teacher_directory(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    return R.teacher_directory(read_academy(spark, path), name)


def course_catalog(spark: SparkSession, path: str) -> DataFrame:
    return R.course_catalog(read_academy(spark, path))


def course_start_bounds(spark: SparkSession, path: str) -> DataFrame:
    return R.course_start_bounds(read_academy(spark, path))


def student_labels(spark: SparkSession, path: str) -> DataFrame:
    return R.student_labels(read_academy(spark, path))


def enrollment_labels(spark: SparkSession, path: str) -> DataFrame:
    return R.enrollment_labels(read_academy(spark, path))


def course_completion_rates(spark: SparkSession, path: str) -> DataFrame:
    return R.course_completion_rates(read_academy(spark, path))


def teacher_grade_summary(spark: SparkSession, path: str) -> DataFrame:
    return R.teacher_grade_summary(read_academy(spark, path))


def enrollment_timeline(spark: SparkSession, path: str) -> DataFrame:
    return R.enrollment_timeline(read_academy(spark, path))


def student_course_load(spark: SparkSession, path: str) -> DataFrame:
    return R.student_course_load(read_academy(spark, path))


def daily_learners(spark: SparkSession, path: str) -> DataFrame:
    return PR.daily_learners(read_academy(spark, path))


def student_standing(spark: SparkSession, path: str) -> DataFrame:
    return SU.student_standing(read_academy(spark, path))


def recommend_next_courses(
    spark: SparkSession, path: str, as_of: dt.date | str = REPORTING_DATE, k: int = 5
) -> DataFrame:
    """The upcoming courses that suit each student best."""
    return TE.recommend_next_courses(read_academy(spark, path), as_of, k)


def predict_dropout_risk(
    spark: SparkSession, path: str, as_of: dt.date | str = REPORTING_DATE, out: str | None = None
) -> DataFrame:
    """Dropout risk per enrollment; written under ``out`` with its error on the
    enrollments that were not learned from."""
    out = out or work_dir(spark, "dropout-risk")
    _write(TE.predict_dropout_risk(read_academy(spark, path), as_of), out, "risk")
    risk = spark.read.parquet(table_path(out, "risk"))
    _write(TE.holdout_error(risk), out, "holdout_error")
    return risk.drop("level", "dropped")


def find_preparing_topics(spark: SparkSession, path: str) -> DataFrame:
    return TE.find_preparing_topics(read_academy(spark, path))


def forecast_course_size(spark: SparkSession, path: str, as_of: dt.date | str = REPORTING_DATE) -> DataFrame:
    return SE.forecast_course_size(read_academy(spark, path), as_of)


def schedule_exams(spark: SparkSession, path: str, as_of: dt.date | str = REPORTING_DATE) -> DataFrame:
    return E.schedule_exams(read_academy(spark, path), as_of)


# --- integrity ---------------------------------------------------------------


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return I.check_not_null(read_academy(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    return I.check_lengths(read_academy(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return I.check_primary_keys(read_academy(spark, path))


def check_unique_emails(spark: SparkSession, path: str) -> DataFrame:
    return I.check_unique_emails(read_academy(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return I.check_foreign_keys(read_academy(spark, path))


def check_rules(spark: SparkSession, path: str) -> DataFrame:
    return I.check_rules(read_academy(spark, path))


def integrity_summary(spark: SparkSession, path: str) -> DataFrame:
    return I.integrity_summary(read_academy(spark, path))


def quarantine_invalid_rows(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write clean tables under ``out/clean`` and quarantined rows under
    ``out/quarantined``; return the quarantine report as written."""
    out = out or work_dir(spark, "quarantine")
    q = I.quarantine_invalid_rows(read_academy(spark, path))
    write_academy(q.clean, f"{out}/clean")
    for name, df in q.quarantined.items():
        df.write.parquet(table_path(f"{out}/quarantined", name))
    q.report.write.parquet(f"{out}/report.parquet")
    return spark.read.parquet(f"{out}/report.parquet")


def repair_academy_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the four tables with mended values and without repeated rows under
    ``out``, and the log of all changes, which is returned."""
    out = out or work_dir(spark, "repair")
    stored = read_academy(spark, path)
    write_academy(RE.repair_tables(stored), out)
    _write(RE.repair_log(stored, read_academy(spark, out)), out, "changes")
    return spark.read.parquet(table_path(out, "changes"))


# --- ids and writes ------------------------------------------------------------


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.parquet(table_path(folder, name))


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """New student ids for the distinct registration requests, in arrival order."""
    return D.assign_request_ids(
        read_table(spark, path, "registration_requests"), read_table(spark, path, "student")
    )


def register_students(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Register the submitted forms; write the new student and enrollment
    tables, the rejected requests and the outcomes under ``out``."""
    out = out or work_dir(spark, "registration")
    reg = W.register_students(read_academy(spark, path), read_table(spark, path, "registration_requests"))
    _write(reg.outcomes, out, "outcomes")
    _write(reg.student, out, "student")
    _write(reg.enrollment, out, "enrollment")
    _write(reg.rejected, out, "rejected_requests")
    return spark.read.parquet(table_path(out, "outcomes"))


def update_grades(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply the submitted grade changes; write the new enrollment table, the
    rejected updates and the updates to unknown ids under ``out``."""
    out = out or work_dir(spark, "grades")
    res = W.update_grades(read_table(spark, path, "enrollment"), read_table(spark, path, "grade_updates"))
    _write(res.enrollment, out, "enrollment")
    _write(res.rejected, out, "rejected_updates")
    _write(res.unknown, out, "unknown_updates")
    return spark.read.parquet(table_path(out, "enrollment"))


def update_certificates(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Bring certificates in line with the submitted grade changes; write what
    becomes of each and the new register under ``out``."""
    out = out or work_dir(spark, "certificates")
    res = PR.update_certificates(read_academy(spark, path), read_table(spark, path, "grade_updates"))
    _write(res, out, "certificate_changes")
    changes = spark.read.parquet(table_path(out, "certificate_changes"))
    _write(PR.certificate_register(changes), out, "certificates")
    return changes


def _run_delete(spark, path, out, label, fn, table, ids=None) -> DataFrame:
    out = out or work_dir(spark, label)
    a = read_academy(spark, path)
    if ids is None:
        ids_df = W.requested_ids(read_table(spark, path, "deletion_requests"), table)
    else:
        ids_df = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    res = fn(a, ids_df)
    _write(res.outcomes, out, "outcomes")
    for name, df in res.academy.items():
        if df is not a.table(name):
            _write(df, out, name)
    return spark.read.parquet(table_path(out, "outcomes"))


def delete_students(spark: SparkSession, path: str, ids=None, out: str | None = None) -> DataFrame:
    """Delete students (default: every student delete request) with cascade."""
    return _run_delete(spark, path, out, "delete-students", W.delete_students, "student", ids)


def delete_courses(spark: SparkSession, path: str, ids=None, out: str | None = None) -> DataFrame:
    """Delete courses (default: every course delete request) with cascade."""
    return _run_delete(spark, path, out, "delete-courses", W.delete_courses, "course", ids)


def delete_teachers(spark: SparkSession, path: str, ids=None, out: str | None = None) -> DataFrame:
    """Delete teachers (default: every teacher delete request) unless they teach."""
    return _run_delete(spark, path, out, "delete-teachers", W.delete_teachers, "teacher", ids)


def apply_deletion_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Process the delete requests in arrival order; write the four new
    tables and the per-request outcomes under ``out``."""
    out = out or work_dir(spark, "deletions")
    res = W.apply_deletion_requests(read_academy(spark, path), read_table(spark, path, "deletion_requests"))
    _write(res.outcomes, out, "outcomes")
    write_academy(res.academy, out)
    return spark.read.parquet(table_path(out, "outcomes"))


def enrollment_history(spark: SparkSession, path: str) -> DataFrame:
    """Every status and grade that each enrollment has had."""
    return W.enrollment_history(read_table(spark, path, "enrollment"), read_table(spark, path, "grade_updates"))


def merge_duplicate_students(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge accounts with the same email; write the new student and enrollment
    tables and the account list under ``out``."""
    out = out or work_dir(spark, "merged-students")
    res = SU.merge_duplicate_students(read_academy(spark, path))
    _write(res.accounts, out, "accounts")
    _write(res.student, out, "student")
    _write(res.enrollment, out, "enrollment")
    return spark.read.parquet(table_path(out, "accounts"))


def allocate_course_seats(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Give seats to newly registered students in order of arrival; write the
    allocation, the new enrollments and the waitlists under ``out``."""
    out = out or work_dir(spark, "seats")
    res = SE.allocate_course_seats(
        read_academy(spark, path),
        read_table(spark, path, "registration_requests"),
        read_table(spark, path, "course_capacity"),
    )
    _write(res.outcomes, out, "outcomes")
    _write(res.enrollments, out, "new_enrollment")
    _write(res.waitlists, out, "waitlist")
    return spark.read.parquet(table_path(out, "outcomes"))


def course_waitlist_pressure(spark: SparkSession, path: str) -> DataFrame:
    return SE.course_waitlist_pressure(
        read_academy(spark, path),
        read_table(spark, path, "registration_requests"),
        read_table(spark, path, "course_capacity"),
    )


def nightly_academy_update(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load files, register students, change grades and carry out deletions, each
    on the tables as the step before left them.

    Each step's tables, outcomes and rejects lie in a folder of its own under
    ``out``, the final tables, their integrity summary and course overview in
    ``out/final``. Returned are the rows that each step added, removed and
    changed in each table."""
    out = out or work_dir(spark, "nightly")
    a = read_academy(spark, path)
    report = []
    rows = {name: df.count() for name, df in a.items()}

    def record(stage: str, after: dict[str, int], removed: dict[str, int], changed: dict[str, int]) -> None:
        stage_no = len(report) // len(rows) + 1
        for name in S.REPORT_ORDER:
            gone, now = removed.get(name, 0), after.get(name, rows[name])
            report.append((stage_no, stage, name, now - rows[name] + gone, gone, changed.get(name, 0), now))
            rows[name] = now

    def stored(folder: str, *names: str) -> dict[str, DataFrame]:
        return {name: read_table(spark, folder, name) for name in names}

    loaded = f"{out}/load"
    load_csv_files(spark, path, out=loaded)
    new = {name: df for name, df in stored(loaded, *S.TABLES).items()}
    a = a.with_tables(**{name: a.table(name).unionByName(df) for name, df in new.items()})
    record("load_csv_files", {name: rows[name] + df.count() for name, df in new.items()}, {}, {})

    registered = f"{out}/registration"
    reg = W.register_students(a, read_table(spark, path, "registration_requests"))
    _write(reg.outcomes, registered, "outcomes")
    _write(reg.rejected, registered, "rejected_requests")
    _write(reg.new_students, registered, "student")
    _write(reg.new_enrollments, registered, "enrollment")
    new = stored(registered, "student", "enrollment")
    a = a.with_tables(**{name: a.table(name).unionByName(df) for name, df in new.items()})
    record("register_students", {name: rows[name] + df.count() for name, df in new.items()}, {}, {})

    graded = f"{out}/grades"
    updates = read_table(spark, path, "grade_updates")
    changed = Observation()
    res = W.update_grades(a.enrollment, updates, changed)
    _write(res.enrollment, graded, "enrollment")
    _write(res.rejected, graded, "rejected_updates")
    _write(res.unknown, graded, "unknown_updates")
    a = a.with_tables(**stored(graded, "enrollment"))
    record("update_grades", {}, {}, {"enrollment": changed.get["rows"]})

    final = f"{out}/final"
    deleted = W.apply_deletion_requests(a, read_table(spark, path, "deletion_requests"))
    _write(deleted.outcomes, final, "deletion_outcomes")
    write_academy(deleted.academy, final)
    a = read_academy(spark, final)
    after = {name: df.count() for name, df in a.items()}
    record("apply_deletion_requests", after, {name: rows[name] - n for name, n in after.items()}, {})

    _write(I.integrity_summary(a), final, "integrity_summary")
    _write(R.course_overview(a), final, "course_overview")
    columns = "stage_no int, stage string, table_name string, rows_added bigint, rows_removed bigint, rows_changed bigint, rows_after bigint"
    _write(spark.createDataFrame(report, columns), out, "report")
    return spark.read.parquet(table_path(out, "report"))


# --- sources and sinks ---------------------------------------------------------


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    return Q.table_counts(read_academy(spark, path))


def id_high_water_marks(spark: SparkSession, path: str) -> DataFrame:
    return Q.id_high_water_marks(read_academy(spark, path))


def run_sql(
    spark: SparkSession, path: str, text: str = Q.REGISTRATION_YEARS_SQL, params: dict | None = None
) -> DataFrame:
    """Run a caller's SELECT (default: enrollments and grades by year of registration)."""
    return Q.run_sql(read_academy(spark, path), text, Q.REGISTRATION_YEARS_PARAMS if params is None else params)


def create_academy_tables(
    spark: SparkSession, path: str, database: str = "academy", location: str | None = None
) -> DataFrame:
    """Create the academy database and empty tables; ``path`` is not read."""
    return C.create_academy_tables(spark, database, location or work_dir(spark, "catalog"))


def load_csv_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the CSV import files onto the stored tables; return the per-file report.

    Written under ``out`` are that report, the rows that each table gains (a
    table after the load is its stored files together with these), and the row
    counts and id high-water marks after the load."""
    out = out or work_dir(spark, "csv-load")
    stored = read_academy(spark, path)
    res = V.load_csv_files(stored, read_table(spark, path, "csv_records"))
    _write(res.files, out, "files")
    for name, rows in res.added.items():
        _write(rows, out, name)
    loaded = stored.with_tables(
        **{name: stored.table(name).unionByName(read_table(spark, out, name)) for name in res.added}
    )
    _write(Q.table_counts(loaded), out, "table_counts")
    _write(Q.id_high_water_marks(loaded), out, "id_high_water_marks")
    return spark.read.parquet(table_path(out, "files"))


def export_academy_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the four tables as CSV folders under ``out``; rows written per table."""
    out = out or work_dir(spark, "csv-export")
    return V.export_academy_csv(read_academy(spark, path), out)


def apply_credit_defaults(spark: SparkSession, path: str) -> DataFrame:
    return V.apply_credit_defaults(read_table(spark, path, "csv_records"))


# --- generated data ------------------------------------------------------------


def generate_teachers(spark: SparkSession, path: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Generated teachers, as many as ``teacher`` has distinct ids unless ``n``."""
    n = G.distinct_ids(read_table(spark, path, "teacher")) if n is None else n
    return G.generate_teachers(spark, n, seed)


def generate_students(spark: SparkSession, path: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Generated students, as many as ``student`` has distinct ids unless ``n``."""
    n = G.distinct_ids(read_table(spark, path, "student")) if n is None else n
    return G.generate_students(spark, n, seed)


def generate_courses(spark: SparkSession, path: str, n: int = 120, seed: int = 42) -> DataFrame:
    """Generated courses taught by the stored teachers."""
    return G.generate_courses(spark, read_table(spark, path, "teacher"), n, seed)


def generate_enrollments(
    spark: SparkSession, path: str, seed: int = 42, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Generated enrollments of generated students and courses, as many
    students and courses as the stored tables hold; course teachers are the
    teacher ids the stored courses use."""
    course = read_table(spark, path, "course")
    teachers = course.select(F.col("teacher_id").alias("id"))
    students = G.generate_students(spark, G.distinct_ids(read_table(spark, path, "student")), seed)
    courses = G.generate_courses(spark, teachers, G.distinct_ids(course), seed)
    return G.generate_enrollments(students, courses, as_of=as_of, seed=seed)


def generate_academy_data(
    spark: SparkSession,
    path: str,
    n_teachers: int | None = None,
    n_students: int | None = None,
    n_courses: int | None = None,
    seed: int = 42,
    out: str | None = None,
) -> DataFrame:
    """Generate an academy sized like the stored tables and write it as CSV
    under ``out``; rows per table as read back from the files."""
    out = out or work_dir(spark, "generated")
    sizes = {
        name: given if given is not None else G.distinct_ids(read_table(spark, path, name))
        for name, given in (("teacher", n_teachers), ("student", n_students), ("course", n_courses))
    }
    a = G.generate_academy(spark, sizes["teacher"], sizes["student"], sizes["course"], seed)
    return V.export_academy_csv(a, out).withColumnRenamed("rows_written", "row_count")


# --- approximate counts --------------------------------------------------------


def approx_distinct_students_per_course(spark: SparkSession, path: str) -> DataFrame:
    return A.approx_distinct_students_per_course(read_academy(spark, path))


def approx_active_students(spark: SparkSession, path: str) -> DataFrame:
    return A.approx_active_students(read_academy(spark, path))


# --- continuous jobs -------------------------------------------------------------
# Each reads its input table of ``path`` as a stream, processes everything
# present and returns the result; ``state`` keeps the progress, so running
# again with the same state resumes without repeating work.


def stream_registrations(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-registrations")
    ST.stream_registrations(read_academy(spark, path), read_table_stream(spark, path, "registration_requests"), state)
    return BatchLog(spark, f"{state}/outcomes", ST.OUTCOME).rows()


def stream_grade_updates(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-grades")
    base = read_table(spark, path, "enrollment")
    ST.stream_grade_updates(base, read_table_stream(spark, path, "grade_updates"), state)
    return ST.GradeStream(spark, state).enrollment(base)


def stream_grade_alerts(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-grade-alerts")
    ST.stream_grade_alerts(read_table(spark, path, "enrollment"), read_table_stream(spark, path, "grade_updates"), state)
    return ST.AlertStream(spark, state).alerts()


def stream_deletion_requests(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-deletions")
    ST.stream_deletion_requests(read_academy(spark, path), read_table_stream(spark, path, "deletion_requests"), state)
    return BatchLog(spark, f"{state}/outcomes", ST.DELETION_OUTCOME).rows()


def stream_csv_import(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-csv")
    ST.stream_csv_import(read_academy(spark, path), read_table_stream(spark, path, "csv_records"), state)
    return BatchLog(spark, f"{state}/files", ST.FILE_OUTCOME).rows()


def stream_enrollment_counts(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-course-counts")
    ST.stream_enrollment_counts(read_table_stream(spark, path, "enrollment"), state)
    return ST.enrollment_counts(read_table(spark, path, "course"), state)


def stream_status_distribution(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "stream-status-counts")
    ST.stream_status_distribution(read_table_stream(spark, path, "enrollment"), state)
    return ST.status_counts(spark, state)
