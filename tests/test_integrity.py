"""Integrity checks: the oracle on the stored tables, and planted faults."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import assert_same, duck_rows, rows_of
from lectern import schema as S
from lectern import academy as AC
from lectern.academy import Academy, read_academy
from lectern.operators import integrity as I
from lectern.plans import jobs

CASES = [
    (jobs.check_not_null, I.CHECK_NOT_NULL_SQL),
    (jobs.check_lengths, I.CHECK_LENGTHS_SQL),
    (jobs.check_primary_keys, I.CHECK_PRIMARY_KEYS_SQL),
    (jobs.check_unique_emails, I.CHECK_UNIQUE_EMAILS_SQL),
    (jobs.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    (jobs.check_rules, I.CHECK_RULES_SQL),
    (jobs.integrity_summary, I.INTEGRITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_oracle(spark, sf001, duck, job, sql):
    got = rows_of(job(spark, sf001))
    want = duck_rows(duck, sql)
    if job is not jobs.check_lengths:
        # sf0.01 holds no over-long string; the planted faults below cover that check.
        assert want, "the stored tables are dirty, so the check finds something"
    assert_same(got, want, ordered=job is jobs.integrity_summary)


def test_quarantine_matches_oracle_and_partitions_rows(spark, sf001, duck, tmp_path):
    out = str(tmp_path / "q")
    got = rows_of(jobs.quarantine_invalid_rows(spark, sf001, out))
    want = duck_rows(duck, I.QUARANTINE_INVALID_ROWS_SQL)
    assert_same(got, want, ordered=False)
    for name in S.REPORT_ORDER:
        stored = spark.read.parquet(f"{sf001}/{name}.parquet").count()
        clean = spark.read.parquet(f"{out}/clean/{name}.parquet").count()
        held = spark.read.parquet(f"{out}/quarantined/{name}.parquet").count()
        assert clean + held == stored


def test_summary_lists_all_44_rules(spark, sf001):
    rows = jobs.integrity_summary(spark, sf001).collect()
    assert len(rows) == 44
    assert len({(r.table_name, r.rule) for r in rows}) == 44


def _tiny(spark):
    t = spark.createDataFrame(
        [(1, "Ada", "Berg", "ada@x.edu", None), (2, "Ada", "Berg", "ada@x.edu", "bio"),
         (3, "Cleo", "Diaz", "Cleo@x.edu", None)],
        S.nullable_schema(S.TEACHER),
    )
    s = spark.createDataFrame(
        [(1, "Eli", None, "eli@s.com", dt.date(2000, 1, 1)),
         (2, "x" * 51, "Grant", "eli2@s.com", dt.date(2022, 5, 5)),
         (2, "x" * 51, "Grant", "eli2@s.com", dt.date(2022, 5, 5)),
         (4, "Jun", "Ito", "eli@s.com", dt.date(1999, 12, 31)),
         (None, "No", "Id", "noid@s.com", dt.date(2022, 1, 1))],
        S.nullable_schema(S.STUDENT),
    )
    c = spark.createDataFrame(
        [(1, "Python #1", None, "Expert", 0, dt.date(2024, 2, 1), dt.date(2024, 1, 31), -1),
         (2, "SQL #2", None, "Beginner", 3, None, dt.date(2024, 1, 1), 3)],
        S.nullable_schema(S.COURSE),
    )
    e = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 1, 1), None, None),
         (2, 9, 2, dt.date(2024, 1, 1), "paused", "Pass"),
         (3, 1, 7, dt.date(2024, 1, 1), "active", " B")],
        S.nullable_schema(S.ENROLLMENT),
    )
    return Academy(teacher=t, student=s, course=c, enrollment=e)


def test_planted_faults_are_found(spark):
    a = _tiny(spark)
    got = set(map(tuple, I.all_violations(a).collect()))
    want = {
        ("student", "not_null:last_name", 1),
        ("student", "not_null:id", None),
        ("enrollment", "not_null:status", 1),
        ("student", "length:first_name", 2),
        ("student", "primary_key", 2),
        ("teacher", "unique_email", 1),
        ("teacher", "unique_email", 2),
        ("student", "unique_email", 1),
        ("student", "unique_email", 4),
        ("course", "fk_course_teacher", 1),
        ("enrollment", "fk_enrollment_student", 2),
        ("enrollment", "fk_enrollment_course", 3),
        ("student", "chk_student_registration_date", 4),
        ("course", "chk_course_level", 1),
        ("course", "chk_course_dates", 1),
        ("course", "chk_course_credits", 1),
        ("enrollment", "chk_enrollment_status", 2),
        ("enrollment", "chk_enrollment_grade", 2),
        ("enrollment", "chk_enrollment_grade", 3),
    }
    assert got == want
    fk = {tuple(r) for r in I.check_foreign_keys(a).collect()}
    assert ("course", "fk_course_teacher", 1, -1) in fk


def test_quarantine_keeps_every_row(spark):
    a = _tiny(spark)
    q = I.quarantine_invalid_rows(a)
    for name in S.REPORT_ORDER:
        assert q.clean.table(name).count() + q.quarantined[name].count() == a.table(name).count()
    rep = {(r.table_name, r.id): (r.rows, r.rules) for r in q.report.collect()}
    assert rep[("student", 2)] == (2, ["length:first_name", "primary_key"])
    assert rep[("student", None)] == (1, ["not_null:id"])
    assert ("teacher", 3) not in rep


@pytest.fixture
def measured_joins(spark):
    """Let only joins that ask for it broadcast, as with tables of any size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_few_faults_are_found_without_sorting_tables(spark, sf0001, measured_joins):
    a = read_academy(spark, sf0001)
    for check in (I.check_foreign_keys, I.check_unique_emails):
        found = check(a)
        assert "BroadcastHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)


def test_ids_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    """40 made-up rows, two for each of 20 ids, in tasks of about 10 rows."""
    monkeypatch.setattr(AC, "TASK_ROWS", 10)
    rows = {t: spark.range(40).selectExpr("id % 20 AS id") for t in S.REPORT_ORDER}
    found = I.check_primary_keys(Academy(**rows))
    assert plan(found).count("hashpartitioning(id") and ", 5), REPARTITION_BY_NUM" in plan(found)
    assert found.filter("rows = 2").count() == 20 * len(rows)


def test_quarantine_leaves_clean_rows_in_place(spark, sf0001, measured_joins):
    q = I.quarantine_invalid_rows(read_academy(spark, sf0001))
    for name in S.REPORT_ORDER:
        assert "SortMergeJoin" not in plan(q.clean.table(name)) and "SortMergeJoin" not in plan(q.quarantined[name])
