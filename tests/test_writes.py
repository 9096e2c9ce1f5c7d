"""Batch writes against DuckDB statements and a one-at-a-time reference."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from comparing import assert_same, data_root, duck_rows, rows_of
from lectern import schema as S
from lectern.academy import Academy, read_academy, read_table
from lectern.operators import ids as D
from lectern.operators import writes as W
from lectern.plans import jobs

CASES = [
    (jobs.assign_ids, D.ASSIGN_IDS_SQL),
    (jobs.register_students, W.REGISTER_STUDENTS_SQL),
    (jobs.update_grades, W.UPDATE_GRADES_SQL),
    (jobs.delete_students, W.DELETE_STUDENTS_SQL),
    (jobs.delete_courses, W.DELETE_COURSES_SQL),
    (jobs.delete_teachers, W.DELETE_TEACHERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_write_matches_oracle(spark, sf001, duck, job, sql):
    assert_same(rows_of(job(spark, sf001)), duck_rows(duck, sql), ordered=False)


def test_assign_ids_do_not_depend_on_partitioning(spark, sf001):
    req = read_table(spark, sf001, "registration_requests")
    keys = req.select("request_id", "received_at").dropDuplicates(["request_id"])
    base = {tuple(r) for r in D.assign_ids(keys, ["received_at", "request_id"], 100, partitions=1).collect()}
    many = {tuple(r) for r in D.assign_ids(keys, ["received_at", "request_id"], 100, partitions=13).collect()}
    assert base == many
    ids = sorted(r[-1] for r in many)
    assert ids == list(range(101, 101 + len(ids)))


def test_registration_writes_tables_that_keep_ids_unique(spark, sf001, tmp_path):
    out = str(tmp_path / "reg")
    outcomes = jobs.register_students(spark, sf001, out=out)
    s = spark.read.parquet(f"{out}/student.parquet")
    e = spark.read.parquet(f"{out}/enrollment.parquet")
    stored = read_academy(spark, sf001)
    accepted = outcomes.filter("accepted").count()
    assert s.count() == stored.student.count() + accepted
    created = outcomes.agg({"enrollments_created": "sum"}).collect()[0][0]
    assert e.count() == stored.enrollment.count() + created
    new_e = e.join(stored.enrollment.select("id"), "id", "left_anti")
    assert new_e.select("id").distinct().count() == created
    assert new_e.filter("status <> 'active' or final_grade is not null").count() == 0


def _tiny(spark) -> Academy:
    t = spark.createDataFrame(
        [(1, "Ada", "Berg", "ada.berg1@example.edu", None),
         (2, "Ada", "Berg", "ada.berg2@example.edu", "Namesake"),
         (3, "Cleo", "Diaz", "cleo.diaz3@example.edu", None)],
        S.nullable_schema(S.TEACHER),
    )
    s = spark.createDataFrame(
        [(1, "Eli", "Grant", "eli.grant1@student.example.com", dt.date(2000, 1, 1)),
         (2, "Eli", "Grant", "eli_grant2@student.example.com", dt.date(2022, 5, 5)),
         (3, "Åsa", "Berg", "asa.berg3@student.example.com", dt.date(2023, 3, 3)),
         (4, "Jun", "Ito", "jun.ito4@student.example.com", dt.date(2024, 4, 4))],
        S.nullable_schema(S.STUDENT),
    )
    c = spark.createDataFrame(
        [(1, "Python Basics #1", None, "Beginner", 3, dt.date(2024, 11, 1), dt.date(2025, 1, 15), 1),
         (2, "Applied PYTHON #2", None, "Advanced", 4, dt.date(2025, 1, 15), dt.date(2025, 3, 1), 1),
         (3, "SQL Joins #3", None, "Intermediate", 5, dt.date(2025, 1, 16), None, 2),
         (4, "Statistics #4", None, "Beginner", 3, None, None, 2)],
        S.nullable_schema(S.COURSE),
    )
    e = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 10, 20), "completed", "A"),
         (2, 2, 1, dt.date(2024, 10, 21), "completed", "B"),
         (3, 3, 1, dt.date(2024, 10, 22), "dropped", "F"),
         (4, 1, 2, dt.date(2025, 1, 10), "active", None),
         (5, 1, 2, dt.date(2025, 1, 10), "active", None),
         (6, 2, 4, dt.date(2024, 6, 1), "completed", None)],
        S.nullable_schema(S.ENROLLMENT),
    )
    return Academy(teacher=t, student=s, course=c, enrollment=e)


def _ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, 0, 0, sec)


def test_registration_rules_on_edge_rows(spark):
    a = _tiny(spark)
    rows = [
        (1, _ts(20), _ts(20), "Jun", "Ito", "jun.ito4@student.example.com", dt.date(2024, 1, 1), [1]),
        (2, _ts(20, 1), _ts(20), "Jun", "Ito", "JUN.ITO4@student.example.com", dt.date(2024, 1, 1), [1, 1, 9, 3]),
        (2, _ts(20, 1), _ts(20), "Jun", "Ito", "JUN.ITO4@student.example.com", dt.date(2024, 1, 1), [1, 1, 9, 3]),
        (3, _ts(20, 2), _ts(1), "Kim", "Ro", "JUN.ITO4@student.example.com", dt.date(2024, 1, 1), []),
        (4, _ts(20, 3), _ts(20), "", "Ro", "kim@x.org", dt.date(2024, 1, 1), []),
        (5, _ts(20, 4), _ts(20), "   ", "Ro", "kim@x.org", dt.date(2024, 1, 1), [2]),
        (6, _ts(20, 5), _ts(20), "Lee", "y" * 51, "lee@x.org", dt.date(2024, 1, 1), []),
        (7, _ts(20, 6), _ts(20), "Lee", "Ro", "lee@x.org", dt.date(1999, 12, 31), []),
    ]
    req = spark.createDataFrame(rows, S.REGISTRATION_REQUESTS)
    reg = W.register_students(a, req)
    got = {r.request_id: (r.accepted, r.reason, r.student_id, r.enrollments_created, r.courses_skipped)
           for r in reg.outcomes.collect()}
    assert got == {
        1: (False, "duplicate_email", None, 0, 0),
        2: (True, None, 5, 2, 1),
        3: (False, "duplicate_email", None, 0, 0),
        4: (False, "missing_field", None, 0, 0),
        5: (True, None, 6, 1, 0),
        6: (False, "too_long", None, 0, 0),
        7: (False, "bad_date", None, 0, 0),
    }
    new_e = sorted(tuple(r) for r in reg.new_enrollments.collect())
    assert new_e == [
        (7, 5, 1, dt.date(2025, 1, 20), "active", None),
        (8, 5, 3, dt.date(2025, 1, 20), "active", None),
        (9, 6, 2, dt.date(2025, 1, 20), "active", None),
    ]


def test_grade_updates_strip_then_check(spark):
    a = _tiny(spark)
    # Made-up teacher input for the test, including corrupted grades.
    rows = [
        (1, _ts(16), 4, " B\t", None),
        (2, _ts(17), 4, "Pass", None),
        (3, _ts(18), 4, "b", "completed"),
        (4, _ts(19), 4, "   ", None),
        (5, _ts(20), 5, "C", "completed"),
        (6, _ts(21), 5, "D\n", None),
        (7, _ts(22), 5, "E", "finished"),
        (8, _ts(23), 99, "A", None),
        (8, _ts(23), 99, "A", None),
    ]
    up = spark.createDataFrame(rows, S.GRADE_UPDATES)
    res = W.update_grades(a.enrollment, up)
    got = {r.id: (r.status, r.final_grade) for r in res.enrollment.collect()}
    assert got[4] == ("active", "B")
    assert got[5] == ("completed", "D")
    assert got[1] == ("completed", "A")
    reasons = {r.update_id: r.reason for r in res.rejected.collect()}
    assert reasons == {2: "bad_grade", 3: "bad_grade", 4: "missing_grade", 7: "bad_status"}
    assert [r.update_id for r in res.unknown.collect()] == [8]


def test_deletes_cascade_and_restrict(spark):
    a = _tiny(spark)

    def ids(*v):
        return spark.createDataFrame([(i,) for i in v], "id bigint")

    d = W.delete_students(a, ids(1, 1, 8))
    assert sorted(r.id for r in d.academy.enrollment.collect()) == [2, 3, 6]
    assert {tuple(r) for r in d.outcomes.collect()} == {(1, True, 1, 3), (8, False, 0, 0)}
    d = W.delete_courses(a, ids(1))
    assert sorted(r.id for r in d.academy.enrollment.collect()) == [4, 5, 6]
    d = W.delete_teachers(a, ids(1, 3, 7))
    assert {tuple(r) for r in d.outcomes.collect()} == {(1, "refused", 2), (3, "deleted", 0), (7, "not_found", 0)}
    assert sorted(r.id for r in d.academy.teacher.collect()) == [1, 2]


# --- deletion requests against a one-at-a-time application ------------------


def sequential_deletions(tables: dict[str, pd.DataFrame], requests: pd.DataFrame):
    """Apply requests one by one in arrival order, as single writes would."""
    t = {k: v.copy() for k, v in tables.items()}
    req = requests.drop_duplicates("request_id").sort_values(["received_at", "request_id"])
    out = []
    for r in req.itertuples():
        outcome, removed = "not_found", 0
        if r.target_table in ("student", "course"):
            tab = t[r.target_table]
            if (tab["id"] == r.target_id).any():
                key = f"{r.target_table}_id"
                gone = t["enrollment"][key] == r.target_id
                removed = int(gone.sum())
                t["enrollment"] = t["enrollment"][~gone]
                t[r.target_table] = tab[tab["id"] != r.target_id]
                outcome = "deleted"
        elif r.target_table == "teacher":
            if (t["teacher"]["id"] == r.target_id).any():
                if (t["course"]["teacher_id"] == r.target_id).any():
                    outcome = "refused"
                else:
                    t["teacher"] = t["teacher"][t["teacher"]["id"] != r.target_id]
                    outcome = "deleted"
        out.append((r.request_id, r.target_table, r.target_id, outcome, removed))
    return out, t


def _check_against_sequential(spark, a: Academy, requests):
    res = W.apply_deletion_requests(a, requests)
    pdt = {name: a.table(name).toPandas() for name in S.TABLES}
    want, after = sequential_deletions(pdt, requests.toPandas())
    got = [tuple(r) for r in res.outcomes.collect()]
    assert sorted(got) == sorted(want)
    for name in S.TABLES:
        assert res.academy.table(name).count() == len(after[name]), name


def test_deletion_requests_match_sequential_on_edge_rows(spark):
    a = _tiny(spark)
    rows = [
        (1, _ts(16), "teacher", 1),
        (2, _ts(17), "course", 1),
        (3, _ts(18), "student", 1),
        (4, _ts(19), "teacher", 1),
        (5, _ts(20), "course", 2),
        (6, _ts(21), "teacher", 1),
        (6, _ts(21), "teacher", 1),
        (7, _ts(22), "teacher", 1),
        (8, _ts(23), "student", 1),
        (9, _ts(24), "teacher", 3),
        (10, _ts(25), "enrollment", 2),
        (11, _ts(26), "student", 77),
    ]
    _check_against_sequential(spark, a, spark.createDataFrame(rows, S.DELETION_REQUESTS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deletion_requests_match_sequential_on_stored_tables(spark, folder):
    path = os.path.join(data_root(), folder)
    _check_against_sequential(spark, read_academy(spark, path), read_table(spark, path, "deletion_requests"))


def test_enroll_existing_students(spark):
    a = _tiny(spark)
    choices = spark.createDataFrame(
        [(1, 3, dt.date(2025, 2, 1), [3, 3, 1, 8]), (2, 9, dt.date(2025, 2, 1), [1]), (3, 4, dt.date(2025, 2, 2), [])],
        "choice_id bigint, student_id bigint, enrollment_date date, course_ids array<bigint>",
    )
    res = W.enroll_students(a, choices)
    assert sorted(tuple(r) for r in res.new_enrollments.collect()) == [
        (7, 3, 3, dt.date(2025, 2, 1), "active", None),
        (8, 3, 1, dt.date(2025, 2, 1), "active", None),
    ]
    assert {tuple(r) for r in res.per_choice.collect()} == {(1, 2, 1)}


def test_apply_defaults(spark):
    no_credits = spark.createDataFrame([(1, "T #1", "Beginner", 2)], "id bigint, title string, level string, teacher_id bigint")
    got = W.apply_defaults("course", no_credits).collect()[0]
    assert got.credits == 3 and got.description is None and W.apply_defaults("course", no_credits).columns == [
        f.name for f in S.COURSE.fields
    ]
    explicit = spark.createDataFrame([(1, "T #1", "Beginner", None, 2)], "id bigint, title string, level string, credits int, teacher_id bigint")
    assert W.apply_defaults("course", explicit).collect()[0].credits is None
