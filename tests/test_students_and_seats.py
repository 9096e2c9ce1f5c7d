"""Standing, merging, seats, history, recommendations and dropout risk on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from lectern import schema as S
from lectern.academy import Academy, read_academy
from lectern.operators import seats, students
from lectern.operators.writes import enrollment_history, update_grades
from lectern.plans import jobs

D, T = dt.date, dt.datetime


def table(spark, schema, rows):
    return spark.createDataFrame(rows, S.nullable_schema(schema))


@pytest.fixture(scope="module")
def academy(spark) -> Academy:
    day = D(2024, 1, 1)
    student = [(1, "Ada", "Berg", " Ada@x.org", day), (2, "Ada", "B.", "ada@X.org ", day), (2, "Ada", "B.", "ada@X.org ", day),
               (3, "Jun", "Ito", "  ", day), (4, "Jun", "Ito", "", day), (5, "Åsa", "Holm", "Å@x.org", day), (6, "Åsa", "Holm", "å@x.org", day)]
    course = [(1, "Past", None, "Beginner", 3, D(2024, 1, 1), D(2024, 6, 1), 1), (2, "Next", None, "Beginner", 2, D(2025, 2, 1), None, 1),
              (3, "Later", None, "Beginner", None, D(2025, 3, 1), D(2025, 6, 1), 1), (4, "Free", None, "Advanced", 1, None, None, 1)]
    enrollment = [(1, 1, 1, day, "completed", "A"), (1, 1, 1, day, "completed", "A"), (2, 2, 1, day, "completed", "B"), (3, 2, 2, day, "active", None),
                  (4, 3, 2, day, "active", None), (5, 3, 2, day, "active", None), (6, 1, 4, day, "completed", "F"), (7, 9, 1, day, "completed", "A"),
                  (8, 5, 3, day, "completed", "A"), (9, 5, 1, day, "dropped", "F"), (9, 5, 1, day, "active", None)]
    return Academy(table(spark, S.TEACHER, []), table(spark, S.STUDENT, student), table(spark, S.COURSE, course), table(spark, S.ENROLLMENT, enrollment))


def test_standing_weighs_by_credits_and_counts_copies_once(academy):
    got = {r.student_id: tuple(r)[1:] for r in students.student_standing(academy).collect()}
    assert got == {1: (2, 4, Decimal("3.75"), 2), 2: (1, 3, Decimal("4.00"), 1)}


def test_merge_keeps_the_lowest_id_and_every_enrollment(academy):
    merged = students.merge_duplicate_students(academy)
    assert sorted(map(tuple, merged.accounts.collect())) == [(1, 1, 2, 0), (2, 1, 2, 2), (3, 3, 1, 0), (4, 4, 1, 0), (5, 5, 1, 0), (6, 6, 1, 0)]
    assert sorted(r.id for r in merged.student.collect()) == [1, 3, 4, 5, 6]
    moved = [(i, 1 if s == 2 else s) for i, s in academy.enrollment.select("id", "student_id").collect()]
    assert sorted(map(tuple, merged.enrollment.select("id", "student_id").collect())) == sorted(moved)
    again = students.merge_duplicate_students(academy.with_tables(student=merged.student, enrollment=merged.enrollment))
    assert all(r.id == r.kept_id for r in again.accounts.collect())


def test_seats_go_to_the_first_and_the_others_wait(spark, academy, monkeypatch):
    monkeypatch.setattr(seats, "QUEUE_BLOCK", 2)  # several blocks per course
    ask = [(i, T(2025, 2, 1, 0, 0, 60 - i), None, "New", "Student", f"new{i}@x.org", D(2025, 2, 1), [2, 2, 1, 4, 99]) for i in range(1, 7)]
    ask += [ask[0], (7, T(2025, 2, 1), None, "", "Student", "new7@x.org", D(2025, 2, 1), [2])]
    requests = table(spark, S.REGISTRATION_REQUESTS, ask)
    capacity = table(spark, S.COURSE_CAPACITY, [(2, 5), (1, 50), (4, None)])
    res = seats.allocate_course_seats(academy, requests, capacity)
    got = {(r.course_id, r.request_id): (r.outcome, r.waitlist_position) for r in res.outcomes.collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == 2} == {
        6: ("enrolled", None), 5: ("enrolled", None), 4: ("enrolled", None), 3: ("waitlisted", 1), 2: ("waitlisted", 2), 1: ("waitlisted", 3)}
    assert {v for k, v in got.items() if k[0] == 1} == {("closed", None)} and {v for k, v in got.items() if k[0] == 4} == {("enrolled", None)}
    assert len(got) == 18 and res.waitlists.count() == 3
    assert sorted(r.id for r in res.enrollments.collect()) == list(range(10, 19))

    full = table(spark, S.COURSE_CAPACITY, [(2, 2), (1, 50)])
    pressure = {r.course_id: tuple(r)[2:] for r in seats.course_waitlist_pressure(academy, requests, full).collect()}
    assert pressure == {1: (50, 1, 6, 0, 6), 2: (2, 2, 7, 7, 0), 3: (None, 0, 0, 0, 0), 4: (None, 0, 6, 0, 0)}


def test_history_ends_where_the_updates_end(spark, academy):
    at = [T(2025, 1, 20, h) for h in range(6)]
    updates = table(spark, S.GRADE_UPDATES, [
        (1, at[1], 1, " B ", None), (1, at[1], 1, " B ", None), (2, at[2], 1, "B", "completed"), (3, at[3], 1, "C", "dropped"), (4, at[4], 1, "Pass", None),
        (6, at[5], 3, "A", None), (5, at[5], 3, "D", "completed"), (7, at[0], 77, "A", None), (8, at[0], 9, "F", None)])
    got = {}
    for r in sorted(enrollment_history(academy.enrollment, updates).collect(), key=lambda r: (r.enrollment_id, r.version)):
        got.setdefault(r.enrollment_id, []).append(tuple(r)[1:])
    assert got[1] == [(0, "completed", "A", None, at[1]), (1, "completed", "B", at[1], at[3]), (2, "dropped", "C", at[3], None)]
    assert got[3] == [(0, "active", None, None, at[5]), (1, "completed", "D", at[5], at[5]), (2, "completed", "A", at[5], None)]
    assert got[9] == [(0, None, None, None, at[0]), (1, None, "F", at[0], None)]
    assert set(got) == set(range(1, 10))
    now = {r.id: (r.status, r.final_grade) for r in update_grades(academy.enrollment, updates).enrollment.collect()}
    assert all(versions[-1][1:3] == now[i] for i, versions in got.items() if i != 9)


def test_nightly_run_adds_up(spark, sf0001):
    rows = jobs.nightly_academy_update(spark, sf0001).orderBy("stage_no").collect()
    assert len(rows) == 16
    before = {name: df.count() for name, df in read_academy(spark, sf0001).items()}
    for r in rows:
        before[r.table_name] += r.rows_added - r.rows_removed
        assert r.rows_after == before[r.table_name]
