"""Learners per day and certificates, on rows made up for these tests and against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import assert_same, duck_rows, rows_of
from lectern import schema as S
from lectern.academy import Academy, read_academy
from lectern.operators import progress as P

D = dt.date


@pytest.fixture(scope="module")
def academy(spark) -> Academy:
    def table(schema, rows):
        return spark.createDataFrame(rows, S.nullable_schema(schema))

    day = D(2024, 1, 1)
    return Academy(
        teacher=table(S.TEACHER, []),
        student=table(S.STUDENT, [(1, "Ada", "Berg", "a@x.org", day), (1, "Ada", "Berg", "a@x.org", day), (2, "Jun", None, "j@x.org", day)]),
        course=table(S.COURSE, [(1, "One", None, "Beginner", 3, D(2024, 1, 1), D(2024, 1, 3), 1), (2, "Two", None, "Beginner", 3, D(2024, 1, 3), D(2024, 1, 4), 1),
                                (3, "Gap", None, "Beginner", 3, D(2024, 1, 6), D(2024, 1, 6), 1), (4, "Open", None, "Beginner", 3, D(2024, 1, 1), None, 1)]),
        enrollment=table(S.ENROLLMENT, [
            (1, 1, 1, D(2023, 12, 1), "completed", "B"), (1, 1, 1, D(2023, 12, 1), "completed", "B"), (2, 1, 2, D(2024, 1, 1), "active", None),
            (3, 2, 1, D(2024, 1, 2), "completed", "F"), (4, 2, 1, D(2024, 1, 9), "completed", "D"), (5, 9, 3, D(2024, 1, 1), "active", None),
            (6, 9, 4, D(2024, 1, 1), "completed", "A"), (7, 1, 3, D(2024, 1, 1), "dropped", None), (8, 1, 4, D(2024, 1, 1), "completed", "C")]),
    )


def test_each_student_and_course_counts_once_a_day(academy):
    assert rows_of(P.daily_learners(academy)) == [
        (D(2024, 1, 1), 1, 1, 1), (D(2024, 1, 2), 2, 1, 1), (D(2024, 1, 3), 2, 2, 0),
        (D(2024, 1, 4), 1, 1, 0), (D(2024, 1, 5), 0, 0, 0), (D(2024, 1, 6), 1, 1, 1),
    ]
    assert rows_of(P.daily_learners(academy.with_tables(enrollment=academy.enrollment.limit(0)))) == []


def test_daily_learners_match_their_statement(spark, sf001, duck):
    assert_same(rows_of(P.daily_learners(read_academy(spark, sf001))), duck_rows(duck, P.DAILY_LEARNERS_SQL))


def test_certificates_follow_changed_grades(spark, academy):
    at = dt.datetime(2025, 1, 20)
    updates = [(1, at, 1, "A", None), (2, at, 2, "E", "completed"), (3, at, 4, "F", None), (4, at, 8, "Pass", None)]
    res = P.update_certificates(academy, spark.createDataFrame(updates, S.nullable_schema(S.GRADE_UPDATES)))
    assert sorted(rows_of(res)) == [
        (1, 1, "Ada Berg", "One", "B", "A", "replace"), (1, 2, "Ada Berg", "Two", None, "E", "issue"),
        (1, 4, "Ada Berg", "Open", "C", "C", "keep"), (2, 1, None, "One", "D", None, "withdraw"),
    ]
    assert sorted(rows_of(P.certificate_register(res))) == [(1, 1, "Ada Berg", "One", "A"), (1, 2, "Ada Berg", "Two", "E"), (1, 4, "Ada Berg", "Open", "C")]
