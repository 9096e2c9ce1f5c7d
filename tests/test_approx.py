"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

from comparing import duck_rows
from lectern.operators import approx as A
from lectern.plans import jobs


def _within(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= 0.05 * exact, (k, got[k], exact)


def test_distinct_students_per_course(spark, sf001, duck):
    got = {r.id: r.distinct_students for r in jobs.approx_distinct_students_per_course(spark, sf001).collect()}
    want = {r[0]: r[2] for r in duck_rows(duck, A.EXACT_DISTINCT_STUDENTS_PER_COURSE_SQL)}
    _within(got, want)
    assert all(got[k] == 0.0 for k, v in want.items() if v == 0)


def test_active_students(spark, sf001, duck):
    got = {(r.scope, r.level): r.active_students for r in jobs.approx_active_students(spark, sf001).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_rows(duck, A.EXACT_ACTIVE_STUDENTS_SQL)}
    _within(got, want)


def test_overall_row_exists_without_active_enrollments(spark):
    from lectern import schema as S
    from lectern.academy import Academy

    empty = Academy(**{t: spark.createDataFrame([], S.nullable_schema(S.TABLES[t])) for t in S.TABLES})
    assert [tuple(r) for r in A.approx_active_students(empty).collect()] == [("all", None, 0.0)]
