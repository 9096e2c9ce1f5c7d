"""Forecast sizes of courses, on rows made up here and against what became of the courses of the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from comparing import data_root, rows_of
from lectern import schema as S
from lectern.academy import Academy, read_academy
from lectern.operators import seats

TODAY = dt.date(2025, 1, 15)


def test_forecast_is_as_good_as_scaling_by_the_share_known(spark):
    a = read_academy(spark, os.path.join(data_root(), "sf0.1"))
    start = {r.id: r.start_date for r in a.course.collect() if r.start_date}
    dates = defaultdict(dict)
    for e in a.enrollment.select("id", "course_id", "enrollment_date").collect():
        dates[e.course_id][e.id] = min(e.enrollment_date, dates[e.course_id].get(e.id, e.enrollment_date))
    past = [(d - start[c]).days for c in start if (TODAY - start[c]).days > 20 for d in dates[c].values() if d <= TODAY]
    got = {r.course_id: r for r in seats.forecast_course_size(a, TODAY).collect()}
    assert set(got) == {c for c in start if -30 <= (TODAY - start[c]).days <= 19} and len(got) >= 50
    ours = simple = 0
    for c, r in got.items():
        known = sum(d <= TODAY for d in dates[c].values())
        share = sum(x <= (TODAY - start[c]).days for x in past) / len(past)
        assert r.known_enrollments == known <= r.expected_enrollments
        ours += abs(r.expected_enrollments - len(dates[c]))
        simple += abs((known / share if share else 0) - len(dates[c]))
    assert ours <= 1.05 * simple, (ours, simple)


def test_courses_without_enrollments_or_past(spark):
    def table(schema, rows):
        return spark.createDataFrame(rows, S.nullable_schema(schema))

    def course(i, days):
        return (i, "T", None, "Beginner", 3, TODAY + dt.timedelta(days=days), None, 1)

    def academy(courses, enrollments):
        rows = [(i, 1, c, TODAY + dt.timedelta(days=d), "active", None) for i, c, d in enrollments]
        return Academy(table(S.TEACHER, []), table(S.STUDENT, []), table(S.COURSE, courses), table(S.ENROLLMENT, rows))

    alone = academy([course(1, 30), course(2, -19), course(3, 31), course(4, -20)], [(1, 1, 0), (1, 1, 0), (2, 1, 1)])
    assert sorted(rows_of(seats.forecast_course_size(alone, TODAY))) == [(1, 1, 1.0), (2, 0, 0.0)]
    # Two past courses of two enrollments each, half of them made by the first day.
    past = [(1, 8, -60), (2, 8, -55), (3, 9, -60), (4, 9, -59)]
    alike = academy([course(1, 0), course(8, -60), course(9, -60)], past + [(5, 1, -1), (6, 1, 5)])
    assert rows_of(seats.forecast_course_size(alike, TODAY)) == [(1, 1, 2.0)]
