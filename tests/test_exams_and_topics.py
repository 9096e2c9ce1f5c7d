"""Exam slots and preparing topics, on rows made up here and against plain versions on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from comparing import assert_same, data_root, rows_of
from lectern import schema as S
from lectern.academy import Academy, read_academy
from lectern.operators import exams

D = dt.date
TODAY = D(2025, 1, 15)


def plain_slots(a: Academy):
    running = {r.id for r in a.course.collect() if r.start_date and r.end_date and r.start_date <= TODAY <= r.end_date}
    takes, sitting = defaultdict(set), defaultdict(set)
    for e in a.enrollment.collect():
        if e.status == "active" and e.course_id in running and e.student_id is not None:
            takes[e.student_id].add(e.course_id)
            sitting[e.course_id].add(e.student_id)
    slots, rows = {}, []
    for c in sorted(running, key=lambda c: (-len(sitting[c]), c)):
        clashing = {o for s in sitting[c] for o in takes[s]} - {c}
        slots[c] = next(k for k in range(1, len(running) + 1) if k not in {slots.get(o) for o in clashing})
        rows.append((c, slots[c], len(sitting[c]), len(clashing)))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slots_equal_a_one_at_a_time_version(spark, folder):
    a = read_academy(spark, os.path.join(data_root(), folder))
    want = plain_slots(a)
    assert_same(rows_of(exams.schedule_exams(a, TODAY)), want, ordered=False)
    assert max(slot for _, slot, _, _ in want) > 1
    assert exams.schedule_exams(a, "1990-01-01").count() == 0
