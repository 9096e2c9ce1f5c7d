"""Mends of stored tables, on rows made up here and against plain Python on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from comparing import data_root, rows_of
from lectern import schema as S
from lectern.academy import Academy, read_academy
from lectern.operators import repair as R
from lectern.plans import jobs

SETS = {"level": S.LEVELS, "status": S.STATUSES, "final_grade": S.GRADES}


def mended(column, value):
    if not isinstance(value, str) or value in SETS.get(column, ()):
        return value
    bare = value.strip()
    if column in ("first_name", "last_name"):
        return bare or value
    if column in SETS:
        return next((m for m in SETS[column] if bare.isascii() and m.lower() == bare.lower()), value)
    return value


def expected(a: Academy):
    """Plain version: the log and the tables after the mends."""
    log, tables = Counter(), {}
    for name, table in a.items():
        rows = []
        for row in table.collect():
            new = {c: mended(c, v) for c, v in row.asDict().items()}
            for c in new:
                if new[c] != row[c]:
                    log[name, row.id, c, row[c], new[c]] += 1
            rows.append(tuple(new.values()))
        for row, n in Counter(rows).items():
            if n > 1:
                log[name, row[0], None, None, None] += n - 1
        tables[name] = set(rows)
    return {(*k, n) for k, n in log.items()}, tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_equals_a_plain_version(spark, folder, tmp_path):
    path = os.path.join(data_root(), folder)
    out = str(tmp_path / "out")
    log = [tuple(r) for r in jobs.repair_academy_tables(spark, path, out).collect()]
    want, tables = expected(read_academy(spark, path))
    assert len(log) == len(want) and set(log) == want and {r[2] for r in log} >= {None, "level", "first_name"}
    after = read_academy(spark, out)
    for name, table in after.items():
        rows = [tuple(r) for r in table.collect()]
        assert len(rows) == len(tables[name]) and set(rows) == tables[name]
    assert R.repair_log(after, R.repair_tables(after)).count() == 0


def test_only_case_and_white_space_are_mended(spark):
    def table(schema, rows):
        return spark.createDataFrame(rows, S.nullable_schema(schema))

    day = dt.date(2024, 1, 1)
    a = Academy(
        teacher=table(S.TEACHER, []),
        student=table(S.STUDENT, [(1, " Zoë\n", " ", "z@x.org", day), (1, "Zoë", " ", "z@x.org", day), (2, None, "O'Neill", "o@x.org", None)]),
        course=table(S.COURSE, [(1, " One ", None, "ADVANCED\t", 3, None, None, 1), (2, "Two", None, "Expert", 3, None, None, 1), (3, "Three", None, "", 3, None, None, 1)]),
        enrollment=table(S.ENROLLMENT, [(None, 1, 1, day, "Active", " b"), (None, 1, 1, day, "active", "B"), (2, 1, 1, day, None, "Pass"), (2, 1, 1, day, None, "A+")]),
    )
    after = R.repair_tables(a)
    assert sorted(rows_of(R.repair_log(a, after)), key=repr) == sorted([
        ("student", 1, "first_name", " Zoë\n", "Zoë", 1), ("student", 1, None, None, None, 1),
        ("course", 1, "level", "ADVANCED\t", "Advanced", 1), ("enrollment", None, "status", "Active", "active", 1),
        ("enrollment", None, "final_grade", " b", "B", 1), ("enrollment", None, None, None, None, 1),
    ], key=repr)
    assert {r.title for r in after.course.collect()} == {" One ", "Two", "Three"} and after.enrollment.count() == 3
