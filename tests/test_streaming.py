"""Continuous jobs end where the batch jobs end, across restarts and repeats.

Each input is cut into files in arrival order, with one row delivered again
in a later file; the stream is restarted after every file.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from comparing import assert_same, duck_rows, rows_of
from lectern import schema as S
from lectern.academy import read_academy, read_table
from lectern.operators import writes as W
from lectern.sources import csv_files as V
from lectern.streaming import academy as ST
from lectern.streaming.batches import BatchLog, read_stream

PARTS = 3


def _arrivals(path: str, table: str, order: list[str], parts: int = PARTS, repeat: bool = True) -> list[pa.Table]:
    t = pq.read_table(os.path.join(path, f"{table}.parquet")).sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    # Deliver the last row of the first file once more with the second file.
    if repeat and parts > 1 and chunks[0].num_rows:
        chunks[1] = pa.concat_tables([chunks[0].slice(chunks[0].num_rows - 1, 1), chunks[1]])
    return chunks


def _run_in_arrivals(spark, tmp_path, table, chunks, start):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    state = str(tmp_path / "state")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, str(incoming / f"part-{i:03d}.parquet"))
        start(read_stream(spark, str(incoming), table), state)
    return state


def test_registrations(spark, sf001, tmp_path):
    base = read_academy(spark, sf001)
    chunks = _arrivals(sf001, "registration_requests", ["received_at", "request_id"])
    state = _run_in_arrivals(
        spark, tmp_path, "registration_requests", chunks, lambda s, st: ST.stream_registrations(base, s, st, fold_every=2)
    )
    got = sorted(rows_of(BatchLog(spark, f"{state}/outcomes", ST.OUTCOME).rows()))
    batch = W.register_students(base, read_table(spark, sf001, "registration_requests"))
    assert got == sorted(rows_of(batch.outcomes))
    new_s = sorted(rows_of(BatchLog(spark, f"{state}/students", S.nullable_schema(S.STUDENT)).rows()))
    assert new_s == sorted(rows_of(batch.new_students))
    new_e = sorted(rows_of(BatchLog(spark, f"{state}/enrollments", S.nullable_schema(S.ENROLLMENT)).rows()))
    assert new_e == sorted(rows_of(batch.new_enrollments))


def test_grade_updates(spark, sf001, tmp_path):
    base = read_table(spark, sf001, "enrollment")
    chunks = _arrivals(sf001, "grade_updates", ["received_at", "update_id"])
    state = _run_in_arrivals(
        spark, tmp_path, "grade_updates", chunks, lambda s, st: ST.stream_grade_updates(base, s, st)
    )
    got = sorted(rows_of(ST.GradeStream(spark, state).enrollment(base)), key=repr)
    want = sorted(rows_of(W.update_grades(base, read_table(spark, sf001, "grade_updates")).enrollment), key=repr)
    assert got == want


def test_grade_alerts(spark, sf001, duck, tmp_path):
    base = read_table(spark, sf001, "enrollment")
    chunks = _arrivals(sf001, "grade_updates", ["received_at", "update_id"])
    state = _run_in_arrivals(
        spark, tmp_path, "grade_updates", chunks, lambda s, st: ST.stream_grade_alerts(base, s, st, fold_every=2)
    )
    want = duck_rows(duck, ST.GRADE_ALERTS_SQL)
    assert_same(rows_of(ST.AlertStream(spark, state).alerts()), want, ordered=False)


def test_alerts_do_not_depend_on_how_updates_are_cut(spark, tmp_path):
    """Updates made up here; two of one moment arrive in the reverse order of their ids."""
    def at(hour, minute=0):
        return dt.datetime(2025, 2, 1) + dt.timedelta(hours=hour, minutes=minute)

    enrollment = spark.createDataFrame([(1, 1, 1, None, "active", None), (1, 1, 1, None, "active", "A"), (2, 2, 1, None, "active", None)], S.nullable_schema(S.ENROLLMENT))
    arrivals = [
        [(1, at(0), 1, "A", None), (2, at(0), 9, "A", None), (3, at(1), 2, " b", None), (4, at(1), 2, " B", None)],
        [(1, at(0), 1, "A", None), (5, at(24), 1, "B", None), (6, at(25, 1), 2, "C", None), (7, at(25, 1), 9, "C", None)],
        [(9, at(30), 1, "C", None), (10, at(30), 2, "C", "finished")],
        [(8, at(30), 1, "C\t", None), (11, at(30), 2, "D", "completed")],
    ]
    chunks = [pa.Table.from_pylist([dict(zip(S.GRADE_UPDATES.names, r)) for r in rows], to_arrow_schema(S.GRADE_UPDATES)) for rows in arrivals]
    for cuts in (chunks, [pa.concat_tables(chunks)]):
        folder = tmp_path / str(len(cuts))
        folder.mkdir()
        state = _run_in_arrivals(spark, folder, "grade_updates", cuts, lambda s, st: ST.stream_grade_alerts(enrollment, s, st, fold_every=1))
        assert sorted(rows_of(ST.AlertStream(spark, state).alerts())) == [
            (5, 1, at(24), 1, "A", "B"), (8, 1, at(30), 5, "B", "C"), (11, 2, at(30), 6, "C", "D"),
        ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deletion_requests(spark, folder, tmp_path):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    base = read_academy(spark, path)
    chunks = _arrivals(path, "deletion_requests", ["received_at", "request_id"])
    state = _run_in_arrivals(
        spark, tmp_path, "deletion_requests", chunks, lambda s, st: ST.stream_deletion_requests(base, s, st, fold_every=2)
    )
    batch = W.apply_deletion_requests(base, read_table(spark, path, "deletion_requests"))
    got = sorted(rows_of(BatchLog(spark, f"{state}/outcomes", ST.DELETION_OUTCOME).rows()))
    assert got == sorted(rows_of(batch.outcomes))
    after = ST.DeletionStream(spark, state).academy(base)
    for name in S.TABLES:
        assert sorted(rows_of(after.table(name)), key=repr) == sorted(rows_of(batch.academy.table(name)), key=repr)


def test_csv_import(spark, sf001, tmp_path):
    base = read_academy(spark, sf001)
    t = pq.read_table(os.path.join(sf001, "csv_records.parquet"))
    order = {name: i for i, name in enumerate(S.TABLES)}
    files = sorted(set(zip(t.column("target_table").to_pylist(), t.column("source_file").to_pylist())),
                   key=lambda f: (order[f[0]], f[1]))
    chunks = []
    for tt, sf in files:
        mask = pa.compute.equal(t.column("source_file"), sf)
        chunks.append(t.filter(mask))
    chunks.append(chunks[0])  # the first file arrives a second time
    state = _run_in_arrivals(spark, tmp_path, "csv_records", chunks, lambda s, st: ST.stream_csv_import(base, s, st, fold_every=3))
    got = sorted(rows_of(BatchLog(spark, f"{state}/files", ST.FILE_OUTCOME).rows()))
    want = sorted(rows_of(V.load_csv_files(base, read_table(spark, sf001, "csv_records")).files))
    assert got == want


@pytest.mark.parametrize("fold_every", [1, 2])
def test_folded_changes_end_where_the_batch_jobs_end(spark, sf0001, tmp_path, fold_every):
    """Three arrivals: the last copy of the table holds the changes before it, and only later ones are read."""
    base = read_table(spark, sf0001, "enrollment")
    chunks = _arrivals(sf0001, "grade_updates", ["received_at", "update_id"])
    state = _run_in_arrivals(
        spark, tmp_path, "grade_updates", chunks,
        lambda s, st: ST.stream_grade_updates(base, s, st, fold_every=fold_every),
    )
    grades = ST.GradeStream(spark, state, fold_every)
    want = W.update_grades(base, read_table(spark, sf0001, "grade_updates")).enrollment
    assert sorted(rows_of(grades.enrollment(base)), key=repr) == sorted(rows_of(want), key=repr)
    folded, tables = grades.folds.latest()
    assert folded == (2 if fold_every == 1 else 1)
    assert {r.batch_id for r in grades.changes.between(folded).collect()} == ({2} if fold_every == 2 else set())
    # What was folded is no longer taken from the tables given at the start.
    nothing = base.limit(0)
    assert sorted(rows_of(grades.enrollment(nothing)), key=repr) == sorted(rows_of(want), key=repr)
    # A micro-batch that is run again starts where it started before.
    assert grades.folds.latest(before=folded)[0] == folded - fold_every
