"""Looking up keys in large tables."""

from __future__ import annotations

from datetime import datetime as T

import pytest
from pyspark.sql import Observation

from lectern import schema as S
from lectern.academy import read_table
from lectern.operators import keys as K
from lectern.operators.writes import update_grades

IDS = [-65, -64, -1, 0, 1, 62, 63, 64, 127, 128, 2**40 + 63, 2**62]


def ids(spark, values):
    return spark.createDataFrame([(x,) for x in values], "id bigint")


def found(df):
    return sorted(x for x, in df.collect())


def test_ids_are_told_apart_within_and_across_blocks(spark):
    stored, wanted = ids(spark, [*IDS[::2], IDS[0], None]), ids(spark, [*IDS, *IDS, 5, None])
    assert found(K.stored_ids(wanted, stored)) == sorted(IDS[::2])
    assert found(K.missing_ids(wanted, stored)) == sorted([*IDS[1::2], 5])
    assert found(K.missing_ids(wanted, ids(spark, []))) == sorted([*IDS, 5])


@pytest.mark.parametrize("few", [0, 500_000])
def test_texts_are_compared_exactly(spark, monkeypatch, few):
    monkeypatch.setattr(K, "FEW_HASHES", few)
    stored = spark.createDataFrame([("a",), ("b",), ("b",), ("",), (None,)], "email string")
    wanted = spark.createDataFrame([("b",), ("b",), ("B",), ("",), ("c",), (None,)], "email string")
    assert found(K.stored_texts(wanted, stored)) == ["", "b"]


def test_enrollment_ids_are_summed_up_by_blocks_before_they_are_shuffled(spark, sf0001):
    unknown = update_grades(read_table(spark, sf0001, "enrollment"), read_table(spark, sf0001, "grade_updates")).unknown
    assert "partial_bit_or" in unknown._jdf.queryExecution().executedPlan().toString()


def test_changed_rows_are_counted_while_they_are_written(spark, tmp_path):
    day = T(2025, 1, 1).date()
    rows = [(1, 1, 1, day, "active", None), (1, 1, 1, day, "active", "B"), (2, 1, 2, day, "active", "A"), (3, 1, 3, day, "active", None), (None, 1, 3, day, "active", None)]
    enrollment = spark.createDataFrame(rows, S.nullable_schema(S.ENROLLMENT))
    at = T(2025, 1, 20)
    updates = spark.createDataFrame([(1, at, 1, "B", None), (1, at, 1, "B", None), (2, at, 2, "A", "active"), (3, at, 3, "A", "dropped"), (4, at, 9, "A", None)], S.GRADE_UPDATES)
    changed = Observation()
    res = update_grades(enrollment, updates, changed)
    res.enrollment.write.parquet(f"{tmp_path}/enrollment")
    assert changed.get["rows"] == 2
    got = spark.read.parquet(f"{tmp_path}/enrollment").select("id", "status", "final_grade").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "active", "B"), (1, "active", "B"), (2, "active", "A"), (3, "dropped", "A"), (None, "active", None)], key=str)
    assert [r.update_id for r in res.unknown.collect()] == [4]
