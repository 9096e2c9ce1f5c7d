"""Counts that must agree across reports, and the command line."""

from __future__ import annotations

from lectern.academy import read_academy
from lectern.cli import main


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "overview")
    main(["course_overview", sf0001, "--param", "levels=Beginner,Advanced", "--write", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {r.level for r in rows} <= {"Beginner", "Advanced"}


def test_shuffle_partitions_aim_at_128_mb():
    from lectern.session import TARGET_PARTITION_BYTES, shuffle_partitions

    assert shuffle_partitions(0) == 200
    assert shuffle_partitions(1000 * TARGET_PARTITION_BYTES) == 1000
    assert shuffle_partitions(1000 * TARGET_PARTITION_BYTES + 1) == 1001


def test_written_tables_keep_every_row(spark, sf0001, tmp_path):
    from lectern import schema as S
    from lectern.academy import write_academy

    a = read_academy(spark, sf0001)
    write_academy(a, str(tmp_path / "copy"))
    b = read_academy(spark, str(tmp_path / "copy"))
    for name in S.TABLES:
        assert a.table(name).exceptAll(b.table(name)).count() == 0
        assert b.table(name).exceptAll(a.table(name)).count() == 0
