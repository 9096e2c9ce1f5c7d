"""Generated data: fixed by its parameters, clean, and near the stated weights."""

from __future__ import annotations

import datetime as dt

from lectern.academy import Academy
from lectern.operators import integrity as I
from lectern.plans import jobs


def test_generated_files_load_cleanly(spark, sf0001, tmp_path):
    out = str(tmp_path / "gen")
    counts = {r.table_name: r.row_count for r in jobs.generate_academy_data(spark, sf0001, 5, 60, 8, out=out).collect()}
    assert counts["teacher"] == 5 and counts["student"] == 60 and counts["course"] == 8
    assert 60 <= counts["enrollment"] <= 240
    from lectern.sources.csv_files import read_csv

    back = Academy(**{t: read_csv(spark, f"{out}/{t}", t) for t in ("teacher", "student", "course", "enrollment")})
    assert I.all_violations(back).count() == 0


def test_generated_files_pass_the_csv_loader(spark, sf0001, tmp_path):
    import glob

    from lectern import schema as S
    from lectern.sources import csv_files as V

    out = str(tmp_path / "gen")
    jobs.generate_academy_data(spark, sf0001, 4, 40, 6, seed=9, out=out).collect()
    rows = []
    for table in S.TABLES:
        for path in sorted(glob.glob(f"{out}/{table}/part-*")):
            with open(path, encoding="utf-8") as f:
                lines = f.read().splitlines()
            name = f"{table}/{path.rsplit('/', 1)[1]}"
            rows += [(name, i + 1, table, line) for i, line in enumerate(lines)]
    records = spark.createDataFrame(rows, S.CSV_RECORDS)
    empty = Academy(**{t: spark.createDataFrame([], S.nullable_schema(S.TABLES[t])) for t in S.TABLES})
    res = V.load_csv_files(empty, records)
    files = res.files.collect()
    assert files and all(f.loaded for f in files)
    assert res.academy.student.count() == 40 and res.academy.teacher.count() == 4
