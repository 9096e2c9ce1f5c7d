"""CSV import, export and the catalog, against one-file-at-a-time loading."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from comparing import assert_same, data_root, duck_rows, rows_of
from lectern import schema as S
from lectern.academy import Academy, read_academy, read_table
from lectern.sources import catalog as C
from lectern.sources import csv_files as V
from lectern.sources import sql as Q
from lectern.plans import jobs

# --- a plain sequential loader -------------------------------------------------

_INT = {"id", "teacher_id", "student_id", "course_id", "credits"}
_DATE = {"registration_date", "start_date", "end_date", "enrollment_date"}


def _fields(record: str):
    """Fields of one record; None for an unquoted empty field."""
    rows = list(csv.reader(io.StringIO(record), strict=True))
    if len(rows) != 1:
        raise ValueError("record")
    quoted = []
    # Find which fields were quoted by scanning the raw text.
    i, n, inq, start_q = 0, len(record), False, True
    cur_quoted = False
    while i <= n:
        ch = record[i] if i < n else ","
        if inq:
            if ch == '"':
                if i + 1 < n and record[i + 1] == '"':
                    i += 1
                else:
                    inq = False
        elif ch == '"' and start_q:
            inq, cur_quoted = True, True
        elif ch == ",":
            quoted.append(cur_quoted)
            cur_quoted, start_q = False, True
            i += 1
            continue
        start_q = False
        i += 1
    vals = rows[0]
    if len(quoted) != len(vals):
        raise ValueError("quotes")
    return [v if (v != "" or q) else None for v, q in zip(vals, quoted)]


def _parse_int(v):
    v2 = v.strip()
    if not v2 or not (v2.lstrip("+-").isdigit()):
        raise ValueError(v)
    return int(v2)


def _parse_date(v):
    if len(v) != 10 or v[4] != "-" or v[7] != "-":
        raise ValueError(v)
    return dt.date.fromisoformat(v)


def _row_ok(table, row):
    req = S.required_columns(table)
    if any(row[c] is None for c in req):
        return False
    for c, n in S.MAX_LENGTHS[table].items():
        if row[c] is not None and len(row[c]) > n:
            return False
    if table == "student" and row["registration_date"] < dt.date(2000, 1, 1):
        return False
    if table == "course":
        if row["level"] not in S.LEVELS or row["credits"] <= 0:
            return False
        if row["start_date"] and row["end_date"] and row["end_date"] < row["start_date"]:
            return False
    if table == "enrollment":
        if row["status"] not in S.STATUSES:
            return False
        if row["final_grade"] is not None and row["final_grade"] not in S.GRADES:
            return False
    return True


def sequential_load(tables: dict, records: list[tuple]):
    ids = {t: {r["id"] for r in rows if r["id"] is not None} for t, rows in tables.items()}
    emails = {t: {r["email"] for r in tables[t] if r["email"] is not None} for t in ("student", "teacher")}
    files = {}
    for sf, no, tt, rec in records:
        files.setdefault((tt, sf), []).append((no, rec))
    order = sorted(files, key=lambda k: (list(S.TABLES).index(k[0]), k[1]))
    out = {}
    for table, sf in order:
        recs = sorted(files[(table, sf)])
        header = recs[0][1] if recs and recs[0][0] == 1 else None
        data = [r for r in recs if r[0] > 1]
        variants = [",".join(v) for v in V.header_variants(table)]
        if header not in variants:
            out[sf] = (sf, table, len(data), False, 1)
            continue
        cols = header.split(",")
        seen_ids, seen_emails, bad, parsed = set(), set(), None, []
        for no, rec in data:
            ok = True
            try:
                vals = _fields(rec)
                if len(vals) != len(cols):
                    raise ValueError("count")
                row = dict(zip(cols, vals))
                row.setdefault("credits", 3)
                for c in cols:
                    if row[c] is not None and c in _INT:
                        row[c] = _parse_int(row[c])
                    elif row[c] is not None and c in _DATE:
                        row[c] = _parse_date(row[c])
            except (ValueError, csv.Error):
                ok = False
                row = None
            if ok:
                ok = _row_ok(table, row)
                if row["id"] is not None:
                    if row["id"] in ids[table] or row["id"] in seen_ids:
                        ok = False
                    seen_ids.add(row["id"])
                if table in emails and row["email"] is not None:
                    if row["email"] in emails[table] or row["email"] in seen_emails:
                        ok = False
                    seen_emails.add(row["email"])
                for col, parent in V.PARENTS.get(table, []):
                    if row[col] is not None and row[col] not in ids[parent]:
                        ok = False
                parsed.append(row)
            if not ok and bad is None:
                bad = no
        loaded = bad is None
        if loaded:
            ids[table] |= seen_ids
            if table in emails:
                emails[table] |= seen_emails
        out[sf] = (sf, table, len(data), loaded, bad)
    return sorted(out.values())


def _stored_rows(a: Academy):
    return {t: [r.asDict() for r in a.table(t).select("id", *(["email"] if t in ("student", "teacher") else [])).collect()]
            for t in S.TABLES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_sequential_loader(spark, folder):
    path = os.path.join(data_root(), folder)
    a = read_academy(spark, path)
    recs = read_table(spark, path, "csv_records")
    got = sorted(tuple(r) for r in V.load_csv_files(a, recs).files.collect())
    want = sequential_load(_stored_rows(a), [tuple(r) for r in recs.dropDuplicates(["source_file", "record_no"]).collect()])
    assert got == want


def _empty_academy(spark) -> Academy:
    return Academy(**{t: spark.createDataFrame([], S.nullable_schema(S.TABLES[t])) for t in S.TABLES})


def test_load_resolves_files_in_order(spark):
    a = _empty_academy(spark)
    # Made-up import files for the test, some deliberately broken.
    files = {
        ("teacher", "t1.csv"): ["id,first_name,last_name,email,bio", '1,Ada,Berg,ada@x.edu,"Says ""hi"", twice"'],
        ("teacher", "t2.csv"): ["id,first_name,last_name,email,bio", "1,Bo,Lind,bo@x.edu,"],
        ("teacher", "t3.csv"): ["id,first_name,last_name,email,bio", "3,Cy,Ro,cy@x.edu,", "2,Di,Ro,di@x.edu,"],
        ("teacher", "t4.csv"): ["id,first_name,last_name,email,bio", "2,Ed,Ro,ed@x.edu,", "4,Ed,Ro,ed@x.edu,"],
        ("course", "c1.csv"): ["id,title,description,level,start_date,end_date,teacher_id",
                               '10,Python #10,"multi\nline",Beginner,2024-01-01,2024-02-01,1'],
        ("course", "c2.csv"): ["id,title,description,level,credits,start_date,end_date,teacher_id",
                               "11,SQL #11,,Beginner,,2024-01-01,2024-02-01,4"],
        ("course", "c3.csv"): ["id,title,description,level,credits,start_date,end_date,teacher_id",
                               "12,SQL #12,,Beginner,4,2024-02-30,,3"],
        ("student", "s1.csv"): ["id,first_name,last_name,email,registration_date",
                                "5,Eli,Grant,eli@s.com,2023-01-01", "6,Eli,Grant,ELI@s.com,2023-01-01"],
        ("student", "s2.csv"): ["id,first_name,last_name,email,registration_date", "7,Jo,Ito,eli@s.com,2023-01-01"],
        ("student", "s3.csv"): ["id,first_name,last_name,email,registration_date", "8,Jo,Ito,jo@s.com,2023-01-01,extra"],
        ("enrollment", "e1.csv"): ["id,student_id,course_id,enrollment_date,status,final_grade",
                                   "1,5,10,2024-01-02,completed,A", "2,7,10,2024-01-02,active,"],
        ("enrollment", "e2.csv"): ["id,student_id,course_id,enrollment_date,status,final_grade",
                                   '3,6,10,2024-01-02,active,""'],
    }
    rows = [(sf, i + 1, t, rec) for (t, sf), recs in files.items() for i, rec in enumerate(recs)]
    recs = spark.createDataFrame(rows, S.CSV_RECORDS)
    res = V.load_csv_files(a, recs)
    got = {r.source_file: (r.loaded, r.first_bad_record) for r in res.files.collect()}
    assert got == {
        "t1.csv": (True, None), "t2.csv": (False, 2), "t3.csv": (True, None), "t4.csv": (False, 2),
        "c1.csv": (True, None), "c2.csv": (False, 2), "c3.csv": (False, 2),
        "s1.csv": (True, None), "s2.csv": (False, 2), "s3.csv": (False, 2),
        "e1.csv": (False, 3), "e2.csv": (False, 2),
    }
    assert got == {r[0]: (r[3], r[4]) for r in sequential_load({t: [] for t in S.TABLES}, rows)}
    c = {r.id: r for r in res.academy.course.collect()}
    assert c[10].credits == 3 and c[10].description == "multi\nline"
    t = {r.id: r.bio for r in res.academy.teacher.collect()}
    assert t[1] == 'Says "hi", twice'


def test_credit_defaults(spark):
    rows = [
        ("a.csv", 1, "course", "id,title,description,level,start_date,end_date,teacher_id"),
        ("a.csv", 2, "course", "1,T #1,,Beginner,,,1"),
        ("b.csv", 1, "course", "id,title,description,level,credits,start_date,end_date,teacher_id"),
        ("b.csv", 2, "course", "2,T #2,,Beginner,,,,1"),
        ("b.csv", 3, "course", "3,T #3,,Beginner,5,,,1"),
        ("b.csv", 4, "course", "x,T #4,,Beginner,5,,,1"),
    ]
    got = sorted(tuple(r) for r in V.apply_credit_defaults(spark.createDataFrame(rows, S.CSV_RECORDS)).collect())
    assert got == [("a.csv", 2, 1, 3), ("b.csv", 2, 2, None), ("b.csv", 3, 3, 5)]


def test_export_round_trip_keeps_nulls_quotes_and_spaces(spark, tmp_path):
    a = _empty_academy(spark).with_tables(
        teacher=spark.createDataFrame(
            [(1, " Åsa", "O'Neill ", "a@x.edu", None), (2, "Zoë", "Nguyễn", "b@x.edu", ""),
             (3, 'Q"x', "a,b", "c@x.edu", "line\nbreak"), (3, 'Q"x', "a,b", "c@x.edu", "line\nbreak")],
            S.nullable_schema(S.TEACHER),
        )
    )
    counts = {r.table_name: r.rows_written for r in V.export_academy_csv(a, str(tmp_path / "x")).collect()}
    assert counts == {"teacher": 4, "student": 0, "course": 0, "enrollment": 0}
    back = sorted(tuple(r) for r in V.read_csv(spark, str(tmp_path / "x" / "teacher"), "teacher").collect())
    assert back == sorted(tuple(r) for r in a.teacher.collect())


def test_export_of_stored_tables_round_trips(spark, sf001, tmp_path):
    a = read_academy(spark, sf001)
    out = str(tmp_path / "e")
    counts = {r.table_name: r.rows_written for r in jobs.export_academy_csv(spark, sf001, out).collect()}
    for name in S.TABLES:
        assert counts[name] == a.table(name).count()
        back = V.read_csv(spark, f"{out}/{name}", name)
        assert back.exceptAll(a.table(name)).count() == 0
        assert a.table(name).exceptAll(back).count() == 0


def test_catalog_tables(spark, tmp_path):
    got = rows_of(C.create_academy_tables(spark, "academy_test", str(tmp_path / "db")))
    again = rows_of(C.create_academy_tables(spark, "academy_test", str(tmp_path / "db")))
    assert got == again and len(got) == 24
    import duckdb

    assert got == duck_rows(duckdb.connect(), C.CREATE_ACADEMY_TABLES_SQL)
    spark.sql("INSERT INTO academy_test.course (id, title, level, teacher_id) VALUES (1, 'T', 'Beginner', 1)")
    assert spark.table("academy_test.course").collect()[0].credits == 3
    assert spark.table("academy_test.teacher").count() == 0


@pytest.mark.parametrize(
    "job,sql", [(jobs.table_counts, Q.TABLE_COUNTS_SQL), (jobs.id_high_water_marks, Q.ID_HIGH_WATER_MARKS_SQL),
                (jobs.run_sql, Q.RUN_SQL_SQL)],
)
def test_table_checks_match_oracle(spark, sf001, duck, job, sql):
    assert_same(rows_of(job(spark, sf001)), duck_rows(duck, sql), ordered=False)


def test_export_quotes_what_needs_quotes(spark, tmp_path):
    import glob

    t = spark.createDataFrame(
        [(1, " lead", "trail ", "a@x.edu", None), (2, "Zoë", 'Q"x', "b,c@x.edu", "")],
        S.nullable_schema(S.TEACHER),
    )
    V.write_csv(t.coalesce(1), str(tmp_path / "t"), "teacher")
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(str(tmp_path / "t" / "part-*"))))
    assert text == (
        "id,first_name,last_name,email,bio\n"
        '1," lead","trail ",a@x.edu,\n'
        '2,Zoë,"Q""x","b,c@x.edu",""\n'
    )


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    """Made-up bios with line breaks, quotes and blank lines, cut anywhere into chunks of 150 bytes."""
    bios = [None, "", "plain", 'a "quoted"\nword, and\n\nmore', "\n", '"\n"', "x" * 400 + "\n" + "y" * 400, "ends\r\nso"]
    rows = [(i, "Åsa", "Berg", f"t{i}@x.edu", bios[i % len(bios)]) for i in range(60)]
    t = spark.createDataFrame(rows, S.nullable_schema(S.TEACHER))
    V.write_csv(t.coalesce(1), str(tmp_path / "t"), "teacher")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    try:
        assert spark.read.text(str(tmp_path / "t")).select("_metadata.file_block_start").distinct().count() > 20
        got = V.read_csv(spark, str(tmp_path / "t"), "teacher").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, got)) == rows


def test_malformed_csv_record_fails_the_read(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,first_name,last_name,email,bio\r\n1,Ada,Berg,a@x.edu,\r\n\r\nx,Bo,Lind,b@x.edu,\r\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        V.read_csv(spark, str(tmp_path / "t.csv"), "teacher").collect()


def test_load_csv_folder_all_or_nothing(spark, tmp_path):
    a = _empty_academy(spark).with_tables(
        teacher=spark.createDataFrame([(1, "Ada", "Berg", "ada@x.edu", None)], S.nullable_schema(S.TEACHER))
    )
    good = spark.createDataFrame(
        [(10, "Python #10", None, "Beginner", 3, None, None, 1)], S.nullable_schema(S.COURSE)
    )
    bad = spark.createDataFrame(
        [(11, "SQL #11", None, "Expert", 3, None, None, 1), (12, "SQL #12", None, "Beginner", 3, None, None, 9),
         (12, "SQL #12", None, "Beginner", 3, None, None, 1)],
        S.nullable_schema(S.COURSE),
    )
    V.write_csv(good, str(tmp_path / "good"), "course")
    V.write_csv(bad, str(tmp_path / "bad"), "course")
    ok = V.load_csv_file(a, "course", str(tmp_path / "good"))
    assert ok.loaded and [r.id for r in ok.academy.course.collect()] == [10]
    failed = V.load_csv_file(ok.academy, "course", str(tmp_path / "bad"))
    assert not failed.loaded and failed.academy.course.count() == 1
    assert {tuple(r) for r in failed.problems.collect()} == {
        ("chk_course_level", 11), ("duplicate_id", 12), ("missing_teacher", 12)
    }


def test_load_writes_only_the_rows_that_tables_gain(spark, sf0001, tmp_path):
    out = str(tmp_path / "load")
    files = jobs.load_csv_files(spark, sf0001, out).collect()
    gained = {t: sum(f.data_records for f in files if f.loaded and f.target_table == t) for t in S.TABLES}
    counts = {r.table_name: r.row_count for r in spark.read.parquet(f"{out}/table_counts.parquet").collect()}
    for name in S.TABLES:
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == gained[name]
        assert counts[name] == read_academy(spark, sf0001).table(name).count() + gained[name]


def test_empty_table_is_exported_with_its_header(spark, tmp_path):
    none = spark.createDataFrame([], S.nullable_schema(S.TEACHER))
    assert V.write_csv(none, str(tmp_path / "t"), "teacher") == 0
    assert spark.read.text(str(tmp_path / "t")).collect() == [("id,first_name,last_name,email,bio",)]
    assert V.read_csv(spark, str(tmp_path / "t"), "teacher").count() == 0


def test_caller_sql_leaves_the_callers_views_alone(spark, sf0001):
    spark.range(3).createOrReplaceTempView("student")
    try:
        counted = Q.run_sql(read_academy(spark, sf0001), "SELECT count(email) AS n FROM student")
        again = Q.run_sql(read_academy(spark, sf0001), "SELECT count(email) AS n FROM student")
        assert counted.first().n == again.first().n > 3
        assert spark.table("student").count() == 3
        assert "course" not in {t.name for t in spark.catalog.listTables() if t.isTemporary}
        with pytest.raises(Exception):
            Q.run_sql(read_academy(spark, sf0001), "SELECT nothing FROM student")
        assert spark.table("student").count() == 3
    finally:
        spark.catalog.dropTempView("student")


def test_conflicts_are_settled_in_file_order(spark):
    """Chains of shared keys among made-up files, against one decision at a time."""
    import random

    from lectern.sources.csv_files import resolve_file_conflicts

    draw = random.Random(3)
    chain = {f"c{i:02}": {i, i + 1} for i in range(12)}
    files = chain | {f"f{i:02}": {100 + draw.randint(0, 40) for _ in range(draw.randint(0, 5))} for i in range(40)}
    want, held = {}, set()
    for name in sorted(files):
        want[name] = held.isdisjoint(files[name])
        held |= files[name] if want[name] else set()
    keys = [(name, "id", str(k)) for name, ks in [*files.items(), ("not a candidate", {0, 3})] for k in ks]
    got = resolve_file_conflicts(
        spark.createDataFrame([(name,) for name in files], "source_file string"),
        spark.createDataFrame(keys, "source_file string, kind string, key string"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(want.items())
    assert not all(want.values()) and got.count() == len(files)
