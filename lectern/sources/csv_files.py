"""CSV import and export of the academy tables.

Import files arrive as rows of ``csv_records`` (source_file, record_no,
target_table, record): one row per CSV record, record 1 being the header.
Records are parsed by Spark's own CSV parser (``from_csv``), so quoting,
doubled quotes, commas and line breaks inside quoted fields follow the CSV
rules, and nothing is inferred: every field is read as text and cast with the
table schema.  An unquoted empty field is null; a quoted empty field is an
empty string.

Files load all or nothing, parents first (teacher, course, student,
enrollment), then in ``source_file`` order.  A file's fate can depend on
earlier files (an id or email taken by an earlier loaded file, a parent row
that an earlier file supplies).  Parents always come from tables that are
decided earlier; conflicts between files of one table are resolved in rounds:
a file loads when it is the first remaining holder of each of its keys,
and is rejected when an earlier loaded file holds one of them.  Each round is
a distributed join and aggregation, and every round decides at least the
earliest undecided file, so the loop ends; with few conflicts it takes one
or two rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern import schema as S
from lectern.academy import Academy, checkpoint_base
from lectern.operators.integrity import flag_rules, row_rule_flags
from lectern.operators.keys import stored_ids, stored_texts

# Marks an unquoted empty field while parsing; it cannot occur in CSV text.
_NULL_MARK = "\u0000"

CSV_READ_OPTIONS = {
    "escape": '"',
    "nullValue": _NULL_MARK,
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
}

_PARSE_OPTIONS = {
    "escape": '"',
    "nullValue": _NULL_MARK,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Parent tables of each table's reference columns.
PARENTS = {
    "course": [("teacher_id", "teacher")],
    "enrollment": [("student_id", "student"), ("course_id", "course")],
}

# Tables whose email must be unique.
EMAIL_TABLES = ("student", "teacher")


# ---------------------------------------------------------------------------
# Whole-table CSV files


def csv_field(c: str, dtype: T.DataType) -> Column:
    """One CSV field of column ``c``.

    A null is an unquoted empty field.  A string that is empty or holds a
    comma, quote, line break or leading or trailing white space is quoted,
    with inner quotes doubled; every other value is written as it is.  Dates
    are ISO.
    """
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        needs_quotes = (col == "") | col.rlike('[,"\\r\\n]') | col.rlike("^\\s|\\s$")
        quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
        return F.when(col.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(col)
    return F.coalesce(col.cast("string"), F.lit(""))


# The lower bits of ``monotonically_increasing_id`` number the rows within a partition.
_ROW_BITS = (1 << 33) - 1


def write_csv(df: DataFrame, path: str, table: str) -> int:
    """Write ``df`` as UTF-8 CSV in the table's column order, a header on
    top of every part file with rows, and return the number of rows written.

    Lines are built with column expressions (:func:`csv_field`), so nulls and
    empty strings stay distinct and no value is trimmed or changed.  The first
    line of each partition brings the header with it.  The rows are counted
    while they are written; an empty table gets a file with only the header.
    """
    fields = S.TABLES[table].fields
    header = F.lit(",".join(f.name for f in fields))
    line = F.concat_ws(",", *[csv_field(f.name, f.dataType) for f in fields])
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)) == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    written = Observation()
    lines.observe(written, F.count(F.lit(1)).alias("rows")).write.text(path)
    rows = written.get["rows"]
    if not rows:
        df.sparkSession.range(1).select(header.alias("value")).write.mode("append").text(path)
    return rows


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files without their headers (``record``), where quoted fields may hold line breaks.

    Each file is read in chunks, by as many tasks. A line break ends a record
    if an even number of quotes stands before it in the file, so each chunk's
    count of quotes tells where records begin in the next one. Only records of
    several lines are put together by a shuffle. Blank lines between records
    are skipped, and a carriage return before a line feed belongs to the break.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    earlier = Window.partitionBy("file", "chunk").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("before", F.sum("quotes").over(earlier))
    header = (F.col("chunk") == 0) & F.col("before").isNull()
    lines = lines.withColumn("header", header).withColumn("odd", F.coalesce("before", F.lit(0)) % 2)

    # One row per chunk: whether it begins inside quotes, and the last record begun before it.
    chunks = lines.groupBy("file", "chunk").agg(
        F.sum("quotes").alias("quotes"), *(F.max(F.when(F.col("odd") == odd, F.col("line"))).alias(f"last_{odd}") for odd in (0, 1))
    )
    previous = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("inside", F.coalesce(F.sum("quotes").over(previous), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    chunks = chunks.select("file", "chunk", "inside", F.last(begun, ignorenulls=True).over(previous).alias("begun"))

    begins = F.col("odd") == F.col("inside")
    lines = lines.join(chunks, ["file", "chunk"]).filter(~F.col("header")).withColumn("begins", begins)
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    so_far = Window.partitionBy("file", "chunk").orderBy("line")
    first = F.coalesce(F.last(F.when(F.col("begins"), F.col("line")), ignorenulls=True).over(so_far), "begun")
    parts = F.array_sort(F.collect_list(F.struct("chunk", "line", "value")))
    joined = (
        lines.withColumn("first", first)
        .filter(~whole)
        .groupBy("file", "first")
        .agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("record"))
    )
    records = lines.filter(whole).select(F.col("value").alias("record")).unionByName(joined.select("record"))
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).filter(F.col("record") != "")


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with the table schema; a malformed record is an error."""
    schema = S.nullable_schema(S.TABLES[table])
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return csv_records(spark, path).select(F.from_csv("record", ddl, CSV_READ_OPTIONS).alias("row")).select("row.*")


def export_academy_csv(a: Academy, folder: str) -> DataFrame:
    """Write the four tables as CSV folders and report the rows written to each."""
    counts = [(name, write_csv(df, f"{folder.rstrip('/')}/{name}", name)) for name, df in a.items()]
    return a.teacher.sparkSession.createDataFrame(counts, "table_name string, rows_written bigint")


# ---------------------------------------------------------------------------
# Parsing CSV records


def header_variants(table: str) -> list[list[str]]:
    """Accepted header column lists: the schema order, and for course also
    the schema without credits (then credits is 3)."""
    cols = [f.name for f in S.TABLES[table].fields]
    out = [cols]
    if table == "course":
        out.append([c for c in cols if c != "credits"])
    return out


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return raw.try_cast("bigint")
    if isinstance(dtype, T.IntegerType):
        return raw.try_cast("int")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(raw, "yyyy-MM-dd")
    return raw


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """Data records of ``table``'s files, parsed with its schema.

    Returns source_file, record_no, the typed columns, ``credits_given`` (for
    course: whether the header has credits), and ``parse_bad``: a wrong field
    count, a broken quote, or an integer or date that does not parse.  Files
    whose header matches no accepted column list are reported with
    ``header_bad`` and no data records.
    """
    recs = records.filter(F.col("target_table") == table)
    headers = recs.filter(F.col("record_no") == 1).select(
        "source_file", F.col("record").alias("_header")
    )
    body = recs.filter(F.col("record_no") > 1).join(headers, "source_file", "left")
    fields = {f.name: f.dataType for f in S.TABLES[table].fields}
    parts = []
    for cols in header_variants(table):
        text_schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in cols] + [T.StructField("_corrupt", T.StringType())]
        )
        p = body.filter(F.col("_header") == ",".join(cols)).withColumn(
            "_p", F.from_csv("record", text_schema.simpleString(), _PARSE_OPTIONS)
        )
        bad = F.col("_p._corrupt").isNotNull()
        typed = []
        for name, dtype in fields.items():
            if name in cols:
                raw = F.col(f"_p.{name}")
                val = _typed(raw, dtype)
                if not isinstance(dtype, T.StringType):
                    bad = bad | (raw.isNotNull() & val.isNull())
                typed.append(val.alias(name))
            else:
                typed.append(F.lit(S.DEFAULT_CREDITS).cast("int").alias(name))
        parts.append(
            p.select(
                "source_file",
                "record_no",
                *typed,
                F.lit("credits" in cols).alias("credits_given"),
                bad.alias("parse_bad"),
            )
        )
    return reduce(lambda x, y: x.unionByName(y), parts)


def file_headers(records: DataFrame, table: str) -> DataFrame:
    """Per file of ``table``: source_file, data_records and header_bad."""
    recs = records.filter(F.col("target_table") == table)
    accepted = [",".join(c) for c in header_variants(table)]
    return recs.groupBy("source_file").agg(
        F.sum((F.col("record_no") > 1).cast("long")).alias("data_records"),
        F.max(F.when(F.col("record_no") == 1, ~F.col("record").isin(accepted))).alias("header_bad"),
    ).select(
        "source_file",
        F.coalesce("data_records", F.lit(0)).cast("bigint").alias("data_records"),
        F.coalesce("header_bad", F.lit(True)).alias("header_bad"),
    )


def apply_credit_defaults(records: DataFrame) -> DataFrame:
    """Credits of parsed course records: 3 where the header has no credits
    column; otherwise the value given, an unquoted empty field staying null."""
    return (
        parse_records(records, "course")
        .filter(~F.col("parse_bad"))
        .select("source_file", "record_no", "id", "credits")
    )


# ---------------------------------------------------------------------------
# Loading files


def _rule_bad(table: str) -> Column:
    """True when a parsed row breaks a not-null, length or value rule."""
    flags = [F.coalesce(p, F.lit(False)) for p in row_rule_flags(table).values()]
    return reduce(lambda x, y: x | y, flags)


def _keys(rows: DataFrame, table: str) -> DataFrame:
    """(source_file, record_no, kind, key) for each id and, where unique, email."""
    parts = [
        rows.filter(F.col("id").isNotNull()).select(
            "source_file", "record_no", F.lit("id").alias("kind"), F.col("id").cast("string").alias("key")
        )
    ]
    if table in EMAIL_TABLES:
        parts.append(
            rows.filter(F.col("email").isNotNull()).select(
                "source_file", "record_no", F.lit("email").alias("kind"), F.col("email").alias("key")
            )
        )
    return reduce(lambda x, y: x.unionByName(y), parts)


def _stored_keys(stored: DataFrame, table: str, wanted: DataFrame) -> DataFrame:
    """Stored (kind, key) pairs that also occur in ``wanted``."""
    ids = wanted.filter("kind = 'id'").select(F.col("key").cast("bigint").alias("id"))
    parts = [stored_ids(ids, stored.select("id")).select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("key"))]
    if table in EMAIL_TABLES:
        emails = wanted.filter("kind = 'email'").select(F.col("key").alias("email"))
        parts.append(stored_texts(emails, stored.select("email")).select(F.lit("email").alias("kind"), F.col("email").alias("key")))
    return reduce(lambda x, y: x.unionByName(y), parts)


def resolve_file_conflicts(candidates: DataFrame, keys: DataFrame) -> DataFrame:
    """Decide which candidate files load, in ``source_file`` order.

    ``candidates`` holds the files that pass on their own; ``keys`` holds
    (source_file, kind, key) of their records.  A file loads unless an
    earlier loaded file holds one of its keys.  Returns (source_file, loaded).
    """
    spark = candidates.sparkSession
    checkpoint_base(spark)
    all_keys = keys.join(candidates, "source_file", "left_semi").select("source_file", "kind", "key").distinct()
    # Only keys held by two or more candidate files can decide anything;
    # files without such a key load at once.
    contested = (
        all_keys.groupBy("kind", "key")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .filter(F.col("_holders") > 1)
        .select("kind", "key")
    )
    file_keys = all_keys.join(contested, ["kind", "key"], "left_semi").checkpoint()
    outcomes = [candidates.join(file_keys, "source_file", "left_anti").select("source_file", F.lit(True).alias("loaded"))]
    # Only undecided files stay in ``file_keys``.  In each round those load that
    # hold each of their keys first; others with a key of theirs do not.
    while not file_keys.isEmpty():
        first = file_keys.groupBy("kind", "key").agg(F.min("source_file").alias("first"))
        loads = (
            file_keys.join(first, ["kind", "key"])
            .groupBy("source_file")
            .agg(F.bool_and(F.col("first") == F.col("source_file")).alias("loaded"))
            .filter("loaded")
        )
        taken = file_keys.join(loads, "source_file").select("kind", "key", F.col("source_file").alias("by"))
        decided = (
            file_keys.join(taken, ["kind", "key"])
            .groupBy("source_file")
            .agg(F.bool_and(F.col("by") == F.col("source_file")).alias("loaded"))
            .checkpoint()
        )
        outcomes.append(decided)
        file_keys = file_keys.join(decided, "source_file", "left_anti").checkpoint()
    return reduce(lambda x, y: x.unionByName(y), outcomes)


@dataclass(frozen=True)
class CsvLoad:
    """Per-file outcome and the tables after the load."""

    files: DataFrame
    academy: Academy
    added: dict

    def table_counts(self) -> DataFrame:
        from lectern.sources.sql import table_counts

        return table_counts(self.academy)

    def high_water_marks(self) -> DataFrame:
        from lectern.sources.sql import id_high_water_marks

        return id_high_water_marks(self.academy)


def load_csv_files(a: Academy, records: DataFrame) -> CsvLoad:
    """Load CSV import files into the four tables, each file all or nothing.

    A file fails on a header naming other columns, a record with the wrong
    field count, an integer or date that does not parse, a not-null, length
    or value rule broken, an id or email (case-sensitive) already in the
    table, in an earlier loaded file or in an earlier record, or a parent id
    found neither in the parent table nor in an earlier loaded file.
    ``first_bad_record`` is the first such record of a failed file.
    """
    tables = {name: a.table(name) for name in S.TABLES}
    added: dict[str, DataFrame] = {}
    reports = []
    for table in S.TABLES:  # parents first
        own = records.filter(F.col("target_table") == table).dropDuplicates(["source_file", "record_no"])
        rows = parse_records(own, table)
        heads = file_headers(own, table)
        bad = F.col("parse_bad") | _rule_bad(table)
        # Parse once: every later step reads the materialised rows.
        rows = rows.withColumn("_bad", bad).checkpoint()
        keys = _keys(rows.filter(~F.col("parse_bad")), table)
        stored = _stored_keys(tables[table], table, keys).withColumn("_stored", F.lit(True))
        first_in_file = keys.groupBy("source_file", "kind", "key").agg(F.min("record_no").alias("_first"))
        key_bad = (
            keys.join(stored, ["kind", "key"], "left")
            .join(first_in_file, ["source_file", "kind", "key"])
            .filter(F.col("_stored").isNotNull() | (F.col("record_no") > F.col("_first")))
            .select("source_file", "record_no")
        )
        parent_bad = []
        for col, parent in PARENTS.get(table, []):
            refs = rows.filter(F.col(col).isNotNull() & ~F.col("parse_bad")).select("source_file", "record_no", col)
            parent_ids = stored_ids(refs.select(col), tables[parent].select("id"))
            parent_bad.append(
                refs
                .join(parent_ids, col, "left_anti")
                .select("source_file", "record_no")
            )
        own_bad = reduce(
            lambda x, y: x.unionByName(y),
            [rows.filter("_bad").select("source_file", "record_no"), key_bad, *parent_bad],
        )
        own_first = own_bad.groupBy("source_file").agg(F.min("record_no").alias("_own_bad"))
        files = heads.join(own_first, "source_file", "left").checkpoint()
        candidates = files.filter(~F.col("header_bad") & F.col("_own_bad").isNull()).select("source_file")
        decided = resolve_file_conflicts(candidates, keys)
        loaded_files = decided.filter("loaded").select("source_file")
        loaded_first = (
            keys.join(loaded_files, "source_file", "left_semi")
            .groupBy("kind", "key")
            .agg(F.min("source_file").alias("_owner"))
        )
        taken_bad = (
            keys.join(loaded_first, ["kind", "key"])
            .filter(F.col("_owner") < F.col("source_file"))
            .groupBy("source_file")
            .agg(F.min("record_no").alias("_taken_bad"))
        )
        report = (
            files.join(decided, "source_file", "left")
            .join(taken_bad, "source_file", "left")
            .select(
                "source_file",
                F.lit(table).alias("target_table"),
                "data_records",
                F.coalesce("loaded", F.lit(False)).alias("loaded"),
                F.when(
                    ~F.coalesce("loaded", F.lit(False)),
                    F.when(F.col("header_bad"), F.lit(1).cast("bigint")).otherwise(
                        F.least("_own_bad", "_taken_bad")
                    ),
                ).alias("first_bad_record"),
            )
        ).checkpoint()
        reports.append(report)
        new_rows = rows.join(report.filter("loaded").select("source_file"), "source_file", "left_semi")
        cols = [f.name for f in S.TABLES[table].fields]
        added[table] = new_rows.select(*cols)
        tables[table] = tables[table].unionByName(added[table])
    files_out = reduce(lambda x, y: x.unionByName(y), reports)
    return CsvLoad(files=files_out, academy=Academy(**tables), added=added)


# ---------------------------------------------------------------------------
# Loading a CSV folder


@dataclass(frozen=True)
class CsvFileLoad:
    """Outcome of loading one CSV folder: the tables and the problems found."""

    academy: Academy
    problems: DataFrame
    loaded: bool


def load_csv_file(a: Academy, table: str, path: str) -> CsvFileLoad:
    """Bulk-load a CSV folder written in ``table``'s layout, all or nothing.

    Every field is read with the table schema and a malformed row fails the
    read (FAILFAST).  The rows are then checked as :func:`load_csv_files`
    checks a file: row rules, ids (and emails) already stored or repeated in
    the folder, and parent ids missing from the parent tables.  ``problems``
    lists (rule, id) pairs; the tables grow only when there is none.
    """
    rows = read_csv(a.teacher.sparkSession, path, table).checkpoint()
    parts = [flag_rules(rows, table, row_rule_flags(table)).select("rule", "id")]
    key_cols = ["id"] + (["email"] if table in EMAIL_TABLES else [])
    for key in key_cols:
        keyed = rows.filter(F.col(key).isNotNull())
        stored = a.table(table).select(key).join(keyed.select(key).distinct(), key, "left_semi").distinct()
        repeated = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(key)
        taken = stored.unionByName(repeated).distinct()
        parts.append(keyed.join(taken, key, "left_semi").select(F.lit(f"duplicate_{key}").alias("rule"), "id"))
    for col, parent in PARENTS.get(table, []):
        refs = rows.filter(F.col(col).isNotNull()).select("id", col)
        found = a.table(parent).select(F.col("id").alias(col)).join(refs.select(col).distinct(), col, "left_semi").distinct()
        parts.append(refs.join(found, col, "left_anti").select(F.lit(f"missing_{parent}").alias("rule"), "id"))
    problems = reduce(lambda x, y: x.unionByName(y), parts).distinct().checkpoint()
    ok = problems.limit(1).count() == 0
    academy = a.with_tables(**{table: a.table(table).unionByName(rows)}) if ok else a
    return CsvFileLoad(academy=academy, problems=problems, loaded=ok)
