"""The schema's constraints as data-quality jobs.

Parquet tables enforce no keys, checks or NOT NULL, so each constraint is a
job that returns its violations.  Every check reads each table once and emits
only violating rows, so the shuffles that follow (``distinct``, group counts)
carry violations, not tables.

* Ids are nearly all distinct, so they are counted after the shuffle, in tasks
  of a bounded number of rows.
* Emails and references are grouped with partial aggregation, so a key held by
  a third of all rows costs one row per task.
* Foreign keys are one aggregation over references and parent ids together.
* Shared emails and missing parents are written down first.  As long as they
  are few, the rows that hold them are found without shuffling or sorting
  their table.

Rule names follow the DDL's constraint names where it has one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import Academy, checkpointed, dealt
from lectern.operators.keys import missing_ids

# Foreign keys as (child table, column, parent table, rule).
FOREIGN_KEYS = [
    ("course", "teacher_id", "teacher", "fk_course_teacher"),
    ("enrollment", "student_id", "student", "fk_enrollment_student"),
    ("enrollment", "course_id", "course", "fk_enrollment_course"),
]

# Faulty keys that are broadcast to find their rows; more are joined by shuffling.
FEW_KEYS = 500_000

CHECK_RULES = [
    ("student", "chk_student_registration_date"),
    ("course", "chk_course_level"),
    ("course", "chk_course_dates"),
    ("course", "chk_course_credits"),
    ("enrollment", "chk_enrollment_status"),
    ("enrollment", "chk_enrollment_grade"),
]


def check_predicates() -> dict[str, Column]:
    """Each CHECK as a predicate that is true when a row breaks it; null passes."""
    return {
        "chk_student_registration_date": F.col("registration_date")
        < F.lit(S.MIN_REGISTRATION_DATE).cast("date"),
        "chk_course_level": ~F.col("level").isin(S.LEVELS),
        "chk_course_dates": F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") < F.col("start_date")),
        "chk_course_credits": F.col("credits") <= F.lit(0),
        "chk_enrollment_status": ~F.col("status").isin(S.STATUSES),
        "chk_enrollment_grade": ~F.col("final_grade").isin(S.GRADES),
    }


def rule_catalog() -> list[tuple[str, str]]:
    """Every (table_name, rule) the checks can emit: 44 rules."""
    out: list[tuple[str, str]] = []
    for t in S.REPORT_ORDER:
        out += [(t, f"not_null:{c}") for c in S.required_columns(t)]
    for t in S.REPORT_ORDER:
        out += [(t, f"length:{c}") for c in S.MAX_LENGTHS[t]]
    out += [(t, "primary_key") for t in S.REPORT_ORDER]
    out += [("student", "unique_email"), ("teacher", "unique_email")]
    out += [(child, rule) for child, _, _, rule in FOREIGN_KEYS]
    out += CHECK_RULES
    return out


def flag_rules(df: DataFrame, table: str, flags: dict[str, Column]) -> DataFrame:
    """Distinct (table_name, rule, id) for every row where a flag is true."""
    any_flag = reduce(lambda x, y: x | y, [F.coalesce(p, F.lit(False)) for p in flags.values()])
    rules = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(r)) for r, p in flags.items()])
    return (
        df.filter(any_flag)
        .select(F.lit(table).alias("table_name"), F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "id")
        .distinct()
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), parts)


def check_not_null(a: Academy) -> DataFrame:
    """Rows leaving a required column null; one row per (table, rule, id)."""
    return _union(
        [
            flag_rules(
                a.table(t), t, {f"not_null:{c}": F.col(c).isNull() for c in S.required_columns(t)}
            )
            for t in S.REPORT_ORDER
        ]
    )


def check_lengths(a: Academy) -> DataFrame:
    """Strings longer than their declared maximum, counted in characters."""
    return _union(
        [
            flag_rules(
                a.table(t), t, {f"length:{c}": F.length(c) > F.lit(n) for c, n in S.MAX_LENGTHS[t].items()}
            )
            for t in S.REPORT_ORDER
        ]
    )


def check_primary_keys(a: Academy) -> DataFrame:
    """Non-null ids held by two or more stored rows, with the number of rows."""
    parts = []
    for t in S.REPORT_ORDER:
        ids = a.table(t).select("id")
        rows = dealt(ids.filter(F.col("id").isNotNull()), ids.count(), "id").groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(rows.filter(F.col("rows") > 1).select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"), "id", "rows"))
    return _union(parts)


def _rows_with(faults: DataFrame, parts: list[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Rows whose key is among the faults (rule_no, key).

    Each part is a table, a rule, the key's name in the result and the table's
    rows (id, key); rule_no is its place in the list.
    """
    faults = checkpointed(faults)
    few = faults.count() <= FEW_KEYS
    found = []
    for i, (table, rule, name, rows) in enumerate(parts):
        keys = faults.filter(F.col("rule_no") == i).select("key")
        hit = rows.join(F.broadcast(keys) if few else keys, "key", "left_semi").distinct()
        found.append(hit.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "id", F.col("key").alias(name)))
    return _union(found)


def check_unique_emails(a: Academy) -> DataFrame:
    """Student and teacher rows whose exact email is held by another id too."""
    faults, parts = [], []
    for i, t in enumerate(("student", "teacher")):
        rows = a.table(t).filter(F.col("email").isNotNull()).select("id", F.col("email").alias("key"))
        holders = rows.groupBy("key").agg(
            F.min("id").alias("least"), F.max("id").alias("most"), F.max(F.col("id").isNull()).alias("nameless")
        )
        faults.append(holders.filter("least < most OR (nameless AND least IS NOT NULL)").select(F.lit(i).alias("rule_no"), "key"))
        parts.append((t, "unique_email", "email", rows))
    return _rows_with(_union(faults), parts)


def check_foreign_keys(a: Academy) -> DataFrame:
    """Child rows whose non-null reference has no parent row.

    A parent that many rows name costs one row per task.
    """
    faults, parts = [], []
    for i, (child, col, parent, rule) in enumerate(FOREIGN_KEYS):
        rows = a.table(child).filter(F.col(col).isNotNull()).select("id", F.col(col).alias("key"))
        missing = missing_ids(rows.select("key"), a.table(parent).select(F.col("id").alias("key")))
        faults.append(missing.select(F.lit(i).alias("rule_no"), "key"))
        parts.append((child, rule, "missing_id", rows))
    return _rows_with(_union(faults), parts)


def check_rules(a: Academy) -> DataFrame:
    """Rows breaking one of the six value checks."""
    preds = check_predicates()
    by_table: dict[str, dict[str, Column]] = {}
    for t, r in CHECK_RULES:
        by_table.setdefault(t, {})[r] = preds[r]
    return _union([flag_rules(a.table(t), t, flags) for t, flags in by_table.items()])


def row_rule_flags(table: str) -> dict[str, Column]:
    """Every rule a single row can break (not-null, length and value checks)."""
    flags = {f"not_null:{c}": F.col(c).isNull() for c in S.required_columns(table)}
    flags.update({f"length:{c}": F.length(c) > F.lit(n) for c, n in S.MAX_LENGTHS[table].items()})
    preds = check_predicates()
    flags.update({r: preds[r] for t, r in CHECK_RULES if t == table})
    return flags


def all_violations(a: Academy) -> DataFrame:
    """(table_name, rule, id) over every check.

    The row-level rules of a table are evaluated in one scan of it; keys,
    emails and references need their own shuffles.
    """
    cols = ["table_name", "rule", "id"]
    return _union(
        [
            *[flag_rules(a.table(t), t, row_rule_flags(t)) for t in S.REPORT_ORDER],
            check_primary_keys(a).select(*cols),
            check_unique_emails(a).select(*cols),
            check_foreign_keys(a).select(*cols),
        ]
    ).distinct()


def integrity_summary(a: Academy) -> DataFrame:
    """Distinct violating ids per (table, rule), all 44 rules listed, 0 if none."""
    spark: SparkSession = a.teacher.sparkSession
    catalog = spark.createDataFrame(
        [(i, t, r) for i, (t, r) in enumerate(rule_catalog())],
        "rule_no int, table_name string, rule string",
    )
    counts = all_violations(a).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n"))
    return (
        catalog.join(counts, ["table_name", "rule"], "left")
        .orderBy("rule_no")
        .select("table_name", "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("violating_ids"))
    )


@dataclass(frozen=True)
class Quarantine:
    """Result of splitting the tables into clean and quarantined rows."""

    report: DataFrame
    clean: Academy
    quarantined: dict[str, DataFrame]


def quarantine_invalid_rows(a: Academy) -> Quarantine:
    """Split each table into clean rows and rows that break any rule.

    A row is quarantined when its (table, id) appears in any check's output;
    all rows sharing a flagged id go together, and foreign keys are judged
    against the stored parents.  ``report`` has one row per quarantined
    (table_name, id) with the number of stored rows and the sorted rules.
    """
    flagged = checkpointed(
        all_violations(a).groupBy("table_name", "id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    )
    few = flagged.count() <= FEW_KEYS
    clean: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    reports = []
    for t in S.REPORT_ORDER:
        table = a.table(t)
        ids = flagged.filter(F.col("table_name") == t).select(F.col("id").alias("flag_id"), "rules")
        # Rows without an id always break a rule.  However many there are,
        # they stay where they are and only learn the rules, held in one row.
        their_rules = ids.filter(F.col("flag_id").isNull()).select("rules").scalar()
        nameless = table.filter(F.col("id").isNull()).select("*", F.col("id").alias("flag_id"), their_rules.alias("rules"))
        known = table.filter(F.col("id").isNotNull())
        ids = F.broadcast(ids) if few else ids
        hit = known.join(ids, known["id"] == ids["flag_id"], "inner").unionByName(nameless)
        quarantined[t] = hit.drop("flag_id")
        clean[t] = known.join(ids, known["id"] == ids["flag_id"], "left_anti")
        reports.append(
            hit.groupBy("flag_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("rules").alias("rules"))
            .select(F.lit(t).alias("table_name"), F.col("flag_id").alias("id"), "rows", "rules")
        )
    return Quarantine(report=_union(reports), clean=Academy(**clean), quarantined=quarantined)


# ---------------------------------------------------------------------------
# DuckDB statements of what the checks return.

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'teacher' AS table_name, 'not_null:id' AS rule, id FROM teacher WHERE id IS NULL
  UNION ALL SELECT 'teacher', 'not_null:first_name', id FROM teacher WHERE first_name IS NULL
  UNION ALL SELECT 'teacher', 'not_null:last_name', id FROM teacher WHERE last_name IS NULL
  UNION ALL SELECT 'teacher', 'not_null:email', id FROM teacher WHERE email IS NULL
  UNION ALL SELECT 'student', 'not_null:id', id FROM student WHERE id IS NULL
  UNION ALL SELECT 'student', 'not_null:first_name', id FROM student WHERE first_name IS NULL
  UNION ALL SELECT 'student', 'not_null:last_name', id FROM student WHERE last_name IS NULL
  UNION ALL SELECT 'student', 'not_null:email', id FROM student WHERE email IS NULL
  UNION ALL SELECT 'student', 'not_null:registration_date', id FROM student WHERE registration_date IS NULL
  UNION ALL SELECT 'course', 'not_null:id', id FROM course WHERE id IS NULL
  UNION ALL SELECT 'course', 'not_null:title', id FROM course WHERE title IS NULL
  UNION ALL SELECT 'course', 'not_null:level', id FROM course WHERE level IS NULL
  UNION ALL SELECT 'course', 'not_null:credits', id FROM course WHERE credits IS NULL
  UNION ALL SELECT 'course', 'not_null:teacher_id', id FROM course WHERE teacher_id IS NULL
  UNION ALL SELECT 'enrollment', 'not_null:id', id FROM enrollment WHERE id IS NULL
  UNION ALL SELECT 'enrollment', 'not_null:student_id', id FROM enrollment WHERE student_id IS NULL
  UNION ALL SELECT 'enrollment', 'not_null:course_id', id FROM enrollment WHERE course_id IS NULL
  UNION ALL SELECT 'enrollment', 'not_null:enrollment_date', id FROM enrollment WHERE enrollment_date IS NULL
  UNION ALL SELECT 'enrollment', 'not_null:status', id FROM enrollment WHERE status IS NULL)
"""

CHECK_LENGTHS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'teacher' AS table_name, 'length:first_name' AS rule, id FROM teacher WHERE length(first_name) > 50
  UNION ALL SELECT 'teacher', 'length:last_name', id FROM teacher WHERE length(last_name) > 50
  UNION ALL SELECT 'teacher', 'length:email', id FROM teacher WHERE length(email) > 100
  UNION ALL SELECT 'student', 'length:first_name', id FROM student WHERE length(first_name) > 50
  UNION ALL SELECT 'student', 'length:last_name', id FROM student WHERE length(last_name) > 50
  UNION ALL SELECT 'student', 'length:email', id FROM student WHERE length(email) > 100
  UNION ALL SELECT 'course', 'length:title', id FROM course WHERE length(title) > 100
  UNION ALL SELECT 'course', 'length:level', id FROM course WHERE length(level) > 20
  UNION ALL SELECT 'enrollment', 'length:status', id FROM enrollment WHERE length(status) > 20
  UNION ALL SELECT 'enrollment', 'length:final_grade', id FROM enrollment WHERE length(final_grade) > 5)
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'teacher' AS table_name, 'primary_key' AS rule, id, COUNT(*)::BIGINT AS rows
  FROM teacher WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'student', 'primary_key', id, COUNT(*)::BIGINT
  FROM student WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'course', 'primary_key', id, COUNT(*)::BIGINT
  FROM course WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'enrollment', 'primary_key', id, COUNT(*)::BIGINT
  FROM enrollment WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

CHECK_UNIQUE_EMAILS_SQL = """
WITH s AS (SELECT DISTINCT email, id FROM student WHERE email IS NOT NULL),
     t AS (SELECT DISTINCT email, id FROM teacher WHERE email IS NOT NULL)
SELECT 'student' AS table_name, 'unique_email' AS rule, id, email FROM s
  WHERE email IN (SELECT email FROM s GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'teacher', 'unique_email', id, email FROM t
  WHERE email IN (SELECT email FROM t GROUP BY email HAVING COUNT(*) > 1)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'course' AS table_name, 'fk_course_teacher' AS rule, id, teacher_id AS missing_id
    FROM course WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM teacher WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'enrollment', 'fk_enrollment_student', id, student_id
    FROM enrollment WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'enrollment', 'fk_enrollment_course', id, course_id
    FROM enrollment WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))
"""

CHECK_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'student' AS table_name, 'chk_student_registration_date' AS rule, id
    FROM student WHERE registration_date < DATE '2000-01-01'
  UNION ALL SELECT 'course', 'chk_course_level', id
    FROM course WHERE level NOT IN ('Beginner', 'Intermediate', 'Advanced')
  UNION ALL SELECT 'course', 'chk_course_dates', id
    FROM course WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date
  UNION ALL SELECT 'course', 'chk_course_credits', id FROM course WHERE credits <= 0
  UNION ALL SELECT 'enrollment', 'chk_enrollment_status', id
    FROM enrollment WHERE status NOT IN ('active', 'completed', 'dropped')
  UNION ALL SELECT 'enrollment', 'chk_enrollment_grade', id
    FROM enrollment WHERE final_grade NOT IN ('A', 'B', 'C', 'D', 'E', 'F'))
"""

_ALL_VIOLATIONS_SQL = f"""
SELECT table_name, rule, id FROM ({CHECK_NOT_NULL_SQL})
UNION SELECT table_name, rule, id FROM ({CHECK_LENGTHS_SQL})
UNION SELECT table_name, rule, id FROM ({CHECK_PRIMARY_KEYS_SQL})
UNION SELECT table_name, rule, id FROM ({CHECK_UNIQUE_EMAILS_SQL})
UNION SELECT table_name, rule, id FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION SELECT table_name, rule, id FROM ({CHECK_RULES_SQL})
"""

INTEGRITY_SUMMARY_SQL = (
    "WITH catalog(rule_no, table_name, rule) AS (VALUES "
    + ", ".join(f"({i}, '{t}', '{r}')" for i, (t, r) in enumerate(rule_catalog()))
    + f"""),
v AS ({_ALL_VIOLATIONS_SQL}),
n AS (SELECT table_name, rule,
             COUNT(DISTINCT id) + MAX(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS n
      FROM v GROUP BY table_name, rule)
SELECT c.table_name, c.rule, COALESCE(n.n, 0)::BIGINT AS violating_ids
FROM catalog c LEFT JOIN n USING (table_name, rule)
ORDER BY c.rule_no
"""
)

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH v AS ({_ALL_VIOLATIONS_SQL}),
flag AS (SELECT table_name, id, list_sort(list(DISTINCT rule)) AS rules FROM v GROUP BY table_name, id),
rows AS (
  SELECT 'teacher' AS table_name, id, COUNT(*) AS n FROM teacher GROUP BY id
  UNION ALL SELECT 'student', id, COUNT(*) FROM student GROUP BY id
  UNION ALL SELECT 'course', id, COUNT(*) FROM course GROUP BY id
  UNION ALL SELECT 'enrollment', id, COUNT(*) FROM enrollment GROUP BY id)
SELECT f.table_name, f.id, r.n::BIGINT AS rows, f.rules
FROM flag f JOIN rows r ON r.table_name = f.table_name AND r.id IS NOT DISTINCT FROM f.id
"""
