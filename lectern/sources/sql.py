"""Caller SQL over the stored tables, and the after-load table checks."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import Academy


def run_sql(a: Academy, text: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run a caller's SELECT with named parameters (``:name``) over the tables.

    The four tables are temporary views under their own names while the
    statement is analysed; the caller's views of these names are put back
    afterwards.  The dialect is Spark SQL and the parameters are bound, never
    spliced into the text.
    """
    spark = a.teacher.sparkSession
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    callers = {name: spark.table(name) for name, _ in a.items() if name in views}
    try:
        for name, df in a.items():
            df.createOrReplaceTempView(name)
        return spark.sql(text, args=params or {})
    finally:
        for name, _ in a.items():
            spark.catalog.dropTempView(name)
        for name, df in callers.items():
            df.createOrReplaceTempView(name)


def table_counts(a: Academy) -> DataFrame:
    """Stored row count per table, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in a.items()
    ]
    return reduce(lambda x, y: x.unionByName(y), parts)


def id_high_water_marks(a: Academy) -> DataFrame:
    """Largest non-null id per table, null for a table without ids."""
    parts = [
        df.agg(F.max("id").cast("bigint").alias("max_id")).select(F.lit(name).alias("table_name"), "max_id")
        for name, df in a.items()
    ]
    return reduce(lambda x, y: x.unionByName(y), parts)


# What a caller might ask: how students of each registration year enroll and
# get graded, from a day on that is bound as a parameter.
REGISTRATION_YEARS_SQL = """
SELECT extract(year FROM s.registration_date) AS registered_in,
       count(DISTINCT s.id) AS students,
       count(e.id) AS enrollments,
       count(e.final_grade) AS grades
FROM student s LEFT JOIN enrollment e ON e.student_id = s.id
WHERE s.registration_date >= CAST(:since AS DATE)
GROUP BY 1
ORDER BY 1
"""
REGISTRATION_YEARS_PARAMS = {"since": "2021-01-01"}

RUN_SQL_SQL = REGISTRATION_YEARS_SQL.replace(":since", "'2021-01-01'")

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS row_count FROM {t}" for t in S.REPORT_ORDER
)

ID_HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(id)::BIGINT AS max_id FROM {t}" for t in S.REPORT_ORDER
)

EXPORT_ACADEMY_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows_written FROM {t}" for t in S.REPORT_ORDER
)
