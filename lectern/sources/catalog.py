"""The academy database and its four tables in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lectern import schema as S

# Parquet tables do not keep NOT NULL, so the required columns are recorded
# in this table property and enforced by the integrity checks.
REQUIRED_PROPERTY = "lectern.required_columns"


def _ddl_type(dtype: T.DataType) -> str:
    return dtype.simpleString().upper()


def create_academy_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create ``database`` (at ``location`` if new) and its four empty tables.

    Older tables are dropped children first (enrollment, course, student,
    teacher), then the tables are created in the fixed schema; ``credits``
    defaults to 3 when an insert omits it.  Returns the created columns read
    back from the catalog: table_name, ordinal, column_name, data_type and
    nullable.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in S.DROP_ORDER:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name in S.REPORT_ORDER:
        cols = []
        for f in S.TABLES[name].fields:
            col = f"`{f.name}` {_ddl_type(f.dataType)}"
            if f.name == "credits":
                col += f" DEFAULT {S.DEFAULT_CREDITS}"
            cols.append(col)
        required = ",".join(S.required_columns(name))
        spark.sql(
            f"CREATE TABLE `{database}`.`{name}` ({', '.join(cols)}) USING parquet "
            f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
        )
    return table_columns(spark, database)


def table_columns(spark: SparkSession, database: str) -> DataFrame:
    """Columns of the four academy tables as recorded in the catalog."""
    rows = []
    for name in S.REPORT_ORDER:
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        required = set(filter(None, props.get(REQUIRED_PROPERTY, "").split(",")))
        for i, c in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), start=1):
            rows.append((name, i, c.name, c.dataType, c.nullable and c.name not in required))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, nullable boolean"
    )


CREATE_ACADEMY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS ordinal, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, {str(f.nullable).lower()} AS nullable"
    for t in S.REPORT_ORDER
    for i, f in enumerate(S.TABLES[t].fields, start=1)
)
