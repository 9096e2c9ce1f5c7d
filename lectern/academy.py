"""The four academy tables as one immutable bundle.

Tables are stored as Parquet under a folder, one ``<name>.parquet`` file or
folder per table.  Every job takes an :class:`Academy` and returns new
DataFrames; nothing is updated in place.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lectern import schema as S


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored or input table with its declared schema, never inferred."""
    declared = S.TABLES.get(name) or S.INPUTS[name]
    return spark.read.schema(S.nullable_schema(declared)).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Academy:
    """The teacher, student, course and enrollment tables."""

    teacher: DataFrame
    student: DataFrame
    course: DataFrame
    enrollment: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Academy":
        return replace(self, **tables)

    def items(self):
        return [(name, self.table(name)) for name in S.REPORT_ORDER]


def read_academy(spark: SparkSession, folder: str) -> Academy:
    """Load the four stored tables from ``folder``."""
    return Academy(**{name: read_table(spark, folder, name) for name in S.TABLES})


# Sort key within each written file of the large enrollment table: Parquet
# keeps min/max statistics per row group, so a filter on a course (its
# roster, its counts) skips the row groups that cannot match.  The other
# tables keep their arrival order, which already follows their ids.
WRITE_SORT = {"enrollment": ["course_id", "student_id"]}


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> None:
    """Write one table under ``folder`` where :func:`read_table` finds it.

    Each file is sorted locally by the table's lookup key, which costs no
    shuffle and lets later filters skip row groups.
    """
    keys = WRITE_SORT.get(name)
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode(mode).parquet(table_path(folder, name))


def write_academy(academy: Academy, folder: str, mode: str = "errorifexists") -> None:
    """Write the four tables under ``folder`` in the layout :func:`read_academy` reads."""
    for name, df in academy.items():
        write_table(df, folder, name, mode)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables: ``spark.checkpoint.dir``.

    A local session without that setting uses a folder under its warehouse
    directory.  On a cluster a missing setting is an error, because a folder
    of one machine's own would be out of reach for the others.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_lectern_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return context.getCheckpointDir() or base


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read from there."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder.

    Jobs that must materialise intermediate tables (to cut lineage, or to
    write new table versions) put them here, so that every executor sees
    them.
    """
    return f"{checkpoint_base(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


TASK_ROWS = 1_000_000


def dealt(df: DataFrame, rows: int | None, *keys: str) -> DataFrame:
    """``df`` dealt by its keys to tasks of about ``TASK_ROWS`` rows, given about how many it has.

    Adaptive execution sizes tasks by compressed bytes.  Rows of a few similar
    numbers take many times that in memory, so aggregations of very many of
    them are sized by their rows instead.
    """
    return df.repartition((rows or 0) // TASK_ROWS + 1, *keys)
