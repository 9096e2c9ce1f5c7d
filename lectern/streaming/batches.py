"""Building blocks of the continuous jobs.

A continuous job reads its input with ``readStream`` and hands each
micro-batch to ``foreachBatch``, which runs the same DataFrame logic as the
batch job against the state left by earlier micro-batches.  State and output
live in :class:`BatchLog` tables: Parquet tables partitioned by ``batch_id``
and written with dynamic partition overwrite.  A micro-batch that is run
again after a failure or restart rewrites only its own partition and reads
only the partitions of earlier batches, so it produces the same result and
nothing is counted twice.  Structured Streaming's checkpoint records which
input has been committed, so a restart resumes where the last run stopped.

So that a long-running job does not read ever more partitions, it folds them
into new copies of its tables from time to time (:class:`Folds`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lectern import schema as S
from lectern.academy import read_table, table_path, write_table


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``table``'s rows arriving as Parquet files in ``folder``.

    Files are read in arrival order, ``max_files_per_trigger`` at a time.
    """
    declared = S.INPUTS.get(table) or S.TABLES[table]
    reader = spark.readStream.schema(S.nullable_schema(declared))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream ``<table>.parquet`` of a folder of tables: one file, or a folder of part files."""
    if not read_table(spark, folder, table).inputFiles():
        raise FileNotFoundError(f"{table_path(folder, table)} holds no Parquet file")
    # As a pattern, since a stream's plain path must be a folder.
    return read_stream(spark, f"{table_path(folder, table)[:-1]}[t]", table)


class BatchLog:
    """A table written one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        self.spark.createDataFrame([], self.schema).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(self.path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select(*[f.name for f in self.schema.fields])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def all(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def between(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Rows written by micro-batches later than ``after`` and earlier than ``before``."""
        rows = self.all().filter(F.col("batch_id") > F.lit(after))
        return rows if before is None else rows.filter(F.col("batch_id") < F.lit(before))

    def rows(self, before: int | None = None, after: int = -1) -> DataFrame:
        return self.between(after, before).drop("batch_id")


FOLD_EVERY = 100  # micro-batches


class Folds:
    """Copies of a job's tables into which all micro-batches up to some point are worked.

    Every ``every`` micro-batches the tables are written anew to a folder of
    their own, which is listed once it is complete. Later micro-batches, also
    those after a restart, start from the last listed copy and read only the
    changes made since. A micro-batch that is run again starts from the copy
    that it started from before. Older copies are left in place; all but the
    last two may be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Iterable[str], every: int = FOLD_EVERY):
        self.spark, self.path, self.tables, self.every = spark, path, tuple(tables), every
        self.log = BatchLog(spark, f"{path}/folds", T.StructType([T.StructField("folder", T.StringType())]))

    def latest(self, before: int | None = None) -> tuple[int, dict[str, DataFrame]]:
        """The last micro-batch worked into the tables, and the tables; -1 and none at first."""
        last = self.log.between(before=before).orderBy(F.desc("batch_id")).first()
        if last is None:
            return -1, {}
        return last.batch_id, {t: read_table(self.spark, last.folder, t) for t in self.tables}

    def fold(self, batch_id: int, current: Callable[[int], dict[str, DataFrame]]) -> None:
        """After every ``every``-th micro-batch, write the tables as ``current`` gives them before the next one."""
        if (batch_id + 1) % self.every:
            return
        folder = f"{self.path}/tables-{uuid.uuid4().hex}"
        tables = current(batch_id + 1)
        for name in self.tables:
            write_table(tables[name], folder, name)
        self.log.write(self.spark.range(1).select(F.lit(folder).alias("folder")), batch_id)


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``process`` on every micro-batch of ``stream``.

    With ``available_now`` the query processes all input present and stops;
    otherwise it keeps running and the caller owns the query.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

