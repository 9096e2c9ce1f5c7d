"""Consecutive ids in a fixed order, without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned on the order key (Spark samples the key, so hot values
are split across tasks) and sorted within each partition.
``monotonically_increasing_id()`` then encodes (partition, position) for each
row.  The per-partition row counts (one row per partition, a bound fixed by
the partition count) give each partition's offset, and the id is
``after + offset + position + 1``.

The ranked key table is checkpointed to the cluster's checkpoint folder, so
the counts and the ids come from the same materialised rows even when
executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.academy import checkpoint_base

_POSITION_BITS = 33


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    after: int | Column = 0,
    id_col: str = "new_id",
    partitions: int | None = None,
) -> DataFrame:
    """Return ``rows`` with ``id_col`` = ``after`` + 1-based rank in ``order_by``.

    ``order_by`` must be a total order on ``rows`` (ties get arbitrary but
    distinct ids).  ``after`` is the high-water mark, an int or a scalar
    column such as a ``max(id)`` subquery; ids never reuse a value at or
    below it.
    """
    spark = rows.sparkSession
    checkpoint_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mark = after if isinstance(after, Column) else F.lit(after)
    ranked = (
        rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid") - F.shiftleft("_part", _POSITION_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    offsets = (
        ranked.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (mark + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def high_water_mark(table: DataFrame, col: str = "id") -> Column:
    """Largest stored id as a scalar subquery, 0 for an empty table."""
    return table.select(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()


def assign_request_ids(requests: DataFrame, target: DataFrame) -> DataFrame:
    """New ids above ``target``'s largest id for the distinct ``request_id``s of
    ``requests``, in (received_at, request_id) order."""
    keys = requests.select("request_id", "received_at").dropDuplicates(["request_id"])
    return assign_ids(keys, ["received_at", "request_id"], high_water_mark(target)).select(
        "request_id", "new_id"
    )


ASSIGN_IDS_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at FROM registration_requests)
SELECT request_id,
       (SELECT COALESCE(max(id), 0) FROM student)
         + row_number() OVER (ORDER BY received_at, request_id) AS new_id
FROM r
"""
