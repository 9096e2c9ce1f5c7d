"""Which of many keys a large table holds, found without shuffling that table whole.

Ids are given out consecutively and mostly stored in that order.  So a task's
ids are summed up before the shuffle as one row for each block of 64
consecutive ids, with one bit per id; ids in any other order give the same
result with more rows.  Texts are compared by 64-bit hash first.  As long as
few hashes are found in both tables, only their rows are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.academy import checkpointed

# Hashes found in both tables that are broadcast; more are joined by shuffling.
FEW_HASHES = 500_000

_BLOCK_BITS = 6


def block_of(c: str) -> Column:
    """The number of the block of 64 consecutive ids that an id is in."""
    return F.shiftright(c, _BLOCK_BITS)


def _place(c: str) -> Column:
    return F.col(c).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("int")


def _bit(c: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(c))


def stored_ids(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ids of ``wanted`` that ``stored`` has too; both have one column of ids."""
    (name,), (there,) = wanted.columns, stored.columns
    blocks = stored.filter(F.col(there).isNotNull()).groupBy(block_of(there).alias("_block")).agg(F.bit_or(_bit(there)).alias("_bits"))
    asked = wanted.distinct().withColumn("_block", block_of(name))
    return asked.join(blocks, "_block").filter(F.getbit("_bits", _place(name)) == 1).select(name)


def missing_ids(named: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct non-null ids of ``named`` that ``stored`` lacks; both have one column of ids."""
    (name,) = named.columns
    both = named.withColumn("_stored", F.lit(False)).union(stored.withColumn("_stored", F.lit(True))).filter(F.col(name).isNotNull())
    bits = [F.bit_or(F.when(side, _bit(name)).otherwise(0)) for side in (~F.col("_stored"), F.col("_stored"))]
    blocks = both.groupBy(block_of(name).alias("_block")).agg(bits[0].bitwiseAND(F.bitwise_not(bits[1])).alias("_missing"))
    places = F.explode(F.sequence(F.lit(0), F.lit((1 << _BLOCK_BITS) - 1))).alias("_at")
    lacking = blocks.filter("_missing != 0").select("_block", "_missing", places).filter(F.getbit("_missing", F.col("_at")) == 1)
    return lacking.select((F.shiftleft("_block", _BLOCK_BITS) + F.col("_at")).alias(name))


def stored_texts(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct texts of ``wanted`` that ``stored`` has too; both have one column of the same name."""
    (name,) = wanted.columns
    wanted = wanted.filter(F.col(name).isNotNull())
    hashed = F.xxhash64(name).alias("_hash")
    found = checkpointed(stored.select(hashed).join(wanted.select(hashed).distinct(), "_hash", "left_semi").distinct())
    if found.count() <= FEW_HASHES:
        stored = stored.withColumn("_hash", hashed).join(F.broadcast(found), "_hash", "left_semi").select(name)
    return stored.join(wanted.distinct(), name, "left_semi").distinct()
