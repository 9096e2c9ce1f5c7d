"""Mends of stored values that are right but for case or white space, and removal of repeated rows."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern import schema as S
from lectern.academy import Academy
from lectern.functions import strip_ws

# Columns that take one of a few values, and columns that hold a person's name.
VALUE_SETS = {"level": S.LEVELS, "status": S.STATUSES, "final_grade": S.GRADES}
NAMES = ["first_name", "last_name"]


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def _mended(column: str) -> Column:
    """The column's value after the mend; what cannot be mended stays."""
    value, bare = F.col(column), strip_ws(column)
    if column in NAMES:
        return F.when(bare != "", bare).otherwise(value)
    members = VALUE_SETS[column]
    match = F.coalesce(*(F.when(_lower(bare) == m.lower(), m) for m in members))
    return F.when(value.isin(members), value).otherwise(F.coalesce(match, value))


def _mendable(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c in VALUE_SETS or c in NAMES]


def repair_tables(a: Academy) -> Academy:
    """The four tables with mended values, each row once.

    A level, status or grade becomes the allowed value that it equals without
    the white space around it and with A to Z in lower case; names of people
    lose the white space around them, unless nothing would remain. Of rows then
    equal in every column one stays. Repairing the result changes nothing.
    """
    return Academy(**{
        name: table.withColumns({c: _mended(c) for c in _mendable(table)}).distinct() for name, table in a.items()
    })


def repair_log(stored: Academy, repaired: Academy) -> DataFrame:
    """What :func:`repair_tables` changed: one row per table, id, column and old value, with the stored rows changed.

    Rows without a column tell how many repeats of an id were dropped. They
    come from the difference in rows per id, for which only ids are read.
    """
    parts = []
    for name, table in stored.items():
        mends = [
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), _mended(c).alias("new_value"))
            for c in _mendable(table)
        ]
        values = (
            table.select("id", F.inline(F.filter(F.array(*mends), lambda m: m.old_value != m.new_value)))
            .groupBy("id", "column_name", "old_value", "new_value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        kept = repaired.table(name).select("id", F.lit(-1).alias("n"))
        dropped = table.select("id", F.lit(1).alias("n")).unionByName(kept).groupBy("id").agg(F.sum("n").alias("rows"))
        both = values.unionByName(dropped.filter("rows > 0"), allowMissingColumns=True)
        parts.append(both.select(F.lit(name).alias("table_name"), "id", "column_name", "old_value", "new_value", "rows"))
    return reduce(DataFrame.unionByName, parts)
