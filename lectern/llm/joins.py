"""Joins against rows that are few in general but not by any promise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000  # of a few numbers each


def broadcast_if_few(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark rows for broadcasting if their counted number allows it; else Spark joins them by shuffling."""
    return F.broadcast(rows) if rows.count() <= most else rows
