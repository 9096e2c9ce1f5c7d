"""Exact search for the vectors with the highest inner products, as a join over Voronoi cells.

A bounded sample of the vectors serves as pivots. Every vector belongs to the cell of its nearest pivot,
and a cell is summed up by its number of vectors, its radius and the distances of those nearest to the
pivot. As |q.x - q.p| is at most |q| |x - p|, the summaries bound a query's products with each cell from
both sides: enough products are sure to reach some floor, and a cell whose upper bound lies below that
floor can't hold a result. Queries are grouped by the cells that may hold one, and each group is compared
with its cell's vectors there and then.

Where distances say little, as among random directions, no cell can be ruled out and all are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.academy import checkpointed

SCALE = 1024
PIVOTS = 1024  # at most; they and the summaries of their cells are all that each task gets to know
CELL_ROWS = 16_384  # vectors compared at once: larger cells are dealt into parts
QUERY_ROWS = 4096  # queries compared at once
SLACK = 1e-6  # for rounding in the bounds, as a share of the norms
EXACT = 2.0**53  # whole numbers up to this are exact as doubles
NO_ID = 2**63 - 1  # stands for a null id, which comes last


def whole_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of floor(SCALE * component), as doubles; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), sizes.max(initial=0)))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(SCALE * flat)
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, modulo 2**64; components that no long can hold count as 0."""
    a, b = _same_width(a, b)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return a @ b.T
    a, b = (np.where(np.abs(x) < 2.0**63, x, 0).astype(np.int64) for x in (a, b))
    return a @ b.T


@dataclass
class Cells:
    """Pivots and what is known of the vectors nearest to each."""

    pivots: np.ndarray
    counts: np.ndarray | None = None
    radii: np.ndarray | None = None
    nearest: np.ndarray | None = None  # distances of the k + 1 vectors nearest to each pivot; infinite if there are fewer

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector, and its distance."""
        vectors, pivots = _same_width(vectors, self.pivots)
        cell = ((pivots**2).sum(1) - 2 * vectors @ pivots.T).argmin(1)
        return cell, np.linalg.norm(vectors - pivots[cell], axis=1)

    def needed(self, queries: np.ndarray) -> np.ndarray:
        """Which cells (columns) may hold one of the results of which queries (rows)."""
        queries, pivots = _same_width(queries, self.pivots)
        middle, norms = queries @ pivots.T, np.linalg.norm(queries, axis=1)[:, None]
        slack = SLACK * (norms * (np.linalg.norm(pivots, axis=1) + self.radii) + 1)
        k = self.nearest.shape[1]
        out = np.zeros(middle.shape, bool)
        for i in range(len(queries)):
            sure = (middle[i][:, None] - norms[i] * self.nearest - slack[i][:, None]).ravel()
            floor = np.partition(sure, -k)[-k]
            out[i] = (self.counts > 0) & (middle[i] + norms[i] * self.radii + slack[i] >= floor)
        return out


def _placed(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell, distance = cells.place(whole_vectors(batch.column("vector")))
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": batch.column("vector"), "cell": pa.array(cell, pa.int32()), "distance": distance})


def _asked(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for i in range(0, whole.num_rows, 512):
            batch = whole.slice(i, 512)
            needed = cells.needed(whole_vectors(batch.column("vector")))
            row, cell = np.nonzero(needed)
            offsets = np.searchsorted(row, np.arange(len(needed) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": batch.column("vector"),
                                              "cells": pa.ListArray.from_arrays(offsets, pa.array(cell, pa.int32()))})


def best_of(scores: np.ndarray, own: int | None, k: int) -> np.ndarray:
    """Places of the k highest scores without the one at `own`; the first wins a tie."""
    others = scores if own is None else np.delete(scores, own)
    if len(others) > k:
        least = np.partition(others, -k)[-k]
        above = np.flatnonzero(others > least)
        found = np.concatenate([above, np.flatnonzero(others == least)[: k - len(above)]])
    else:
        found = np.arange(len(others))
    found = found[np.lexsort((found, -others[found]))]
    return found if own is None else found + (found >= own)


FOUND = "query_id long, ask long, vec_id long, score long"


def _compare(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best of a part of a cell for each query."""
    names = ("query_id", "ask", "vec_id", "score")
    if not len(queries) or not len(vectors):
        return pa.table({c: pa.array([], pa.int64()) for c in names})
    vectors = vectors.sort_by("id")
    ids, rows, out = vectors["id"].to_numpy(), whole_vectors(vectors["vector"]), []
    hashes, asked = vectors["ask"].to_numpy(), list(zip(queries["id"].to_pylist(), queries["ask"].to_pylist()))
    asking = whole_vectors(queries["vector"])
    for i in range(0, len(asked), 64):
        for (query, ask), scores in zip(asked[i : i + 64], products(asking[i : i + 64], rows)):
            a, b = np.searchsorted(ids, query), np.searchsorted(ids, query, "right")
            same = np.flatnonzero(hashes[a:b] == ask)
            at = best_of(scores, int(a + same[0]) if len(same) else None, k)
            out.append(np.stack([np.full(len(at), query), np.full(len(at), ask), ids[at], scores[at].astype(np.int64)]))
    return pa.table(dict(zip(names, np.concatenate(out, axis=1))))


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows whose vector and all its components are there and finite."""
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(vector.isNotNull() & ~bad).select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), vector.alias("vector"))


def _summed_up(vectors: DataFrame, pivots: np.ndarray, k: int) -> Cells:
    """Counts, radii and the k + 1 least distances of all cells: at most k + 3 numbers for each pivot."""
    counts, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, n, radius in vectors.groupBy("cell").agg(F.count("*"), F.max("distance")).collect():
        counts[cell], radii[cell] = n, radius
    nearest = np.full((len(pivots), k + 1), np.inf)
    order = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    for cell, distance, n in vectors.select("cell", "distance", order.alias("n")).where(F.col("n") <= k + 1).collect():
        nearest[cell, n - 1] = distance
    return Cells(pivots, counts, radii, nearest)


def highest_products(table: DataFrame, asks: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that `asks` holds for, the k rows with the highest scores.

    A score is the inner product of both vectors after floor(SCALE * component), an exact whole number; ties go
    to the smaller id. A row is no result of its own. Vectors that are null or hold null or non-finite
    components take no part. A null id comes last in ties and asks nothing; of shorter vectors the missing
    components are 0. A query gets fewer than k rows only if there are no more. Repeated rows ask once, and
    find each other.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(min(pivots, n // CELL_ROWS * 4 + 4))
    held = sample.toArrow()
    if not n:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    places = Cells(whole_vectors(held["vector"]))
    kind = vectors.schema["vector"].dataType.simpleString()
    placed = checkpointed(vectors.mapInArrow(lambda b: _placed(b, places), f"id long, vector {kind}, cell int, distance double"))
    cells = _summed_up(placed, places.pivots, k)

    queries = usable_vectors(table.where(asks), id_column, vector_column).where(F.col("id") != NO_ID).distinct()
    asked = checkpointed(queries.mapInArrow(lambda b: _asked(b, cells), f"id long, vector {kind}, cells array<int>"))
    asked = asked.select("id", "vector", F.explode("cells").alias("cell"))
    groups = dict(asked.groupBy("cell").count().collect())
    parts = [(int(c) // CELL_ROWS + 1, groups.get(i, 0) // QUERY_ROWS + 1) for i, c in enumerate(cells.counts)]
    data_parts, query_parts = (F.get(F.array(*map(F.lit, x)), F.col("cell")) for x in zip(*parts))

    def dealt(rows: DataFrame, own: Column, others: Column, name: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), own).cast("int")
        return rows.select("id", F.xxhash64("id", "vector").alias("ask"), "vector", "cell", part.alias(name), F.explode(F.sequence(F.lit(0), others - 1)).alias(other))

    keys = ("cell", "part", "query_part")
    data = dealt(placed, data_parts, query_parts, "part", "query_part").groupBy(*keys)
    groups = dealt(asked, query_parts, data_parts, "query_part", "part").groupBy(*keys)
    found = groups.cogroup(data).applyInArrow(lambda queries, vectors: _compare(queries, vectors, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id", "ask").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.when(F.col("vec_id") != NO_ID, F.col("vec_id")).alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return highest_products(spark.read.parquet(f"{path}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
