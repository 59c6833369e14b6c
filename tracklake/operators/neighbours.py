"""The k nearest rows of every row, by the Euclidean distance of a few number columns.

Space is cut into cells of about equally many rows. Each row first finds its nearest
rows within its own cell. The farthest of them bounds how far better ones can be, so
the row visits only those other cells that begin within that distance. The result is
exact. Rows that agree in all features are limited beforehand to as many as one result
can hold, so no cell grows with the number of copies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sources.workspace import scratch_path

CELL_ROWS = 20_000  # rows in a cell, about
MOST_CELLS = 1 << 14  # the cells' borders are sent to every task; beyond this cells grow instead
SAMPLE_PER_CELL = 32  # rows that place the borders; they decide how even the cells are, not the result
BLOCK = 64  # rows compared at a time within a cell
STEP = 16  # blocks that a block is compared with at a time


@dataclass(frozen=True)
class Cells:
    """A binary tree over space: node i has the children 2i and 2i + 1, the last level are the cells."""

    depth: int
    axis: np.ndarray
    border: np.ndarray
    low: np.ndarray  # corners of the cells
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.border[node])
        return node - (1 << self.depth)


def cut_space(sample: np.ndarray, depth: int) -> Cells:
    """Halve the sample along its widest feature, ``depth`` times over."""
    leaves, width = 1 << depth, sample.shape[1]
    axis, border = np.zeros(leaves, np.int64), np.full(leaves, np.inf)
    low, high = np.full((2 * leaves, width), -np.inf), np.full((2 * leaves, width), np.inf)
    held = {1: sample}
    for node in range(1, leaves):
        at = held.pop(node)
        if len(at) and np.ptp(at, axis=0).max() > 0:
            axis[node] = np.ptp(at, axis=0).argmax()
            values = at[:, axis[node]]
            border[node] = min(np.median(values), values[values < values.max()].max())
        right = at[:, axis[node]] > border[node]
        for child, part in ((2 * node, at[~right]), (2 * node + 1, at[right])):
            held[child], low[child], high[child] = part, low[node], high[node]
        high[2 * node, axis[node]] = low[2 * node + 1, axis[node]] = border[node]
    return Cells(depth, axis, border, low[leaves:], high[leaves:])


def blocks(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows in blocks of at most ``BLOCK`` that lie close together."""
    if len(rows) <= BLOCK:
        return [rows] if len(rows) else []
    at, half = points[rows], len(rows) // 2
    order = np.argpartition(at[:, np.ptp(at, axis=0).argmax()], half)
    return blocks(points, rows[order[:half]]) + blocks(points, rows[order[half:]])


def gaps(from_low: np.ndarray, from_high: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances between boxes: no two of their points are closer."""
    return (np.maximum(0, np.maximum(low - from_high, from_low - high)) ** 2).sum(axis=-1)


def nearest(points: np.ndarray, queries: np.ndarray, k: int, own: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(squared distances, rows of points), k for each query, within its squared reach.

    ``own`` is the query's own row, which is left out, or -1. Places that nothing
    fills have an infinite distance.
    """
    distances, found = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1)
    leaves = blocks(points, np.arange(len(points)))
    if not leaves:
        return distances, found
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    for rows in blocks(queries, np.arange(len(queries))):
        at = queries[rows]
        gap = gaps(at.min(axis=0), at.max(axis=0), low, high)
        order = np.argsort(gap)
        best, who = distances[rows], found[rows]
        for start in range(0, len(order), STEP):
            if gap[order[start]] > np.minimum(best.max(axis=1), reach[rows]).max():
                break
            others = np.concatenate([leaves[i] for i in order[start : start + STEP]])
            apart = ((at[:, None] - points[others]) ** 2).sum(axis=2)
            apart[(others == own[rows, None]) | (apart > reach[rows, None])] = np.inf
            best = np.concatenate([best, apart], axis=1)
            who = np.concatenate([who, np.broadcast_to(others, apart.shape)], axis=1)
            pick = np.argpartition(best, k - 1, axis=1)[:, :k]
            best, who = np.take_along_axis(best, pick, 1), np.take_along_axis(who, pick, 1)
        distances[rows], found[rows] = best, who
    return distances, found


def cells_within(queries: np.ndarray, reach: np.ndarray, cells: Cells) -> tuple[np.ndarray, np.ndarray]:
    """(queries, cells): the cells that begin within a query's squared reach."""
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for rows in blocks(queries, np.arange(len(queries))):
        at = queries[rows]
        near = np.flatnonzero(gaps(at.min(axis=0), at.max(axis=0), cells.low, cells.high) < reach[rows].max())
        query, cell = np.nonzero(gaps(at[:, None], at[:, None], cells.low[near], cells.high[near]) < reach[rows, None])
        pairs.append((rows[query], near[cell]))
    return tuple(np.concatenate(part) for part in zip(*pairs, strict=True))


def lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """One list for each of ``count`` owners; the values come in the order of their owners."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def similar_lists(table: pa.Table, distances: np.ndarray, found: np.ndarray) -> pa.Array:
    """For each query the list of (distance, row) of what it found in ``table``."""
    query, place = np.nonzero(np.isfinite(distances))
    rows = table["row"].combine_chunks().take(pa.array(found[query, place]))
    values = pa.StructArray.from_arrays([pa.array(np.sqrt(distances[query, place])), rows], ["distance", "row"])
    return lists(query, len(distances), values)


def matrix(table: pa.Table, features: list[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in features]).astype(float)


def nearest_rows(rows: DataFrame, key: str, features: list[str], k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``rows`` with ``similar``: up to ``k`` other rows as (distance, row), nearest first.

    ``row`` holds the columns other than the features. ``key`` must be unique, and
    the features finite doubles; 0.0 and -0.0 are the same. Only with fewer than k + 1
    rows is a list shorter than ``k``. Of equally distant rows any may be listed. The
    tables between the steps are kept in the shared folder.
    """
    spark = rows.sparkSession
    rest = [name for name in rows.columns if name not in features]

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    rows = stored(rows.select(F.struct(*rest).alias("row"), *[(F.col(c) + F.lit(0.0)).alias(c) for c in features]), "rows")
    id_, equals = F.col("row")[key], Window.partitionBy(*features)
    kept = (
        rows.withColumn("place", F.row_number().over(equals.orderBy(id_)))
        .where(F.col("place") <= k + 1)
        .select("row", *features, (F.count("*").over(equals) <= k).alias("searches"))
    )
    kept = stored(kept, "kept")

    # rows with k equals or more: any k of them are at distance 0
    heads = kept.where(~F.col("searches")).groupBy(*features).agg(F.collect_list("row").alias("heads"))
    others = F.slice(F.filter("heads", lambda other: other[key] != id_), 1, k)
    crowded = rows.join(heads, features).select(
        "row", F.transform(others, lambda other: F.struct(F.lit(0.0).alias("distance"), other.alias("row"))).alias("similar")
    )

    total = kept.count()
    depth = int(np.ceil(np.log2(min(max(total / cell_rows, 1), MOST_CELLS))))
    sample = kept.select(*features).sample(min(1.0, (SAMPLE_PER_CELL << depth) / max(total, 1)), 7) if depth else kept.select(*features).limit(0)
    cells = spark.sparkContext.broadcast(cut_space(matrix(sample.toArrow(), features), depth))

    def place(batches):
        for batch in batches:
            cell = cells.value.of(matrix(pa.Table.from_batches([batch]), features))
            yield pa.record_batch([*batch.columns, pa.array(cell, pa.int64())], [*batch.schema.names, "cell"])

    kind = rows.schema["row"].dataType.simpleString()
    numbers = ", ".join(f"`{name}` double" for name in features)
    points = stored(kept.mapInArrow(place, f"row {kind}, {numbers}, searches boolean, cell bigint"), "points")

    def search_own(table: pa.Table) -> pa.Table:
        at, own = matrix(table, features), np.flatnonzero(table["searches"].to_numpy())
        cell = table["cell"][0].as_py()
        distances, found = nearest(at, at[own], k, own, np.full(len(own), np.inf))
        reach = distances.max(axis=1)
        query, others = cells_within(at[own], reach, cells.value)
        query, others = query[others != cell], others[others != cell]
        order = np.argsort(query, kind="stable")
        return pa.table(
            [
                *[table[name].take(pa.array(own)) for name in ["row", *features]],
                pa.array(reach),
                similar_lists(table, distances, found),
                lists(query, len(own), pa.array(others[order], pa.int64())),
            ],
            ["row", *features, "reach", "similar", "cells"],
        )

    def search_other(table: pa.Table, visits: pa.Table) -> pa.Table:
        at, queries = matrix(table, features), matrix(visits, features)
        distances, found = nearest(at, queries, k, np.full(len(queries), -1), visits["reach"].to_numpy())
        return pa.table([visits["row"], similar_lists(table, distances, found)], ["row", "similar"])

    similar = f"similar array<struct<distance: double, row: {kind}>>"
    near = points.groupBy("cell").applyInArrow(search_own, f"row {kind}, {numbers}, reach double, {similar}, cells array<bigint>")
    near = stored(near, "near")
    visits = near.select("row", *features, "reach", F.explode("cells").alias("cell"))
    found = points.groupBy("cell").cogroup(visits.groupBy("cell")).applyInArrow(search_other, f"row {kind}, {similar}")
    open_ = near.where(F.size("cells") > 0).select("row", "similar").union(found)
    merged = open_.groupBy("row").agg(F.slice(F.array_sort(F.flatten(F.collect_list("similar"))), 1, k).alias("similar"))
    closed = near.where(F.size("cells") == 0).select("row", F.array_sort("similar").alias("similar"))
    return crowded.union(closed).union(merged).select("row.*", "similar")
