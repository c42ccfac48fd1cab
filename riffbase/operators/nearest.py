"""Exact nearest neighbours of every point of a table, without comparing all pairs.

1. Equal points are one **spot** that keeps its first ``k + 1`` ids: no neighbour list can
   hold more of them.
2. A few spots, about the square root of their number, are **pivots**, and each spot belongs
   to the cell of its nearest pivot. Pivots are drawn from the spots, so dense regions
   have more of them and cells stay alike in size.
3. The ``k`` nearest spots of a spot's own cell bound how far its neighbours can be. With this
   bound the triangle inequality and the border between two cells rule out most others.
4. Spots are dealt to a few large parts. Each spot is sent once to a part, with the list of the
   cells that are left, and compared with the part's spots of these cells. The best ``k`` of all
   parts are its neighbours. So what is moved does not grow with the number of cells asked.

Distances are Euclidean and rounded to ``DECIMALS`` before they are compared; equal ones go to
the smaller id. The bounds leave room for the rounding, so ties are never lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.operators.relational import first_per_group
from riffbase.session import materialise

DECIMALS = 6
SLACK = 2 * 10**-DECIMALS
MOST_PIVOTS = 4096
# Spots of a cell that are bounded at once; larger cells are cut. Parts hold up to 32 times as many.
BLOCK = 4096
# Distances held at a time.
CHUNK = 2_000_000


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def as_matrix(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), len(rows[0]) if rows else 0)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of each row of ``a`` to each row of ``b``."""
    squares = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        squares += (a[:, i, None] - b[None, :, i]) ** 2
    return np.sqrt(squares)


def chunks(rows: int, columns: int):
    """Slices of ``rows`` whose distances to ``columns`` others fit in memory."""
    step = max(1, CHUNK // max(columns, 1))
    return (slice(i, i + step) for i in range(0, rows, step))


def _kth(near: np.ndarray, k: int) -> np.ndarray:
    return np.partition(near, k, axis=1)[:, k] if near.shape[1] > k else np.full(len(near), np.inf)


def _cells(spots: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Each spot with its cell, its distance to the pivot, and a first bound."""

    def run(batches):
        for batch in batches:
            x, found = matrix(batch.column("x")), []
            for part in chunks(len(x), len(pivots)):
                near = distances(x[part], pivots)
                found.append((near.argmin(axis=1), near.min(axis=1), _kth(near, k)))
            if found:
                cell, out, bound = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(out), pa.array(bound)], names=[*batch.schema.names, "cell", "out", "bound"])

    return spots.mapInArrow(run, "spot string, x array<double>, ids array<string>, cell int, out double, bound double")


def _reach(members: DataFrame, pivots: np.ndarray, inner: np.ndarray, outer: np.ndarray, k: int) -> DataFrame:
    """The cells that can hold neighbours of each spot, and how far these can be (``within``).
    ``inner`` and ``outer`` are the least and largest distance from each pivot to the spots of
    its cell."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        x, bound, own, found, limits = matrix(table["x"]), table["bound"].to_numpy(), key[0].as_py(), [], []
        apart = distances(pivots[own : own + 1], pivots)[0]
        for part in chunks(len(x), max(len(x), len(pivots))):
            limit = np.minimum(bound[part], _kth(distances(x[part], x), k)) + SLACK
            away = distances(x[part], pivots)
            with np.errstate(divide="ignore", invalid="ignore"):
                border = np.where(apart > 0, (away**2 - away[:, own, None] ** 2) / (2 * apart), 0)
            least = np.maximum(np.maximum(away - outer, inner - away), border)
            found += [np.flatnonzero(row).astype(np.int32) for row in least <= limit[:, None]]
            limits += limit.tolist()
        return pa.table({"spot": table["spot"], "x": table["x"], "within": pa.array(limits, pa.float64()), "cells": pa.array(found, pa.list_(pa.int32()))})

    return members.groupBy("cell", "block").applyInArrow(run, "spot string, x array<double>, within double, cells array<int>")


def _compare(asked: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` nearest ids of each asking spot in each part of the members, among the cells
    that it asks and ``within`` its bound."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = sorted((c, i, place) for place, (c, ids) in enumerate(zip(right["cell"].to_pylist(), right["ids"].to_pylist())) for i in ids)
        names, owner = np.array([i for _, i, _ in rows], object), np.array([place for _, _, place in rows], int)
        ends = np.flatnonzero(np.diff([c for c, _, _ in rows], prepend=-1, append=-1))
        x, within, y = matrix(left["x"]), left["within"].to_numpy(), matrix(right["x"])
        cells = left["cells"].combine_chunks()
        order = pc.sort_indices(cells.flatten()).to_numpy()
        wanted, askers = cells.flatten().to_numpy()[order], pc.list_parent_indices(cells).to_numpy()[order]
        found = [(np.zeros(0, int), np.zeros(0), np.zeros(0, int))]
        for first, last in zip(ends, ends[1:]):
            who = askers[slice(*np.searchsorted(wanted, [rows[first][0], rows[first][0] + 1]))]
            for part in chunks(len(who), last - first):
                near = np.round(distances(x[who[part]], y[owner[first:last]]), DECIMALS)
                i, j = np.nonzero(near <= np.minimum(_kth(near, k), within[who[part]])[:, None])
                found.append((who[part][i], near[i, j], first + j))
        spot, distance, other = (np.concatenate(c) for c in zip(*found))
        # Ids of equal distance are put in order by their place among all of this part.
        place = np.empty(len(names), int)
        place[np.argsort(names, kind="stable")] = np.arange(len(names))
        best = np.lexsort((place[other], distance, spot))
        spot = spot[best]
        keep = np.ones(len(spot), bool)
        keep[k + 1 :] = spot[k + 1 :] != spot[: -k - 1]
        best = best[keep]
        return pa.table({"spot": left["spot"].take(pa.array(spot[keep])), "distance": pa.array(distance[best]), "id": pa.array(names[other[best]], pa.string())})

    keys = ["part", "slice"]
    return asked.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(run, "spot string, distance double, id string")


def nearest_neighbours(points: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest other points of each of ``points`` (``id``, unique; ``x``, a list of numbers):
    ``id``, ``rank`` from 1, ``other`` and ``distance``. ``points`` is read twice and should be a
    written table."""
    kept = first_per_group(points.select("id", "x"), ["x"], ["id"], k + 1)
    spots = kept.groupBy("x").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    spots = materialise(spots.select(F.col("ids")[0].alias("spot"), "x", "ids"))
    count = min(MOST_PIVOTS, math.ceil(math.sqrt(spots.count())))
    chosen = spots.orderBy(F.xxhash64("spot"), "spot").limit(count).select("x").collect()
    pivots = as_matrix([r.x for r in chosen])

    placed = materialise(_cells(spots, pivots, k))
    # One row for each pivot.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.min("out").alias("inner"), F.max("out").alias("outer"))
    inner, outer = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for r in sizes.collect():
        inner[r.cell], outer[r.cell] = r.inner, r.outer
    members = placed.join(F.broadcast(sizes.select("cell", "blocks")), "cell").withColumn("block", F.pmod(F.xxhash64("spot"), "blocks").cast("int"))

    asked = materialise(_reach(members, pivots, inner, outer, k))
    total = asked.count()
    parts = max(1, math.ceil(total / (32 * block)))
    slices = max(1, math.ceil(total / min(max(block, total // 64), 8 * block)))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("spot"), F.lit(n)).cast("int")

    asked = asked.withColumn("slice", one_of(slices)).withColumn("part", each(parts))
    members = placed.select("ids", "x", "cell", one_of(parts).alias("part"), each(slices).alias("slice"))
    found = first_per_group(_compare(asked, members, k), ["spot"], ["distance", "id"], k + 1)
    near = found.groupBy("spot").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near"))

    at = points.select("id", "x").join(spots.select("x", "spot"), "x").select("id", "spot")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    rows = at.join(near, "spot").select("id", F.posexplode(others).alias("pos", "near"))
    return rows.select("id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("near.id").alias("other"), F.col("near.distance").alias("distance"))
