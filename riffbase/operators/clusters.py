"""Groups of similar points: k-means that leaves no group empty and checks its own result.

Spark's ``KMeans`` finds the centres. Then passes over the points follow, each one job that
returns a few sums per group: groups that have lost all points get the points farthest
from their centres, and centres move to the means of their groups until nearly all points
are as near to the mean of their own group as to any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.operators.nearest import as_matrix, chunks, distances, matrix
from riffbase.session import materialise

# The share of all points that must be nearest to the mean of their own group.
SETTLED = 0.98


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre (of equally near ones, the first)."""
    parts = [distances(x[part], centres).argmin(axis=1) for part in chunks(len(x), len(centres))]
    return np.concatenate(parts) if parts else np.zeros(0, int)


@dataclass
class Pass:
    """Groups by their nearest mean: numbers of those with points, their means, and for each the
    point farthest from it; and the share of points that are nearest to the mean of their own group."""

    groups: np.ndarray
    means: np.ndarray
    far: np.ndarray
    far_points: np.ndarray
    settled: float


def _pass(spots: DataFrame, own: np.ndarray, means: np.ndarray) -> Pass:
    """One pass over ``spots`` (``x``, ``n``) with groups by the centres ``own``, whose means are ``means``."""
    width = own.shape[1]

    def run(batches):
        n, settled, far = np.zeros(len(means)), np.zeros(len(means)), np.full(len(means), -1.0)
        total, farthest = np.zeros((len(means), width)), np.zeros((len(means), width))
        for batch in batches:
            points, weights = matrix(batch.column("x")), batch.column("n").to_numpy().astype(float)
            for part in chunks(len(points), len(means)):
                x, w = points[part], weights[part]
                near = distances(x, means)
                group, least = near.argmin(axis=1), near.min(axis=1)
                stays = near[np.arange(len(x)), _nearest(x, own)] <= least + 1e-9
                n += np.bincount(group, w, len(means))
                settled += np.bincount(group, w * stays, len(means))
                for i in range(width):
                    total[:, i] += np.bincount(group, w * x[:, i], len(means))
                order = np.argsort(least, kind="stable")  # the last one of a group is its farthest
                last = np.full(len(means), -1)
                last[group[order]] = order
                better = np.flatnonzero((last >= 0) & (least[last] > far))
                far[better], farthest[better] = least[last[better]], x[last[better]]
        some = np.flatnonzero(n)
        lists = [pa.array(list(m[some]), pa.list_(pa.float64())) for m in (total, farthest)]
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array(c[some]) for c in (n, settled, far)), *lists], names=["grp", "n", "settled", "far", "total", "farthest"])

    sums = spots.select("x", "n").mapInArrow(run, "grp int, n double, settled double, far double, total array<double>, farthest array<double>")
    found = sums.groupBy("grp").agg(
        F.sum("n").alias("n"), F.sum("settled").alias("settled"), F.max("far").alias("far"), F.max_by("farthest", "far").alias("farthest"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
    )
    rows = found.orderBy("grp").collect()
    n = np.array([r.n for r in rows])
    return Pass(
        np.array([r.grp for r in rows]),
        np.array([[r[f"t{i}"] for i in range(width)] for r in rows]) / n[:, None],
        np.array([r.far for r in rows]),
        np.array([r.farthest for r in rows]),
        sum(r.settled for r in rows) / n.sum(),
    )


def find_centres(spots: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """Centres of ``k`` groups, none empty, for more than ``k`` distinct ``spots`` (``x``; ``n``, how many points)."""
    vectors = spots.select(array_to_vector("x").alias("features"), F.col("n").cast("double").alias("n"))
    fitted = KMeans(k=k, weightCol="n", seed=seed, maxIter=50).fit(vectors) if k > 1 else None
    own = means = np.array(fitted.clusterCenters()) if fitted else np.zeros((1, len(spots.first().x)))
    while True:
        now = _pass(spots, own, means)
        if own is not means and now.settled >= SETTLED:
            return own
        if len(now.groups) < k:
            # Each of these points lies apart from all centres, so it is not left alone again.
            order = np.argsort(-now.far, kind="stable")[: k - len(now.groups)]
            own = means = np.vstack([means[now.groups], now.far_points[order[now.far[order] > 0]]])
        else:
            own, means = means, now.means


def group_points(points: DataFrame, k: int) -> DataFrame:
    """Put each of ``points`` (``id``, ``x``) into one of ``k`` groups, numbered from 1, by their place. Equal
    points share a group. With at most ``k`` distinct points, each is a group. The centres, ``k`` short
    lists of numbers, are held by the driver."""
    spots = materialise(points.groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    if spots.limit(k + 1).count() > k:
        centres = find_centres(spots, k)
    else:
        centres = as_matrix([r.x for r in spots.select("x").orderBy("x").collect()])

    def run(batches):
        for batch in batches:
            group = _nearest(matrix(batch.column("x")), centres) + 1
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(group.astype(np.int32))], names=["id", "grp"])

    return points.select("id", "x").mapInArrow(run, "id string, grp int")
