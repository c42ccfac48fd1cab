"""Grouped Gaussian kernel density curves, the numbers behind ridge plots.

Definition, per group of rows (``value`` column, repeats kept):

1. For each group with two or more values, ``bw = 0.9 * min(sd, IQR / 1.34) *
   n^(-1/5)`` with the sample standard deviation and linearly interpolated
   quartiles. If that minimum is 0, ``sd`` is used, then ``|value|``, then 1.
2. All groups share one bandwidth ``h``: the mean of those ``bw``.
3. The grid has 512 points, ``i = 1..512``, in equal steps from the overall
   ``min - 3h`` to ``max + 3h``. Groups with fewer than three values get no curve.
4. ``density(x) = sum_v exp(-((x - v) / h)^2 / 2) / (n * h * sqrt(2 pi))``.
5. Points below ``rel_min`` (0.05) times the highest density of all groups are
   dropped.

The plan first collapses rows to ``(group, value, weight)`` with a partial
aggregate, so repeated values cost one kernel each and a hot group is combined
map-side. Quartiles are exact, with the weight as frequency, from running weight
totals in (group, value) order (``weighted_percentiles``), which never gather a
group's values in one task.
The kernel sums over the 512 grid points are computed per partition
with numpy (``kernel_sums``) and added up with a ``groupBy``: work grows with
distinct values times 512, never with raw rows times 512, and no group is ever
gathered into one task. The per-group statistics table has one row per group.

The collapsed rows feed two passes (the statistics that fix the shared
bandwidth, then the kernel sums), and the summed points feed two more (the
global peak, then the trim), so both are written once to the checkpoint folder
instead of recomputing the input plan, often a wide join, for every pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.operators.relational import weighted_percentiles
from riffbase.session import materialise

GRID_POINTS = 512

KERNEL_SCHEMA = "g string, i int, x double, s double"


def kernel_sums(rows: DataFrame, grid_points: int = GRID_POINTS) -> DataFrame:
    """Partial kernel sums ``sum_v w * exp(-z^2 / 2)`` per group and grid point.

    ``rows`` carries ``g, v, w, h, x0, dx``. A task adds up its Arrow batches with
    vectorised numpy (no per-group Python loop) and emits ``grid_points`` sums for each
    group it has met once, at its end; a ``groupBy(g, i)`` then adds the partial sums up.
    """

    def tasks(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = np.arange(grid_points, dtype=np.float64)
        place: dict[str, int] = {}
        grid = np.zeros((0, grid_points))
        sums = np.zeros((0, grid_points))
        for pdf in it:
            codes, groups = pd.factorize(pdf["g"])
            # Rows sorted by group, so each block reduces with one reduceat.
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            v, w, h, x0, dx = (pdf[c].to_numpy(np.float64)[order] for c in ("v", "w", "h", "x0", "dx"))
            first = np.unique(codes, return_index=True)[1]
            fresh = [i for i, g in enumerate(groups) if g not in place]
            place |= {groups[i]: len(place) + j for j, i in enumerate(fresh)}
            grid = np.vstack([grid, x0[first[fresh], None] + steps * dx[first[fresh], None]])
            sums = np.vstack([sums, np.zeros((len(fresh), grid_points))])
            row = np.array([place[g] for g in groups], int)
            # Blocks of rows bound the temporary rows x grid matrix.
            for lo in range(0, len(v), 2048):
                sl = slice(lo, lo + 2048)
                c = codes[sl]
                z = (x0[sl, None] + steps * dx[sl, None] - v[sl, None]) / h[sl, None]
                k = np.exp(-0.5 * z * z) * w[sl, None]
                starts = np.flatnonzero(np.r_[True, c[1:] != c[:-1]])
                sums[row[c[starts]]] += np.add.reduceat(k, starts, axis=0)
        yield pd.DataFrame(
            {
                "g": np.repeat(np.array(list(place), dtype=object), grid_points),
                "i": np.tile(np.arange(1, grid_points + 1, dtype=np.int32), len(place)),
                "x": grid.ravel(),
                "s": sums.ravel(),
            }
        )

    return rows.select(F.col("g").cast("string").alias("g"), "v", "w", "h", "x0", "dx").mapInPandas(tasks, KERNEL_SCHEMA)


def group_density(
    df: DataFrame,
    group: str,
    value: str,
    grid_points: int = GRID_POINTS,
    rel_min: float | None = 0.05,
    weight: str | None = None,
) -> DataFrame:
    """Density curves of ``value`` per ``group``: ``group, i, x, density``.

    ``weight`` names an optional integer column: a row with weight ``k`` counts
    as ``k`` repeated rows.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    collapsed = (
        df.select(F.col(group).cast("string").alias("g"), F.col(value).cast("double").alias("v"), w.alias("_w"))
        .where(F.col("g").isNotNull() & F.col("v").isNotNull())
        .groupBy("g", "v")
        .agg(F.sum("_w").alias("w"))
    )
    # The kernel pass costs grid_points exponentials per collapsed row, so it is
    # dealt out by (group, value), which is unique after the collapse.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    collapsed = materialise(collapsed.repartition(parts, "g", "v"))
    moments = collapsed.groupBy("g").agg(
        F.sum("w").alias("n"),
        (F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("mean"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    )
    # Squares are summed around the mean: a difference of large sums would leave
    # equal values with a small spread of their own.
    apart = F.sum(F.col("w") * F.pow(F.col("v") - F.col("mean"), F.lit(2.0))).alias("squares")
    squares = collapsed.join(moments.select("g", "mean"), "g").groupBy("g").agg(apart)
    exact = weighted_percentiles(collapsed, "g", "v", "w", [0.25, 0.75])
    quartiles = exact.select("g", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    stats = moments.join(squares, "g").join(quartiles, "g").withColumn("any_v", F.col("lo"))
    sd = F.when(F.col("lo") == F.col("hi"), 0.0).otherwise(F.sqrt(F.try_divide("squares", F.col("n") - 1)))
    iqr_sd = (F.col("q3") - F.col("q1")) / F.lit(1.34)
    lo_spread = F.least(sd, iqr_sd)
    # Fallbacks when the spread is 0: sd, then the magnitude of the value, then 1.
    spread = (
        F.when(lo_spread > 0, lo_spread)
        .when(sd > 0, sd)
        .when(F.abs("any_v") > 0, F.abs("any_v"))
        .otherwise(F.lit(1.0))
    )
    bw = F.lit(0.9) * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    per_group = stats.select("g", "n", "lo", "hi", F.when(F.col("n") >= 2, bw).alias("bw"))
    overall = per_group.agg(
        F.avg("bw").alias("h"), F.min("lo").alias("glo"), F.max("hi").alias("ghi")
    )
    start = F.col("glo") - 3 * F.col("h")
    step = (F.col("ghi") - F.col("glo") + 6 * F.col("h")) / F.lit(grid_points - 1)
    curved = per_group.where(F.col("n") >= 3).select("g", "n")
    params = materialise(
        curved.withColumn("_one", F.lit(1))
        .join(F.broadcast(overall.withColumn("_one", F.lit(1))), "_one")
        .select("g", "n", "h", start.alias("x0"), step.alias("dx"))
    )
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    partial = kernel_sums(collapsed.join(params, "g"), grid_points)
    points = (
        partial.groupBy("g", "i")
        .agg(F.first("x").alias("x"), F.sum("s").alias("s"))
        .join(params.select("g", norm.alias("norm")), "g")
        .select("g", "i", "x", (F.col("s") / F.col("norm")).alias("density"))
    )
    if rel_min is not None:
        points = materialise(points)
        peak = points.agg(F.max("density").alias("_peak")).withColumn("_one", F.lit(1))
        points = (
            points.withColumn("_one", F.lit(1))
            .join(F.broadcast(peak), "_one")
            .where(F.col("density") >= rel_min * F.col("_peak"))
        )
    return points.select(F.col("g").alias(group), F.col("i").cast("int").alias("i"), "x", "density")
