"""Distributed running totals and percentiles against direct computations."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from riffbase.operators.relational import running_total, weighted_percentiles


def _table(spark):
    rnd = random.Random(5)
    rows = []
    # A hot group holding most rows, a few ordinary ones, a group with a single
    # value and one with two values, weights from 1 to 4, one NaN value.
    for i in range(3000):
        rows.append(("hot", round(rnd.uniform(-50, 50), 3), rnd.randint(1, 4)))
    for g in ("a", "b", "c"):
        for i in range(rnd.randint(5, 60)):
            rows.append((g, float(i * 3 % 17) + 0.5 * i, rnd.randint(1, 3)))
    rows += [("one", 7.0, 5), ("two", 1.0, 1), ("two", 2.0, 3), ("nan", 1.0, 2), ("nan", float("nan"), 1)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    # Collapse repeated (group, value) pairs, as the density plan does.
    return df.groupBy("g", "v").agg(F.sum("w").alias("w")).repartition(7)


def test_running_total_matches_sorted_sums(spark):
    df = _table(spark)
    got = {(r["g"], r["v"]): r["before"] for r in running_total(df, ["g", "v"], F.col("w"), "before", partitions=5).collect()}
    rows = sorted(((r["g"], r["v"], r["w"]) for r in df.collect()), key=lambda t: (t[0], math.isnan(t[1]), t[1]))
    acc = 0
    want = {}
    for g, v, w in rows:
        want[(g, v)] = acc
        acc += w
    assert len(got) == len(want)
    for k, before in want.items():
        match = [b for (g, v), b in got.items() if g == k[0] and (v == k[1] or (math.isnan(v) and math.isnan(k[1])))]
        assert match == [before], k


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_weighted_percentiles_match_spark_percentile(spark, partitions):
    df = _table(spark)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))] for r in weighted_percentiles(df, "g", "v", "w", probs, partitions).collect()}
    want_df = df.groupBy("g").agg(*[F.percentile("v", F.lit(p), F.col("w")).alias(f"q{i}") for i, p in enumerate(probs)])
    want = {r["g"]: [r[f"q{i}"] for i in range(len(probs))] for r in want_df.collect()}
    assert set(got) == set(want)
    for g in want:
        for a, b in zip(got[g], want[g]):
            assert (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (g, got[g], want[g])


def test_density_of_equal_values_uses_their_magnitude(spark):
    """A group of equal values beside an ordinary one, against a direct computation."""
    from riffbase.operators.density import group_density

    groups = {"equal": [100.036] * 7, "other": [90.0, 95.5, 101.0, 110.25, 120.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    widths = []
    for values in groups.values():
        n, mean = len(values), statistics.fmean(values)
        sd = 0.0 if len(set(values)) == 1 else statistics.stdev(values)
        q1, _, q3 = statistics.quantiles(values, n=4, method="inclusive")
        widths.append(0.9 * (min(sd, (q3 - q1) / 1.34) or sd or abs(mean) or 1) * n**-0.2)
    h = statistics.fmean(widths)
    everything = [v for vs in groups.values() for v in vs]
    lo, hi = min(everything) - 3 * h, max(everything) + 3 * h
    got = group_density(df, "g", "v", rel_min=None).collect()
    assert len(got) == 2 * 512
    for r in got:
        x = lo + (r["i"] - 1) * (hi - lo) / 511
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in groups[r["g"]]) / (len(groups[r["g"]]) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["x"], x, rel_tol=1e-9) and math.isclose(r["density"], want, rel_tol=1e-9)


def test_empty_and_single_row_inputs(spark):
    empty = spark.createDataFrame([], "g string, v double, w long")
    one = spark.createDataFrame([("a", 1.5, 3)], "g string, v double, w long")
    assert running_total(empty, ["g", "v"], F.col("w"), "before").collect() == []
    assert weighted_percentiles(empty, "g", "v", "w", [0.25]).collect() == []
    assert [tuple(r) for r in running_total(one, ["g", "v"], F.col("w"), "before").collect()] == [("a", 1.5, 3, 0)]
    assert [tuple(r) for r in weighted_percentiles(one, "g", "v", "w", [0.25, 0.5]).collect()] == [("a", 1.5, 1.5)]
