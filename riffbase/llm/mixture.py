"""Mixing sources to target weights with a hierarchical token budget.

Documents form a tree, such as domain, language, source. The token budget flows from
the root down: each node shares its budget among its children by their weights. A
subtree can take at most ``max_epochs`` times its tokens. What a child cannot take goes
to its siblings, again by weight, and only what a whole subtree cannot take goes to
the siblings of its ancestors.

For children with weights ``w`` and capacities ``c`` the share is ``min(c, x * w)``. With
the children ordered by ``c / w``, ``x`` is the largest of the levels at which the rest
of the budget would be spread over the rest of the children, so one window function
settles a whole tree level.

A source that gets ``e`` times its tokens and a rest is taken whole in ``e`` epochs. The
rest is the longest prefix that fits of the documents in seeded random order. The
order is cut into ``BUCKETS`` ranges of a hash; their token sums show in which range the
prefix ends, and only the documents of that range are put in order.

Everything is a DataFrame operation. Tokens are words between white space. A null text
has none and goes with any prefix that reaches it. Null levels are a branch of their
own. Equal rows are chosen one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffbase.session import materialise

BUCKETS = 4096

# Sources whose plan is broadcast (under 200 bytes each); more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(right[k + "_"])
    return same


def _renamed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(c + "_") if c in keys else F.col(c) for c in df.columns])


def _weight(level: Column, weights: Mapping[str, float]) -> Column:
    """A name's weight among its siblings; names without one weigh 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (name, float(w))])
    return F.coalesce(F.try_element_at(table, level), F.lit(1.0))


def share_budget(sources: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], total: float | None, max_epochs: float) -> DataFrame:
    """Add ``budget`` to ``sources`` (one row per leaf: the ``levels`` and ``supply``)."""
    top = sources.agg(F.coalesce(F.lit(total).cast("double"), F.sum("supply").cast("double")).alias("budget"))
    parents: DataFrame = top
    for depth in range(len(levels)):
        path, above = list(levels[: depth + 1]), list(levels[:depth])
        nodes = sources.groupBy(*path).agg((F.sum("supply") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(F.col(path[-1]), weights[depth]))
        parent = _renamed(parents, above)
        nodes = nodes.join(parent, _same(nodes, parent, above)).select(*path, "capacity", "weight", "budget")
        order = Window.partitionBy(*(above or [F.lit(0)])).orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), path[-1])
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", F.try_divide(F.col("budget") - before, rest))
        level = F.coalesce(F.max("level").over(Window.partitionBy(*(above or [F.lit(0)]))), F.lit(0.0))
        parents = nodes.select(*path, F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * level)).alias("budget"))
    leaf = _renamed(parents, levels)
    return sources.join(leaf, _same(sources, leaf, levels)).select(*sources.columns, "budget")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Sequence[Mapping[str, float]] = (),
    total_tokens: float | None = None,
    max_epochs: float = 4.0,
    seed: int = 7,
    text: str = "text",
) -> DataFrame:
    """Choose documents so that the tokens of the tree's branches follow the weights.

    ``levels`` are the tree's levels from the top, and ``weights`` may give weights by
    name for each of them. ``total_tokens`` is the budget, by default the tokens there
    are. Returns one row per chosen document and epoch: ``row`` (the whole input row),
    ``epoch`` (from 1), ``n_tokens`` and ``path`` (the level values).
    """
    names = [f"_level{i}" for i in range(len(levels))]
    weights = [*weights, *[{}] * (len(levels) - len(weights))]
    place = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith("map")])
    rows = docs.select(
        F.struct("*").alias("row"),
        *[x.cast("string").alias(n) for x, n in zip(levels, names)],
        F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
        place.alias("_place"),
        F.pmod(place, F.lit(BUCKETS)).cast("int").alias("_bucket"),
    )
    sums = materialise(rows.groupBy(*names, "_bucket").agg(F.sum("n_tokens").alias("n")))
    plan = share_budget(sums.groupBy(*names).agg(F.sum("n").alias("supply")), names, weights, total_tokens, max_epochs)
    # A source without any token is taken once.
    epochs = F.when(F.col("supply") == 0, F.lit(1.0)).otherwise(F.floor(F.col("budget") / F.greatest("supply", F.lit(1)) + 1e-9)).cast("int")
    plan = plan.withColumn("_epochs", epochs).withColumn("_rest", F.col("budget") - F.col("_epochs") * F.col("supply"))
    upto = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.withColumn("_upto", F.sum("n").over(upto))
    other = _renamed(plan, names)
    # The range of the order in which the rest runs out, and the tokens before it.
    over = running.join(other, _same(running, other, names)).where(F.col("_upto") > F.col("_rest"))
    cut = over.groupBy(*names).agg(F.min(F.struct("_bucket", (F.col("_upto") - F.col("n")).alias("before"))).alias("cut"))
    cut = _renamed(cut, names)
    plan = materialise(plan.join(cut, _same(plan, cut, names), "left").select(*names, "_epochs", "_rest", F.col("cut._bucket").alias("_cut"), F.col("cut.before").alias("_before")))
    plan = _renamed(plan, names)
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    planned = rows.join(plan, _same(rows, plan, names))
    inside = planned.where(~F.col("_bucket").eqNullSafe(F.col("_cut")))
    inside = inside.withColumn("_copies", F.col("_epochs") + F.when((F.col("_bucket") < F.coalesce("_cut", F.lit(BUCKETS))) & (F.col("_rest") > 0), 1).otherwise(0))
    order = Window.partitionBy(*names).orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.col("_before") + F.sum("n_tokens").over(order) <= F.col("_rest")
    edge = planned.where(F.col("_bucket") == F.col("_cut")).withColumn("_copies", F.col("_epochs") + F.when(fits, 1).otherwise(0))
    chosen = inside.unionByName(edge).where(F.col("_copies") > 0)
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("epoch"), "n_tokens", F.array(*names).alias("path"))
