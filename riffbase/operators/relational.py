"""Relational building blocks that plain DataFrame calls do not give directly.

* ``keep_first``: the first row per key in a given order, as an aggregate
  (``min`` over a struct) so it is combined map-side and a hot key never
  gathers its rows in one task, unlike a window.
* ``running_total`` and ``number_rows``: running sums and 1-based positions
  in a global order without funnelling every row through one partition
  (range partitions plus the offset of each from a table with one row per
  partition).
* ``weighted_percentiles``: exact per-group percentiles from those running
  sums, with no group's values gathered in one task.
* ``id_batches``: consecutive ids cut into fixed-size request batches.
* ``at_group_extreme``: all rows tied at their group's minimum or maximum.
* ``first_per_group``: the first ``k`` rows of each group with their ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffbase.session import materialise


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts first on ``order`` (ascending).

    ``order`` must break all ties within a key, otherwise an arbitrary tied row
    wins. Null keys form one group each, as in ``groupBy``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    sort_struct = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.min(sort_struct).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def running_total(
    df: DataFrame,
    order: Sequence[str],
    weight: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in the
    global ``order`` (0 for the first row).

    A window over the whole table moves every row into a single task. Here the
    rows are range-partitioned by ``order`` and written once with the number of
    their partition; a row's total is its running sum within its partition plus
    the sums of all earlier partitions, from a table with one row for each.
    ``order`` must be unique for a deterministic result.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_w", weight).repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = materialise(ranged)
    sums = ranged.groupBy("_part").agg(F.sum("_w").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_part", "_w", "_local", "_off")
    )


def number_rows(df: DataFrame, order: Sequence[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the global ``order``,
    as the count of earlier rows plus one (see :func:`running_total`)."""
    counted = running_total(df, order, F.lit(1).cast("long"), "_before", partitions)
    return counted.withColumn(name, (F.col("_before") + 1).cast("long")).drop("_before")


def weighted_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    weight: str,
    probs: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact percentiles of ``value`` per ``group``, each row counted
    ``weight`` times, with the interpolation of Spark's ``percentile``: at
    position ``p * (n - 1)`` between the values ranked at its floor and ceiling.

    Values must be non-null and unique within a group (a collapsed table).
    Instead of one buffer of all of a group's values in one task, every row
    learns the range of 0-based ranks it covers from a running total in
    (group, value) order; a ``groupBy`` then picks the rows covering the wanted
    ranks. Returns ``group`` and ``q0, q1, ...`` in the order of ``probs``.
    """
    ranked = running_total(
        df.select(group, value, weight), [group, value], F.col(weight).cast("long"), "_before", partitions
    )
    starts = ranked.groupBy(group).agg(F.min("_before").alias("_start"), F.sum(weight).cast("long").alias("_n"))
    rows = ranked.join(starts, group).select(
        group, value, "_n", (F.col("_before") - F.col("_start")).alias("_lo"), (F.col("_before") - F.col("_start") + F.col(weight)).alias("_hi")
    )
    picks = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        for side, rank in (("l", F.floor(pos)), ("h", F.ceil(pos))):
            covers = (F.col("_lo") <= rank) & (rank < F.col("_hi"))
            picks.append(F.max(F.when(covers, F.col(value))).alias(f"_{side}{i}"))
    chosen = rows.groupBy(group).agg(F.first("_n").alias("_n"), *picks)
    out = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.col(f"_l{i}").cast("double"), F.col(f"_h{i}").cast("double")
        between = (F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi
        out.append(F.when((F.floor(pos) == F.ceil(pos)) | (lo == hi), lo).otherwise(between).alias(f"q{i}"))
    return chosen.select(group, *out)


def id_batches(df: DataFrame, id_col: str, pos_col: str, size: int) -> DataFrame:
    """Cut ids numbered 1.. by ``pos_col`` into consecutive batches of ``size``.

    Returns ``batch_no`` (from 1), ``request_key`` (the batch's ids joined by
    ``,`` in position order) and ``n_ids``. Each group holds at most ``size``
    ids, so collecting a batch is bounded. No ids give no batches.
    """
    batched = df.select(
        ((F.col(pos_col) - 1) / F.lit(size)).cast("long").alias("_b"),
        F.struct(F.col(pos_col).alias("p"), F.col(id_col).alias("id")).alias("_e"),
    )
    grouped = batched.groupBy("_b").agg(F.array_sort(F.collect_list("_e")).alias("_ids"))
    return grouped.select(
        (F.col("_b") + 1).alias("batch_no"),
        F.array_join(F.col("_ids.id"), ",").alias("request_key"),
        F.size("_ids").alias("n_ids"),
    )


def at_group_extreme(
    df: DataFrame, keys: Sequence[str], value: str, extreme: str = "min"
) -> DataFrame:
    """Rows whose ``value`` equals their group's minimum (or maximum); ties kept.

    The extreme is an aggregate joined back on the keys, so a large group is
    combined map-side rather than sorted in one task.
    """
    agg = F.min(value) if extreme == "min" else F.max(value)
    ext = df.groupBy(*keys).agg(agg.alias("_ext"))
    ext = ext.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_ext")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = df.join(ext, cond)
    return joined.filter(F.col(value) == F.col("_ext")).select(*df.columns)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``keys`` in an order without ties, numbered from 1 in ``rank``.

    Spark applies the limit on the rank before the shuffle too (``WindowGroupLimit`` in the
    plan), so a task receives at most ``k`` rows of a group from each other task.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, place.cast("int")).where(F.col(rank) <= k)


def share_within(df: DataFrame, count_col: str, partition: Sequence[str], name: str = "prop") -> DataFrame:
    """``count / sum(count)`` within ``partition``, or over the whole table
    when ``partition`` is empty.

    Meant for aggregated tables. The grand total is a one-row aggregate joined
    back by broadcast, so no window pulls the table into one partition.
    """
    if partition:
        return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition)))
    # The total and the rows both read the aggregated table; it is written
    # once so its upstream plan is not computed twice.
    df = materialise(df)
    total = df.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.withColumn(name, F.col(count_col) / F.col("_total")).drop("_one", "_total")


def one_row_join(frames: Sequence[DataFrame]) -> DataFrame:
    """Put several one-row aggregates side by side in one row.

    Each input is a global aggregate (exactly one row), so the equi-join on a
    constant key pairs one row with one row.
    """
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    out = keyed[0]
    for f in keyed[1:]:
        out = out.join(f, "_one")
    return out.drop("_one")
