"""Joins on keys of which a few hold a large share of the rows.

All rows of a key meet in one task of a join. Here the rows of a frequent key are dealt
to several parts, and the matching row of the other side is repeated for each part. A
key is frequent if it holds more than one in ``SHARE`` rows, so there are fewer than
``SHARE`` frequent keys, and their parts add up to less than twice as many, at any size
of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.session import materialise

SHARE = 1000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The frequent keys of ``rows`` with ``_parts``, the number of parts for each."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.count()
    return materialise(counts.where(F.col("_n") * SHARE > total).select(key, F.ceil(F.col("_n") * SHARE / max(total, 1)).cast("int").alias("_parts")))


def dealt(rows: DataFrame, frequent: DataFrame, key: str, by: Column) -> DataFrame:
    """``rows`` with ``_part``, chosen by the value ``by`` for frequent keys and 0 for others."""
    marked = rows.join(F.broadcast(frequent), key, "left")
    return marked.withColumn("_part", F.pmod(F.xxhash64(by), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts")


def repeated(facts: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``facts``, a few rows per key, once for each ``_part`` of its key."""
    marked = facts.join(F.broadcast(frequent), key, "left")
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    return marked.withColumn("_part", F.explode(parts)).drop("_parts")


def join_facts(rows: DataFrame, facts: DataFrame, key: str, by: Column) -> DataFrame:
    """Left join of ``rows`` with ``facts`` (at most one row per ``key``). ``rows`` is read
    several times and should be a written table."""
    frequent = frequent_keys(rows, key)
    return dealt(rows, frequent, key, by).join(repeated(facts, frequent, key), [key, "_part"], "left").drop("_part")
