"""How document filters overlap, and what their order changes.

Every filter is judged on every document, also on documents that another filter would
have removed. A document then is a combination of failed filters, and the few
combinations with their counts answer what each filter removes in any order, without
running the filters again.

Filters on a document's own text are column expressions. The filter for exact copies
needs other documents: a document fails it if the same text stands under a smaller
``doc_id`` anywhere in the table. Only texts whose hash occurs more than once can match.
Those are joined (left semi) with the smallest id of each such text on hash, exact text
and a smaller id. Texts with a large share of all copies are spread over many tasks.
The ids found are united with the failures of the other filters and counted.

A null text is an empty one, and a null ``doc_id`` is smaller than none. Rows with equal
ids and texts are counted one by one and are not copies of each other. A null part is
the part ``''``. Documents without a label count as neither good nor toxic; a document
with several labels is good or toxic if one of them says so. An empty table gives no
rows. Other columns of ``docs`` are ignored.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.llm.hot_keys import dealt, frequent_keys, repeated
from riffbase.session import materialise

# Hashes of repeated texts up to this number (about 50 MB) are broadcast to find the
# texts to compare; a larger set is joined by a shuffle.
BROADCAST_HASHES = 1_000_000
# All orders of more filters than this would be over 40,000 rows for each part.
MOST_FILTERS = 8

SPACE = r"[\x20\x09-\x0D]+"


def quality_filters(text: str = "text") -> dict[str, Column]:
    """Failure conditions on a document's own text: A, under 200 words; B, under half of
    the words distinct; C, over 2 % capital letters A-Z; D, a character of ``#$%&*|``."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": F.col(text).rlike(r"[#$%&*|]"),
    }


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (``doc_id``, ``text``, ``hash``) whose text a smaller id has too."""
    groups = materialise(texts.groupBy("hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("hash"))
    few = groups.count() <= BROADCAST_HASHES
    copies = texts.join(F.broadcast(groups) if few else groups, "hash", "left_semi")
    frequent = frequent_keys(copies.select("hash"), "hash")
    first = copies.groupBy("hash", "text").agg(F.min("doc_id").alias("_first"))
    rows = dealt(copies, frequent, "hash", F.col("doc_id")).alias("rows")
    first = repeated(first, frequent, "hash").alias("first")
    same = [F.col(f"rows.{c}") == F.col(f"first.{c}") for c in ("hash", "_part", "text")]
    return rows.join(first, [*same, F.col("_first") < F.col("rows.doc_id")], "left_semi").drop("_part")


def failures(docs: DataFrame, filters: dict[str, Column], copies: str, part: str = "source") -> DataFrame:
    """Failed filters of each document: ``doc_id``, ``part``, ``failed`` (the bit ``2**i``
    for filter ``i``, ``copies`` being the last) and ``n``, the number of equal rows."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    own = texts.select("doc_id", "hash", "part", bits.cast("int").alias("failed"), F.lit(1).alias("n"))
    later = later_copies(texts).select("doc_id", "hash", "part", F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("n"))
    # Rows with the same id and text fail the same filters.
    found = own.unionByName(later).groupBy("doc_id", "hash", "part").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    return found.drop("hash")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E", part: str = "source") -> DataFrame:
    """Effects of each filter at each place of each order, per value of ``part``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Columns: ``part``,
    ``filter_order``, ``step``; ``kept`` and ``removed`` by this step; ``redundant``,
    failing this filter but removed before; ``unique_fails``, failing no other filter;
    ``good_lost`` and ``toxic_lost`` among the removed; ``shapley``, what the filter
    removes summed over all orders.
    """
    filters = quality_filters() if filters is None else filters
    names = [*filters, copies]
    if len(names) > MOST_FILTERS:
        raise ValueError(f"{len(names)} filters; at most {MOST_FILTERS} can be audited in all orders")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = failures(docs, filters, copies, part).join(marks, "doc_id", "left")
    counts = judged.groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    )

    # What a filter does depends on the set of filters before it, not on their order.
    spark, bit = docs.sparkSession, {name: 1 << i for i, name in enumerate(names)}
    steps = [("".join(o), i + 1, bit[x], sum(bit[y] for y in o[:i])) for o in permutations(names) for i, x in enumerate(o)]
    orders = spark.createDataFrame(steps, "filter_order string, step int, mine int, before int")
    sets = sorted({(mine, before) for _, _, mine, before in steps})
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("mine"), F.lit(b).alias("before")) for m, b in sets]))
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.col("failed").bitwiseAND(F.col("mine")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    effects = counts.select("*", each).groupBy("part", "mine", "before").agg(
        total(reached & ~fails).alias("kept"),
        total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.col("failed") == F.col("mine")).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"),
    )
    ways = {before: factorial(before.bit_count()) * factorial(len(names) - 1 - before.bit_count()) for _, before in sets}
    often = F.create_map(*[F.lit(x) for pair in ways.items() for x in pair])[F.col("before")]
    effects = materialise(effects.withColumn("_all", F.col("removed") * often))
    shapley = effects.groupBy("part", "mine").agg(F.sum("_all").cast("long").alias("shapley"))
    found = effects.join(shapley, ["part", "mine"]).join(F.broadcast(orders), ["mine", "before"])
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
