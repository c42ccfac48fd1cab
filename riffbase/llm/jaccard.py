"""Near-duplicate documents by an exact Jaccard join of their shingle sets.

Two documents are linked when their sets of ``k``-word shingles have a Jaccard
similarity of at least ``percent``. The join is a grouped prefix join:

* Shingles have one global order: those that stand in many documents come last,
  otherwise by fingerprint. Two linked sets must share one of their first
  ``n - ceil(percent * n) + 1`` shingles, their **prefixes**.
* Documents with equal sets are one **class**; classes with equal size and prefix are one
  **group**. Only groups are joined, and pairs must pass a size and a position filter.
* Group pairs are **expanded** to classes, whose whole prefixes are compared, and what
  is left is **verified** on the whole texts.

Large families of near copies would still give very many pairs. So the join has two
rounds. In the first, each group is compared only with the most central group among
those that share a prefix shingle (the one with the fewest rare shingles before it),
which connects a family through its original. In the second, all remaining pairs are
compared, except for those already connected. No pair between two components is left out.

``common_shingles`` finds the shingles that stand in many documents by counting all of
them in a distributed table. Which ones it names changes the cost, never the result.

A document with fewer than ``k`` words has one shingle of all its words. Documents
without words, or without a text, are linked with nothing. Rows that repeat an id count
as one document that has the links of all its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffbase.llm.graph import connected_components
from riffbase.llm.text import NON_SPACE, find_words, mix, pieces, shingle_hashes, text_bytes
from riffbase.session import materialise

# A shingle that stands in more documents than this is common.
COMMON = 64
# Common shingles known to every worker (4 bytes each): the most frequent ones.
MAX_COMMON = 2_000_000
# The counting table has 2^RANGE_BITS ranges with 2^16 counters each.
RANGE_BITS = 14

# Size of the table that marks the documents to be compared, half a megabyte.
ID_MARKS = 1 << 22

SET_SCHEMA = "doc_id long, n int, set_key long, set_check long, prefix_key long, prefix array<long>"


def document_shingles(data: np.ndarray, offsets: np.ndarray, k: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each document in the global order, and offsets."""
    words = find_words(data, offsets, NON_SPACE)
    shingles, bounds = shingle_hashes(words.hashes(), words.offsets, k)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    last = np.isin(slots(shingles), common) if common is not None and len(common) else np.zeros(len(shingles), bool)
    order = np.lexsort((shingles, last, doc))
    shingles, doc = shingles[order], doc[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    return shingles[new], np.searchsorted(doc[new], np.arange(len(bounds)))


def slots(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle in the counting table."""
    return (shingles >> np.uint64(48 - RANGE_BITS)).astype(np.uint32) & np.uint32((1 << (16 + RANGE_BITS)) - 1)


def common_shingles(docs: DataFrame, k: int) -> np.ndarray:
    """Sorted slots of the shingles that stand in more than ``COMMON`` documents."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for _, data, offsets in pieces(batches):
            kept.append(slots(document_shingles(data, offsets, k)[0]))
            size += len(kept[-1])
            if size > 8_000_000:
                yield _ranges(np.sort(np.concatenate(kept)))
                kept, size = [], 0
        if size:
            yield _ranges(np.sort(np.concatenate(kept)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come ordered by range, so one range of counters is held at a time.
        current, counts = -1, np.zeros(1 << 16, np.int64)
        for batch in batches:
            for at, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                if at != current:
                    yield _frequent(current, counts)
                    current, counts = at, np.zeros(1 << 16, np.int64)
                counts += np.bincount(np.frombuffer(values.as_buffer(), np.uint16), minlength=1 << 16)
        yield _frequent(current, counts)

    packed = docs.select("text").mapInArrow(pack, "range int, counters binary")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = packed.repartition(n, "range").sortWithinPartitions("range").mapInArrow(count, "slot long, n long")
    top = counted.orderBy(F.desc("n"), "slot").limit(MAX_COMMON).select("slot").toArrow()
    return np.sort(top["slot"].to_numpy().astype(np.uint32))


def _ranges(sorted_slots: np.ndarray) -> pa.RecordBatch:
    bounds = np.searchsorted(sorted_slots, np.arange((1 << RANGE_BITS) + 1, dtype=np.int64) << 16)
    used = np.flatnonzero(np.diff(bounds))
    counters = pa.Array.from_buffers(
        pa.binary(), len(used), [None, pa.py_buffer((np.append(bounds[used], bounds[-1]) * 2).astype(np.int32)), pa.py_buffer(sorted_slots.astype(np.uint16))]
    )
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), counters], names=["range", "counters"])


def _frequent(at: int, counts: np.ndarray) -> pa.RecordBatch:
    found = np.flatnonzero(counts > COMMON)
    return pa.RecordBatch.from_arrays([pa.array(found + (at << 16)), pa.array(counts[found])], names=["slot", "n"])


def shingle_sets(docs: DataFrame, k: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document the size of its set, two keys of the set, and its prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            shingles, bounds = document_shingles(data, offsets, k, shared.value)
            n = np.diff(bounds)
            total = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(np.stack([shingles, mix(shingles ^ np.uint64(k))]), axis=1, dtype=np.uint64)], axis=1)
            keys = total[:, bounds[1:]] - total[:, bounds[:-1]]
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            upto = np.concatenate([[0], np.cumsum(length)])
            prefix = shingles[np.repeat(bounds[:-1] - upto[:-1], length) + np.arange(upto[-1])]
            marks = np.concatenate([[np.uint64(0)], np.cumsum(mix(prefix ^ np.uint64(1)), dtype=np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(n.astype(np.int32)),
                    *(pa.array(x.view(np.int64)) for x in keys),
                    pa.array((marks[upto[1:]] - marks[upto[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(prefix.view(np.int64))),
                ],
                names=["doc_id", "n", "set_key", "set_check", "prefix_key", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SET_SCHEMA)


def can_link(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Size and position filter for sets whose first shared shingle stands at these places."""
    needed = F.ceil(percent * (n + other_n) / (100 + percent) - 1e-9)
    sizes = (100 * n >= percent * other_n) & (100 * other_n >= percent * n)
    return sizes & (F.least(n - at, other_n - other_at) >= needed)


def could_link(least: str, most: str, ahead: Column | str, percent: int) -> Column:
    """Whether any sets of two parts can pass :func:`can_link`. A part has sets of ``least`` to ``most``
    shingles, with at most ``ahead`` from the shared one on; the other's columns end in ``_``."""
    least, most, ahead = (F.col(c) if isinstance(c, str) else c for c in (least, most, ahead))
    sizes = (100 * most >= percent * F.col("least_")) & (100 * F.col("most_") >= percent * least)
    return sizes & (F.least(ahead, F.col("ahead_")) >= F.ceil(percent * (least + F.col("least_")) / (100 + percent) - 1e-9))


def prefixes_fit(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose prefixes share enough shingles.

    Of two prefixes, one ends first in the global order, and the shingles it does not
    share stand in no common set. So at most the shared ones and the rest of that
    document can be common.
    """
    pairs = materialise(pairs.distinct())
    sets = among(sets, pairs)
    one = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("prefix").alias("prefix_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("prefix").alias("prefix_b"))
    rest = F.greatest(F.col("n_a") - F.size("prefix_a"), F.col("n_b") - F.size("prefix_b"))
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + rest
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9)
    return pairs.join(two, "b").join(one, "a").where(most >= needed).select("a", "b").distinct()


def among(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may stand in ``pairs``, so that a join need not shuffle
    most others. Their ids are marked in a table of ``ID_MARKS`` bits."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(ID_MARKS)).cast("int")
    marks = np.zeros(ID_MARKS, bool)
    marks[wanted.select(mark.alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    @F.arrow_udf("boolean")
    def marked(at: pa.Array) -> pa.Array:
        at = at.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return docs.where(marked(mark))


def verify(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``: document ids) whose whole texts are similar enough."""
    texts = materialise(among(docs, pairs))
    sides = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    sides = sides.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(iter([batch]), "text_a"):
                a, a_bounds = document_shingles(data, offsets, k)
                b, b_bounds = document_shingles(*text_bytes(rows.column(3)), k)
                n = len(offsets) - 1
                # Shingles are told apart by pair, so one sorted array serves all pairs.
                salt = mix(np.arange(1, n + 1, dtype=np.uint64))
                of_a, of_b = np.repeat(np.arange(n), np.diff(a_bounds)), np.repeat(np.arange(n), np.diff(b_bounds))
                held = np.isin(b ^ salt[of_b], a ^ salt[of_a])
                shared = np.bincount(of_b[held], minlength=n)
                union = np.diff(a_bounds) + np.diff(b_bounds) - shared
                good = (100 * shared >= percent * union) & (union > 0)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], names=["a", "b"]).filter(pa.array(good))

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def without_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of near copies: that with the smallest ``doc_id``.

    Rows are told apart by id and text, so a row that repeats an id goes only if its text is
    a near copy too. Rows without an id are kept.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = docs.where("doc_id is not null")
    linked = link_documents(named.select(key.alias("doc_id"), "text"), k, percent).withColumnRenamed("doc_id", "key")
    ids = named.select(key.alias("key"), F.col("doc_id").cast("long").alias("id")).distinct()
    stay = linked.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("least")).select("least.key")
    kept = named.select(F.struct("*").alias("row"), key.alias("key")).join(stay, "key", "left_semi")
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return kept.withColumn("place", place).where("place = 1").select("row.*").union(docs.where("doc_id is null"))


def link_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate classes of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    can be reached over links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = materialise(shingle_sets(docs, k, percent, common_shingles(docs, k)))
    filled = sets.where("n > 0 and doc_id is not null")
    key = ["n", "set_key", "set_check"]
    classes = materialise(filled.groupBy(*key, "prefix_key").agg(F.min("doc_id").alias("id")))
    groups = filled.groupBy("n", "prefix_key").agg(F.min(F.struct("doc_id", "prefix")).alias("g")).select(F.col("g.doc_id").alias("g"), "n", F.posexplode("g.prefix").alias("at", "shingle"))
    # Sizes within a band can be linked; the most central group of each is its pivot.
    band = F.floor(F.log(F.col("n").cast("double")) / -math.log(percent / 100))
    pivot = F.min(F.struct("at", "g", "n")).over(Window.partitionBy("shingle", band))
    held = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = materialise(groups.withColumn("held", held).where("held > 1").withColumn("pivot", pivot).drop("held"))
    members = classes.join(classes.groupBy("n", "prefix_key").agg(F.min("id").alias("g"), F.count(F.lit(1)).alias("size")), ["n", "prefix_key"])
    members = materialise(members.select("g", "id", "n", "size"))

    central = shared.where(F.col("pivot.g") != F.col("g")).where(can_link(F.col("n"), F.col("at"), F.col("pivot.n"), F.col("pivot.at"), percent))
    central = central.select(F.col("pivot.g").alias("a"), "g").distinct().join(members.select("g", F.col("id").alias("b")), "g").select("a", "b")
    within = members.where("id <> g").select(F.col("g").alias("a"), F.col("id").alias("b"))
    links = materialise(verify(materialise(prefixes_fit(central.union(within), sets, percent)), docs, k, percent))

    # Whatever is not yet connected is compared pair by pair.
    labels = connected_components(links)
    known = members.join(labels, members["id"] == labels["node"], "left").select("g", "id", "n", "size", F.coalesce("component", "id").alias("part"))
    entries = shared.select("shingle", "g", "at").join(known, "g").select("shingle", "at", "id", "n", "part")
    entries = entries.union(known.where("size > 1").select(F.xxhash64("g"), F.lit(0), "id", "n", "part"))
    entries = materialise(entries)
    open_shingles = entries.groupBy("shingle").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("shingle")
    # Connected parts are paired first, so members of one part never meet each other. A
    # member goes on to another part only if a set of that part's sizes and places could fit.
    left = materialise(entries.join(open_shingles, "shingle"))
    parts = left.groupBy("shingle", "part").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("at")).alias("ahead"))
    others = parts.select("shingle", *[F.col(c).alias(f"{c}_") for c in ("part", "least", "most", "ahead")])
    both = parts.alias("p").join(others.alias("o"), (F.col("p.shingle") == F.col("o.shingle")) & (F.col("part") < F.col("part_")) & could_link("least", "most", "ahead", percent))
    both = both.select(F.col("p.shingle").alias("shingle_"), F.col("part").alias("from"), "part_", "least_", "most_", "ahead_")
    fits = could_link("n", "n", F.col("n") - F.col("at"), percent)
    some = left.join(both, (F.col("shingle") == F.col("shingle_")) & (F.col("part") == F.col("from")) & fits).select("shingle", "at", "id", "n", "part_")
    right = left.select("shingle", *[F.col(c).alias(f"{c}_") for c in ("at", "id", "n", "part")])
    pair = can_link(F.col("n"), F.col("at"), F.col("n_"), F.col("at_"), percent)
    rest = some.alias("s").join(right.alias("r"), (F.col("s.shingle") == F.col("r.shingle")) & (F.col("s.part_") == F.col("r.part_")) & pair)
    rest = rest.select(F.col("id").alias("a"), F.col("id_").alias("b"))
    more = materialise(verify(materialise(prefixes_fit(rest, sets, percent)), docs, k, percent))
    # Rows that repeat an id tie the classes of their texts together.
    same_id = filled.join(classes, [*key, "prefix_key"]).where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = connected_components(links.union(more).union(same_id))
    return sets.join(found, sets["doc_id"] == found["node"], "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
