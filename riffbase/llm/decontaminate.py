"""Benchmark decontamination: Wu-Manber search for benchmark passages in documents.

A window is ``window`` consecutive words of a benchmark item; a shorter item is one
window of all its words. Documents are searched for all windows at once, word by
word rather than byte by byte, so line breaks and punctuation do not hide a copy:

* the **shift table** is indexed by a hash of a block of (up to) three words and
  says how far the search may move on: most blocks occur in no window, and the
  search then skips ``window - 2`` words;
* a block that ends some window has shift 0 and opens the **bucket** of the windows
  with that suffix;
* these windows are **compared word for word**. Words are compared by their 64-bit
  fingerprints.

Many stretches of text are searched side by side with array operations.

Windows are distributed over blocks of at most ``max_windows``, so what a worker
holds is bounded; every block is searched in all documents. Usually there is one
block, and then the job has no shuffle.

A null or empty text has no words and no hits. A null or wordless item matches
nothing; an item without an id marks words but is not listed. Repeated items and
repeated documents are handled like any others. An empty benchmark finds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffbase.llm.text import find_words, mix, pieces, span_hashes, text_column

WINDOW_SCHEMA = "item_id string, words array<long>"
HIT_SCHEMA = "doc_id long, text_key long, n_words int, spans array<struct<first:int,last:int>>, items array<string>"

# Windows searched at once: about 200 bytes each in every worker.
MAX_WINDOWS = 500_000

# Consecutive window starts that one search lane walks through.
LANE = 128


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every window of every item as word fingerprints (``item_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            hashes = words.hashes().view(np.int64)
            ids, found = [], []
            for item, first, last in zip(rows.column(0).to_pylist(), words.offsets[:-1], words.offsets[1:]):
                for at in range(first, max(last - window + 1, min(first + 1, last))):
                    ids.append(item)
                    found.append(hashes[at : min(at + window, last)])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.list_(pa.int64()))], names=["item_id", "words"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(run, WINDOW_SCHEMA).distinct()


@dataclass
class Patterns:
    """Windows of one length with their search tables."""

    words: np.ndarray  # distinct windows x length, in bucket order
    shift: np.ndarray  # by block hash
    bucket: np.ndarray  # by block hash: the first window of its bucket; one more entry at the end
    items: list[list[str]]  # the items that hold each window

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @property
    def block(self) -> int:
        return min(3, self.length)

    def block_hash(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Table index of the block whose last word is ``last``."""
        value = words[last].copy()
        for j in range(1, self.block):
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[last - j]
        return (mix(value) & np.uint64(len(self.shift) - 1)).astype(np.int64)


def build_patterns(words: np.ndarray, items: list[str | None]) -> Patterns:
    """Tables for windows of equal length; ``items[i]`` holds window ``i``."""
    distinct, of = np.unique(words, axis=0, return_inverse=True)
    named: list[list[str]] = [[] for _ in distinct]
    for i, item in zip(of.ravel(), items):
        if item is not None:
            named[i].append(item)
    length, size = words.shape[1], 1 << max(16, int(4 * words.size).bit_length())
    p = Patterns(distinct, np.zeros(size, np.uint8), np.zeros(size + 1, np.int64), named)
    flat = distinct.ravel()
    starts = np.arange(len(distinct)) * length
    p.shift[:] = min(length - p.block + 1, 255)
    for end in range(p.block - 1, length):  # the last write for a block has the smallest shift
        p.shift[p.block_hash(flat, starts + end)] = min(length - 1 - end, 255)
    suffix = p.block_hash(flat, starts + length - 1)
    order = np.argsort(suffix, kind="stable")
    p.words, p.items = distinct[order], [named[i] for i in order]
    p.bucket = np.searchsorted(suffix[order], np.arange(size + 1))
    return p


def search(words: np.ndarray, offsets: np.ndarray, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Start words and window numbers of all occurrences in documents bounded by ``offsets``."""
    starts = np.maximum(np.diff(offsets) - p.length + 1, 0)
    lanes = -(-starts // LANE)
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = np.repeat(offsets[:-1], lanes) + number * LANE
    stop = np.minimum(at + LANE, np.repeat(offsets[:-1] + starts, lanes))
    hit_at, hit_block = [], []
    while len(at):
        block = p.block_hash(words, at + p.length - 1)
        move = p.shift[block]
        zero = move == 0
        if zero.any():
            hit_at.append(at[zero])
            hit_block.append(block[zero])
        at = at + np.maximum(move, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    if not hit_at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, block = np.concatenate(hit_at), np.concatenate(hit_block)
    found_at, found = [], []
    tries = p.bucket[block + 1] - p.bucket[block]
    # A few thousand comparisons at a time, however full a bucket is.
    for part in np.array_split(np.arange(len(at)), max(1, int(tries.sum()) // 200_000)):
        n = tries[part]
        start = np.repeat(at[part], n)
        which = np.repeat(p.bucket[block[part]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        same = np.ones(len(start), bool)
        for j in range(p.length):
            same[same] = words[start[same] + j] == p.words[which[same], j]
        found_at.append(start[same])
        found.append(which[same])
    return np.concatenate(found_at), np.concatenate(found)


def _searcher(spark: SparkSession, patterns: list[Patterns]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds one block of windows in batches of ``doc_id`` and ``text``."""
    shared = spark.sparkContext.broadcast(patterns)
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            hashes = words.hashes()
            edge = np.zeros(len(hashes) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for p in shared.value:
                at, which = search(hashes, words.offsets, p)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + p.length, -1)
                doc = np.searchsorted(words.offsets, at, "right") - 1
                for d, i in set(zip(doc.tolist(), which.tolist())):
                    items.setdefault(d, set()).update(p.items[i])
            hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
            # Runs of hit words, cut at document borders.
            borders = np.zeros(len(hit), bool)
            borders[words.offsets] = True
            first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | borders[:-2]))
            last = np.flatnonzero(hit[1:-1] & (~hit[2:] | borders[1:-1])) + 1
            of = np.searchsorted(words.offsets, first, "right") - 1
            base = words.offsets[of]
            spans = pa.StructArray.from_arrays([pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))], fields=list(span))
            per_doc = np.searchsorted(of, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)),
                    pa.array(words.counts.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(per_doc), spans),
                    pa.array([sorted(items.get(d, ())) for d in range(rows.num_rows)], pa.list_(pa.string())),
                ],
                names=["doc_id", "text_key", "n_words", "spans", "items"],
            )

    return run


def load_patterns(benchmark: DataFrame, window: int, max_windows: int) -> Iterator[list[Patterns]]:
    """The search tables of one block of windows after the other."""
    windows = item_windows(benchmark, window)
    blocks = max(1, -(-windows.count() // max_windows))
    for b in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b).toArrow()
        lengths = np.asarray(rows["words"].combine_chunks().value_lengths()) if rows.num_rows else np.zeros(0)
        patterns = []
        for length in np.unique(lengths):
            some = rows.take(pa.array(np.flatnonzero(lengths == length)))
            words = some["words"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, int(length))
            patterns.append(build_patterns(words, some["item_id"].to_pylist()))
        yield patterns


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no window of the benchmark, unchanged."""
    for patterns in load_patterns(benchmark, window, max_windows):
        docs = docs.where(F.size(text_column(_searcher(docs.sparkSession, patterns), HIT_SCHEMA)["spans"]) == 0)
    return docs


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns per document ``doc_id``, ``n_words``, ``spans`` (word ranges covered by
    windows, ``last`` exclusive) and ``items`` (ids of the items found, sorted as strings).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [texts.mapInArrow(_searcher(docs.sparkSession, p), HIT_SCHEMA) for p in load_patterns(benchmark, window, max_windows)]
    if len(found) == 1:
        return found[0].drop("text_key")
    merged = (
        reduce(DataFrame.unionAll, found)
        .groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count(F.lit(1)) / len(found)).cast("int").alias("copies"),
        )
    )
    merged = merged.withColumn("spans", F.expr(_MERGE_SPANS))
    return merged.select("doc_id", "n_words", "spans", "items", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("col")


# Join sorted ranges that overlap or touch.
_MERGE_SPANS = """
aggregate(spans, cast(array() as array<struct<first:int,last:int>>), (done, s) ->
  if(size(done) > 0 and element_at(done, -1).last >= s.first,
     concat(slice(done, 1, size(done) - 1),
            array(struct(element_at(done, -1).first as first, greatest(element_at(done, -1).last, s.last) as last))),
     concat(done, array(s))))
"""
