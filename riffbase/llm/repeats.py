"""Repeated passages across documents, from a sparse suffix array.

A full suffix array of a corpus has an entry for every word. This one keeps only the
suffixes that start at **minimisers**: the smallest shingle fingerprint of every stretch
of words. Equal passages choose equal places, and every passage of ``min_words`` words
holds one. The kept suffixes are sorted by their words, and a match of two is extended
to the right and to the left. If both together reach ``min_words``, the words are repeated.

Each suffix is compared with that of the smallest document with the same key. If no other
document shares more words on either side, all that is repeated here stands in the smallest
document too. The smallest document's own suffixes are compared with the nearest ones of
other documents. The nearest shares most words onward, but one farther off may share more
words back. Where these comparisons leave something open, as for a passage that many
documents hold in different surroundings, all suffixes with this key are settled exactly:
every stretch of ``min_words`` words around them is counted by its documents.

A suffix carries the words around it as 16-bit fingerprints, as far as a passage of
``min_words`` can reach. Longer passages hold several suffixes, whose ranges are joined.
An end of a range may run one word too far once in 65,536 times.

Texts are taken whole. A null, empty or shorter text repeats nothing. Rows that repeat
an id are one document. Repeats within one document are not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from riffbase.llm.order import merge_ranges, minimisers, other_neighbours
from riffbase.llm.text import find_words, mix, pieces, power_tables, shingle_hashes
from riffbase.session import materialise

SHINGLE = 8

# Suffixes that a task compares at a time, about 200 bytes each.
CHUNK = 200_000

# Suffixes looked at on each side before all stretches around a key are counted.
NEIGHBOURS = 12

RANGE = StructType([StructField("doc_id", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType()), StructField("later", BooleanType())])
# A range, or a key whose suffixes need more than their neighbours.
FOUND = StructType([*RANGE.fields, StructField("open", LongType())])


def sparse_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Suffixes at minimisers: ``doc_id``, ``at`` (first word), ``key`` (its shingle), the
    words ``onward`` and ``back``, and how many of these the document has."""
    window = min_words - SHINGLE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            hashes = words.hashes()
            shingles, bounds = shingle_hashes(hashes, words.offsets, SHINGLE, short=False)
            chosen = minimisers(shingles, bounds, window)
            doc = np.searchsorted(bounds, chosen, "right") - 1
            place = chosen - bounds[doc]
            at = words.offsets[doc] + place
            codes = np.concatenate([np.zeros(min_words, np.uint16), (hashes >> np.uint64(48)).astype(np.uint16), np.zeros(min_words, np.uint16)])
            around = np.lib.stride_tricks.sliding_window_view(codes, min_words)
            onward, back = around[at + min_words], around[at][:, ::-1]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(doc)),
                    pa.array(place.astype(np.int32)),
                    pa.array(shingles[chosen].view(np.int64)),
                    _binary(onward),
                    _binary(back[:, : window - 1]),
                    pa.array(np.minimum(words.counts[doc] - place, min_words).astype(np.int32)),
                    pa.array(np.minimum(place, window - 1).astype(np.int32)),
                ],
                names=["doc_id", "at", "key", "onward", "back", "n_onward", "n_back"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    return texts.mapInArrow(run, "doc_id long, at int, key long, onward binary, back binary, n_onward int, n_back int")


def _binary(matrix: np.ndarray) -> pa.Array:
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(np.arange(0, (len(matrix) + 1) * width, width, dtype=np.int32)), pa.py_buffer(matrix)])


def _matrix(column: pa.Array) -> np.ndarray:
    data = np.frombuffer(column.buffers()[2], np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return data[offsets[0] : offsets[-1]].view(np.uint16).reshape(len(column), -1)


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many leading words two rows share, up to ``limit``."""
    same = np.empty(len(a), np.int64)
    for part in (slice(p, p + 50_000) for p in range(0, len(a), 50_000)):
        differ = words[a[part]] != words[b[part]]
        same[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), words.shape[1])
    return np.minimum(same, limit)


def most_words_back(doc: np.ndarray, key: np.ndarray, back: np.ndarray, n_back: np.ndarray) -> np.ndarray:
    """The most words before each suffix that any other document has before the same key:
    those of its neighbours in the order of the words before it."""
    most = np.zeros(len(doc), np.int64)
    order = np.lexsort((np.ascontiguousarray(back).view(f"S{2 * back.shape[1]}").ravel(), key))
    for step in other_neighbours(doc[order])[:2]:
        x, y = order[step >= 0], order[step[step >= 0]]
        x, y = x[key[x] == key[y]], y[key[x] == key[y]]
        most[x] = np.maximum(most[x], _common(back, x, y, np.minimum(n_back[x], n_back[y])))
    return most


def _compare(rows: pa.RecordBatch, min_words: int, goes_back: bool, goes_on: bool) -> pa.RecordBatch:
    """Repeated ranges of sorted suffixes, and the keys that are left open. The first key may
    have further suffixes before these rows (``goes_back``), and the last one after them."""
    doc, at, key, n_onward, n_back = (rows.column(c).to_numpy() for c in ("doc_id", "at", "key", "n_onward", "n_back"))
    onward, back = _matrix(rows.column("onward")), _matrix(rows.column("back"))
    before, after, _ = other_neighbours(doc)
    # Stepping to the next document passes over other suffixes of the same one.
    single = np.ones(len(doc) + 1, bool)
    single[1:-1] = doc[1:] != doc[:-1]
    single = single[1:] & single[:-1]

    def match(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _common(back, i, j, np.minimum(n_back[i], n_back[j])), _common(onward, i, j, np.minimum(n_onward[i], n_onward[j]))

    # The most words that any other document shares on each side.
    most_back, most_onward = most_words_back(doc, key, back, n_back), np.zeros(len(doc), np.int64)
    for step in (before, after):
        i = np.flatnonzero((step >= 0) & (key[step] == key))
        most_onward[i] = np.maximum(most_onward[i], _common(onward, i, step[i], np.minimum(n_onward[i], n_onward[step[i]])))
    able = most_back + most_onward >= min_words

    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key))))
    smallest = np.lexsort((doc, group))[starts][group]
    later = doc[smallest] < doc
    i = np.flatnonzero(able & later)
    left, right = match(i, smallest[i])
    whole = (left == most_back[i]) & (right == most_onward[i])
    left_open = [key[: int(goes_back)], key[len(key) - int(goes_on) :], key[i[~whole]]]
    found = [(i[whole], left[whole], right[whole])]
    for step in (before, after):
        i = np.flatnonzero(able & ~later)
        j = step[i]
        matched_back = np.zeros(len(doc), np.int64)
        for _ in range(NEIGHBOURS):
            i, j = i[j >= 0], j[j >= 0]
            near = key[j] == key[i]
            i, j = i[near], j[near]
            if not len(i):
                break
            left, right = match(i, j)
            good = (left + right >= min_words) & (doc[i] != doc[j])
            matched_back[i] = np.maximum(matched_back[i], np.where(good, left, 0))
            found.append((i[good], left[good], right[good]))
            # Suffixes farther off share no more words onward, so only words back can be new.
            more = (matched_back[i] < most_back[i]) & (right + most_back[i] >= min_words)
            left_open.append(key[i[more & ~single[j]]])
            more &= single[j]
            i, j = i[more], step[j[more]]
        left_open.append(key[i])
    keys = np.unique(np.concatenate(left_open))
    i, left, right = (np.concatenate(c) for c in zip(*found))
    settled = ~np.isin(key[i], keys)
    i, left, right = i[settled], left[settled], right[settled]
    ranges = [pa.array(doc[i]), pa.array((at[i] - left).astype(np.int32)), pa.array((at[i] + right).astype(np.int32)), pa.array(later[i])]
    arrays = [pa.concat_arrays([r, pa.nulls(len(keys), r.type)]) for r in ranges]
    return pa.RecordBatch.from_arrays([*arrays, pa.concat_arrays([pa.nulls(len(i), pa.int64()), pa.array(keys)])], names=FOUND.names)


def compare_suffixes(suffixes: DataFrame, min_words: int, chunk: int = CHUNK) -> DataFrame:
    """Sort suffixes into ranges of one order and compare them there, about ``chunk`` at a
    time. A chunk ends where a key ends, or within a key that fills a whole chunk."""
    row_type = to_arrow_schema(suffixes.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        goes_back = True  # the task before may hold the same key
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < chunk:
                continue
            rows = pa.Table.from_batches(held, row_type).combine_chunks().to_batches()[0]
            key = rows.column("key").to_numpy()
            cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
            yield _compare(rows.slice(0, cut or len(key)), min_words, goes_back, not cut)
            held, goes_back = [rows.slice(cut)] if cut else [], not cut
        rows = pa.Table.from_batches(held, row_type)
        if rows.num_rows:
            yield _compare(rows.combine_chunks().to_batches()[0], min_words, goes_back, True)

    order = ["key", "onward", "back", "doc_id", "at"]
    n = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialise(suffixes.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(run, FOUND))


def repeated_stretches(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Every stretch of ``min_words`` words around ``suffixes`` that another document has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, n_onward, n_back = (batch.column(c).to_numpy() for c in ("at", "n_onward", "n_back"))
            words = np.concatenate([_matrix(batch.column("back"))[:, ::-1], _matrix(batch.column("onward"))], axis=1)
            power, inverse = power_tables(words.shape[1])
            total = np.zeros((len(words), words.shape[1] + 1), np.uint64)
            np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * power[: words.shape[1]], axis=1, dtype=np.uint64, out=total[:, 1:])
            stretches = mix((total[:, min_words:] - total[:, :-min_words]) * inverse[: total.shape[1] - min_words])
            begin = np.arange(stretches.shape[1]) - (stretches.shape[1] - 1)  # from the suffix
            row, column = np.nonzero((-begin <= n_back[:, None]) & (begin + min_words <= n_onward[:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretches[row, column].view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array((at[row] + begin[column]).astype(np.int32))],
                names=["stretch", "doc_id", "first"],
            )

    stretches = materialise(suffixes.mapInArrow(run, "stretch long, doc_id long, first int"))
    # Written first, so that the join can split a stretch that very many documents have.
    shared = materialise(stretches.groupBy("stretch").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most"))
    return stretches.join(shared, "stretch").select("doc_id", "first", (F.col("first") + min_words).alias("last"), (F.col("least") < F.col("doc_id")).alias("later"))


def repeated_passages(docs: DataFrame, min_words: int = 50, chunk: int = CHUNK) -> DataFrame:
    """Word ranges of ``docs`` (``doc_id``, ``text``) that stand in another document too.

    Returns ``doc_id``, ``first``, ``last`` (exclusive) and ``later``. A passage is given for
    all documents that hold it. Ranges marked ``later`` stand in a document with a smaller
    id too, so removing them loses no passage. The others hold words that are not in those.
    """
    suffixes = sparse_suffixes(docs, min_words)
    found = compare_suffixes(suffixes, min_words, chunk)
    left_open = found.where("open is not null").select(F.col("open").alias("key")).distinct()
    rest = repeated_stretches(suffixes.join(left_open, "key", "left_semi"), min_words)
    ranges = materialise(found.where("open is null").drop("open").union(rest).distinct())
    later = merge_ranges(ranges.where("later"), ["doc_id", "later"])
    # The surroundings of a passage can choose a suffix that its smallest document lacks.
    # Another suffix has then found the words there.
    so_far = Window.partitionBy("doc_id").orderBy("first").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.max(F.when(F.col("later"), F.col("last"))).over(so_far)
    marked = later.unionByName(ranges.where("not later")).withColumn("_reach", F.coalesce(reach, F.lit(0)))
    return merge_ranges(marked.where("later or _reach < last").drop("_reach"), ["doc_id", "later"])
