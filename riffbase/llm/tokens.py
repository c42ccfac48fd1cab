"""Token-id files: documents encoded once and stored as Parquet list columns.

``write_token_files`` encodes whole texts with a Hugging Face tokenizer file and
writes one row per document in ascending id order:

* ``doc_id``, ``n_tokens`` and ``before`` (ids of earlier documents in the same
  file part) are plain columns, so an index of the corpus is read without
  touching the ids;
* ``ids`` is a list column. Its dictionary holds each distinct id once and the
  values are packed to the width that the vocabulary needs (16 bits for 50,000
  ids). Small pages with a page index let a reader fetch the ids of a few
  documents, found by ``doc_id``, without reading the row group.

The tokenizer cuts a text into pieces before it merges bytes. Texts are cut where a
piece certainly begins (:func:`piece_cuts`), each worker encodes a distinct piece
once, and a document's ids are the ids of its pieces in order: the same ids as for
the whole text, at a fraction of the time. Tokenizers that do not cut this way are
refused.

A null text is an empty document and holds just the end id. Rows with equal ids
stay separate, ordered by text. An empty table gives an empty table.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffbase.llm.text import pieces, span_hashes

TOKEN_SCHEMA = "doc_id long, part int, before long, n_tokens int, ids array<int>"

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.row.count.limit": "2000",
}

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)) | ((_BYTES >= 0x1C) & (_BYTES <= 0x1F))
# Bytes that can follow a blank within one piece: ASCII white space, and the first
# bytes of all non-ASCII white space characters.
_MAY_BE_SPACE = _SPACE | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_ALNUM = _LETTER | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
# Apostrophes can join a word; bars stand inside the names of special tokens.
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_ALNUM & ~np.isin(_BYTES, [0x27, 0x7C])
_VISIBLE = (_BYTES < 0x80) & ~_SPACE


def piece_cuts(data: np.ndarray) -> np.ndarray:
    """Where pieces certainly begin: a blank before a visible character, a mark
    after a letter or digit, white space after a visible ASCII character, and a
    letter after a single line break or tab. Other borders stay inside a piece and
    are left to the tokenizer."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[: max(n - 1, 0)] = (data[:-1] == 0x20) & ~_MAY_BE_SPACE[data[1:]]
    cut[1:n] |= (_ALNUM[data[:-1]] & _MARK[data[1:]]) | (_VISIBLE[data[:-1]] & _SPACE[data[1:]])
    cut[2:n] |= _VISIBLE[data[:-2]] & _SPACE[data[1:-1]] & (data[1:-1] != 0x20) & _LETTER[data[2:]]
    return cut


# Distinct pieces that a worker process remembers, about 40 bytes each; beyond it
# the memory starts afresh.
REMEMBERED_PIECES = 2_000_000


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each distinct piece."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level tokenizers without a normaliser can be encoded by pieces")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted fingerprints of the pieces
        self.first = np.zeros(0, np.int64)  # where a piece's ids begin in the pool
        self.length = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(length.sum()))
        first = len(self.pool) + np.cumsum(length) - length
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.length = np.insert(self.length, at, length)
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents one after the other, and their number per document."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        n = len(data)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        cut = piece_cuts(data)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        # Each distinct piece is looked up once, in the order of the known ones, which is
        # several times as fast as in the order of the text.
        coded = pa.array(span_hashes(data, starts, ends)).dictionary_encode()
        piece, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        order = np.argsort(distinct)
        hashes = distinct[order]
        slot = np.searchsorted(self.known, hashes)
        unknown = np.flatnonzero(self.known[np.minimum(slot, len(self.known) - 1)] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(unknown):
            at = np.empty(len(distinct), np.int64)
            at[piece] = np.arange(len(piece))
            at = at[order[unknown]]
            raw = data.tobytes()
            self._learn(hashes[unknown], [raw[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())])
            slot = np.searchsorted(self.known, hashes)
        length, first = np.empty((2, len(distinct)), np.int64)
        length[order], first[order] = self.length[slot], self.first[slot]
        length, first = length[piece], first[piece]
        upto = np.concatenate([[0], np.cumsum(length)])
        ids = self.pool[np.repeat(first - upto[:-1], length) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this worker process; later tasks go on with what it knows."""
    return PieceEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int | None) -> DataFrame:
    """Encode the ``text`` of each row of ``docs`` (``doc_id``, ``text``) in the order
    of its partitions; ``part`` is the partition's number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        part, before = TaskContext.get().partitionId(), 0
        for rows, data, offsets in pieces(batches):
            ids, counts = encoder.encode(data, offsets)
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(counts), np.int32(end_id))
                counts = counts + 1
            upto = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(before + upto[:-1]),
                    pa.array(counts.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(ids.astype(np.int32, copy=False))),
                ],
                names=["doc_id", "part", "before", "n_tokens", "ids"],
            )
            before += int(upto[-1])

    return docs.select("doc_id", "text").mapInArrow(run, TOKEN_SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 2, partitions: int | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the token files to ``path``, a new folder."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    encode_documents(ordered, tokenizer_json, end_id).write.options(**FILE_OPTIONS).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it) and
    ``n_tokens``; the ids themselves are not read."""
    return _with_start(spark.read.parquet(path).select("doc_id", "part", "before", "n_tokens"), spark, path)


def _with_start(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    # One row per written part, so the window and the broadcast stay small.
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("_offset") + F.col("before"))
    return joined.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), *[c for c in rows.columns if c not in ("doc_id", "part", "before", "n_tokens")])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """:func:`token_index` with ``ids_crc32``: the unsigned CRC-32 of a document's
    ids as little-endian unsigned 32-bit integers, read from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            upto = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            view = memoryview(ids).cast("B")
            sums = np.fromiter((zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(upto[:-1], upto[1:])), np.int64, len(lists))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(upto).astype(np.int32)), pa.array(sums)], names=["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    read = spark.read.parquet(path).select("doc_id", "part", "before", "ids")
    return _with_start(read.mapInArrow(run, "doc_id long, part int, before long, n_tokens int, ids_crc32 long"), spark, path)
