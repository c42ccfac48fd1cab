"""Whole texts as numpy arrays: words, fingerprints and shingles per Arrow batch.

Every operator that reads document text does it here, inside ``mapInArrow``
tasks. A batch is cut into pieces of about ``PIECE_BYTES`` at document borders
(one longer document is a piece of its own, never truncated), and each piece is
handled with array operations on its UTF-8 bytes, so the cost per document is
small and memory does not grow with the batch.

Words are maximal runs of bytes that are not separators. Bytes of 0x80 and above
belong to non-ASCII characters and always count as word bytes. A null text is
read as an empty one.

Word and shingle fingerprints are 64-bit. Two different words share one with a
chance of about 5e-20, which the operators neglect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BYTES = 500_000

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Letters a-z, digits and all non-ASCII characters.
ALNUM = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
# Everything but ASCII white space.
NON_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser); one-to-one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, kept for the next piece."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        both = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers = tuple(both)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span of ``data``, equal for equal bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of the documents of one piece, in order."""

    data: np.ndarray  # UTF-8 bytes of all documents, one after the other, A-Z lower-cased
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # document d has the words offsets[d] to offsets[d + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def docs(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without copying it, and each row's byte offsets."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into pieces of about ``size`` text bytes: rows, bytes, byte offsets.
    At the end, memory that Arrow keeps for later goes back to the system, since a worker
    process outlives its task."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last
        del batch, data
    pa.default_memory_pool().release_unused()


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = ALNUM, lower: bool = True) -> Words:
    """Words of each document; ``word_bytes`` says which of the 256 bytes are word bytes."""
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:n]
    before[offsets] = False  # a document's first byte continues no word
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(n + 1, bool)
    after[:n] = inside[1:]
    borders = offsets[1:][offsets[1:] > 0] - 1
    after[borders] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets).astype(np.int64))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every ``k`` consecutive words, and each document's offsets
    into them. With ``short``, a document of fewer words, but not none, has one
    shingle of all its words."""
    counts = np.diff(offsets)
    n = len(words)
    state = np.zeros(n, np.uint64)
    for j in range(k):
        state[: n - j] = state[: n - j] * np.uint64(_BASE) + words[j:]
    out = mix(state + np.uint64(k))
    many = np.maximum(counts - k + 1, 0)
    first = offsets[:-1]
    position = np.arange(n) - np.repeat(first, counts)
    keep = position < np.repeat(many, counts)
    if short:
        few = np.flatnonzero((counts > 0) & (counts < k))
        for length in np.unique(counts[few]):
            at = first[few[counts[few] == length]]
            value = np.zeros(len(at), np.uint64)
            for j in range(length):
                value = value * np.uint64(_BASE) + words[at + j]
            out[at] = mix(value + np.uint64(length))
            keep[at] = True
        many[few] = 1
    return out[keep], np.concatenate([[0], np.cumsum(many)]).astype(np.int64)


def text_column(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, text: str = "text") -> Column:
    """Use a function over batches of ``doc_id`` (null here) and ``text`` as a column, so
    that all other columns of a row stay where they are. The result is a struct."""

    @F.arrow_udf(schema)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([pa.nulls(len(column), pa.int64()), column], names=["doc_id", "text"])
            found = pa.Table.from_batches(run(iter([batch]))).combine_chunks() if len(column) else None
            yield pa.concat_arrays([b.to_struct_array() for b in found.to_batches()]) if found else pa.array([], pa.struct([]))

    return apply.asNondeterministic()(F.col(text).cast("string"))
