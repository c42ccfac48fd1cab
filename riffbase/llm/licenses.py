"""License scans: an exact set-similarity join of text blocks with license notices.

A document is cut into overlapping blocks of words, each twice as long as the
notice sought, so that every notice lies whole in some block. Notices of about the same
length (within a factor of two) share their blocks, those of the longest. A block matches
a notice when it holds at least ``threshold`` of the notice's distinct words. All
such pairs are found, without comparing every block with every notice:

* words of the notices are ordered by the number of blocks of the whole corpus that
  hold them, rarest first;
* **prefix filter**: a matching block must hold one of a notice's first
  ``n - ceil(threshold * n) + 1`` words, so only blocks with such a word are looked at;
* **length filter**: the block must hold enough notice words at all;
* **positional filter**: the words from the shared one on must suffice, on both sides;
* what is left is **verified** by counting the shared words.

``phrases`` are short names such as "mit license" whose words must also follow each
other; the same join finds their blocks, and their exact places are then looked up
in these blocks only.

A null or empty text has no words and no matches. Repeated rows are scanned alike.
Notices are a parameter of at most ``MAX_WORDS`` distinct words; :func:`read_notices` takes
them from a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.llm.license_texts import LICENSES, NAMES, NOTICES
from riffbase.llm.text import Words, find_words, pieces, text_bytes

# Names of licenses, by label.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

MAX_WORDS = 100_000

MATCH_SCHEMA = (
    "doc_id long, n_words int, phrases array<struct<label:string,first:int>>, "
    "notices array<struct<label:string,first:int,last:int,containment:double>>"
)


def word_hashes(text: str) -> np.ndarray:
    return find_words(*text_bytes(pa.array([text]))).hashes()


@dataclass
class Templates:
    """Phrases and notices as sets of ranked words. Rank 0 is the rarest word."""

    labels: list[str]
    needed: np.ndarray  # shared words that make a match
    sizes: np.ndarray  # distinct words
    vocabulary: np.ndarray  # word fingerprints, sorted
    ranks: np.ndarray  # of the vocabulary
    members: np.ndarray  # templates x longest: ranks in order, then -1
    phrases: dict[int, np.ndarray]  # template number: words in their order
    stride: int  # words between block starts; blocks are twice as long

    def prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By rank: where its entries begin; of each entry the template and the place in it."""
        found = [(int(r), t, i) for t, row in enumerate(self.members) for i, r in enumerate(row[: self.sizes[t] - self.needed[t] + 1])]
        rank, template, place = np.array(sorted(found), np.int64).reshape(-1, 3).T
        return np.searchsorted(rank, np.arange(len(self.vocabulary) + 1)), template, place


def build_templates(phrases: Mapping[str, str], notices: Mapping[str, str], threshold: float, frequency: Mapping[int, int] | None = None) -> Templates:
    """``frequency`` counts the blocks with each word, by its number in the sorted vocabulary."""
    words = [word_hashes(t) for t in (*phrases.values(), *notices.values())]
    if not all(map(len, words)):
        raise ValueError("a phrase or notice has no words")
    vocabulary = np.unique(np.concatenate(words))
    if len(vocabulary) > MAX_WORDS:
        raise ValueError(f"the notices have {len(vocabulary)} distinct words; at most {MAX_WORDS} can be scanned for")
    order = np.lexsort((np.arange(len(vocabulary)), [(frequency or {}).get(i, 0) for i in range(len(vocabulary))]))
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[order] = np.arange(len(vocabulary))
    sets = [np.sort(ranks[np.searchsorted(vocabulary, np.unique(w))]) for w in words]
    sizes = np.array([len(s) for s in sets])
    members = np.full((len(sets), sizes.max()), -1)
    for row, s in zip(members, sets):
        row[: len(s)] = s
    needed = np.array([n if i < len(phrases) else math.ceil(threshold * n - 1e-9) for i, n in enumerate(sizes)])
    return Templates([*phrases, *notices], needed, sizes, vocabulary, ranks, members, dict(enumerate(words[: len(phrases)])), max(map(len, words)))


@dataclass
class Blocks:
    """The distinct notice words of all blocks of a piece that hold any."""

    doc: np.ndarray  # of each block
    first: np.ndarray  # its first word, from the document's start
    start: np.ndarray  # where its words begin in ``codes``; one more entry at the end
    codes: np.ndarray  # block number * vocabulary size + rank, sorted


def find_blocks(words: Words, hashes: np.ndarray, t: Templates) -> Blocks:
    size = len(t.vocabulary)
    slot = np.minimum(np.searchsorted(t.vocabulary, hashes), size - 1)
    at = np.flatnonzero(t.vocabulary[slot] == hashes)
    doc = np.searchsorted(words.offsets, at, "right") - 1
    block = (at - words.offsets[doc]) // t.stride
    rank = t.ranks[slot[at]]
    # Each word lies in the block that starts in its stride and in the one before.
    per_doc = int(block.max(initial=0)) + 1
    both = np.concatenate([doc * per_doc + block, (doc * per_doc + block - 1)[block > 0]])
    codes = np.unique(both * size + np.concatenate([rank, rank[block > 0]]))
    ids, start = np.unique(codes // size, return_index=True)
    number = np.repeat(np.arange(len(ids)), np.diff(np.append(start, len(codes))))
    return Blocks(ids // per_doc, ids % per_doc * t.stride, np.append(start, len(codes)), number * size + codes % size)


def join_blocks(b: Blocks, t: Templates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All matching (block, template) pairs and the number of shared words."""
    size = len(t.vocabulary)
    entries, template, place = t.prefixes()
    rank, block = b.codes % size, b.codes // size
    n = entries[rank + 1] - entries[rank]
    entry = np.repeat(entries[rank] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    which, i = template[entry], place[entry]
    block = np.repeat(block, n)
    j = np.repeat(np.arange(len(b.codes)), n) - b.start[block]
    length = np.diff(b.start)[block]
    fits = (length >= t.needed[which]) & (np.minimum(t.sizes[which] - i, length - j) + np.minimum(i, j) >= t.needed[which])
    pair = np.unique(block[fits] * len(t.labels) + which[fits])
    block, which = pair // len(t.labels), pair % len(t.labels)
    shared = np.zeros(len(pair), np.int64)
    for column in t.members.T:
        code = block * size + column[which]
        at = np.minimum(np.searchsorted(b.codes, code), len(b.codes) - 1)
        shared += (column[which] >= 0) & (b.codes[at] == code)
    good = shared >= t.needed[which]
    return block[good], which[good], shared[good]


def phrase_places(words: Words, hashes: np.ndarray, b: Blocks, blocks: np.ndarray, phrase: np.ndarray, length: int) -> np.ndarray:
    """Places of a phrase in the given blocks, as word numbers within the piece."""
    doc = b.doc[blocks]
    begin = words.offsets[doc] + b.first[blocks]
    at = np.unique((begin[:, None] + np.arange(length)).ravel())
    doc_end = words.offsets[np.minimum(np.searchsorted(words.offsets, at, "right"), len(words.offsets) - 1)]
    at = at[at + len(phrase) <= doc_end]
    for j, word in enumerate(phrase):
        at = at[hashes[at + j] == word]
    return at


def count_block_words(docs: DataFrame, templates: list[Templates]) -> list[dict[int, int]]:
    """For each of ``templates``, in how many blocks of all documents each vocabulary word stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(t.vocabulary), np.int64) for t in templates]
        for _, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            hashes = words.hashes()
            for t, total in zip(templates, totals):
                total += np.bincount(find_blocks(words, hashes, t).codes % len(total), minlength=len(total))
        for i, (t, total) in enumerate(zip(templates, totals)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), i, np.int32)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total[t.ranks])], names=["class", "word", "n"])

    counts = docs.select("text").mapInArrow(run, "class int, word int, n long").groupBy("class", "word").agg(F.sum("n").alias("n"))
    found: list[dict[int, int]] = [{} for _ in templates]
    for r in counts.collect():  # one row per word of the notices
        found[r["class"]][r["word"]] = r["n"]
    return found


def read_notices(table: DataFrame) -> dict[str, str]:
    """The ``text`` of each ``label``. Every notice has a word, so more rows than ``MAX_WORDS`` cannot be scanned for."""
    rows = table.where("label is not null and text is not null").select("label", "text").limit(MAX_WORDS + 1).collect()
    if len(rows) > MAX_WORDS:
        raise ValueError(f"more than {MAX_WORDS} notices")
    return {r["label"]: r["text"] for r in sorted(rows)}


def template_classes(phrases: Mapping[str, str], notices: Mapping[str, str], threshold: float) -> list[tuple[dict, dict, float]]:
    """Phrases and notices by length, each class within a factor of two."""
    classes: dict[int, tuple[dict, dict, float]] = {}
    for part, texts in enumerate((phrases, notices)):
        for label, text in texts.items():
            length = max(len(word_hashes(text)), 1).bit_length()
            classes.setdefault(length, ({}, {}, threshold))[part][label] = text
    return [classes[length] for length in sorted(classes)]


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = {**PHRASES, **NAMES}, notices: Mapping[str, str] = {**NOTICES, **LICENSES}, threshold: float = 0.8
) -> DataFrame:
    """License names and notices in each document (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``phrases`` (label and first word of every place)
    and ``notices`` (label, word range of the block and share of the notice's words).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    classes = template_classes(phrases, notices, threshold)
    templates = [build_templates(*c, count) for c, count in zip(classes, count_block_words(texts, [build_templates(*c) for c in classes]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            hashes = words.hashes()
            named: list[list] = [[] for _ in range(rows.num_rows)]
            noticed: list[list] = [[] for _ in range(rows.num_rows)]
            for t in templates:
                b = find_blocks(words, hashes, t)
                if not len(b.codes):
                    continue
                block, which, shared = join_blocks(b, t)
                for number, phrase in t.phrases.items():
                    for at in phrase_places(words, hashes, b, block[which == number], phrase, 2 * t.stride):
                        d = int(np.searchsorted(words.offsets, at, "right")) - 1
                        named[d].append({"label": t.labels[number], "first": int(at - words.offsets[d])})
                for k, number, n in zip(block, which, shared):
                    if number not in t.phrases:
                        d, first = b.doc[k], int(b.first[k])
                        last = min(first + 2 * t.stride, int(words.counts[d]))
                        noticed[d].append({"label": t.labels[number], "first": first, "last": last, "containment": n / t.sizes[number]})
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(words.counts.astype(np.int32)),
                    pa.array(named, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32())]))),
                    pa.array(noticed, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("containment", pa.float64())]))),
                ],
                names=["doc_id", "n_words", "phrases", "notices"],
            )

    return texts.mapInArrow(run, MATCH_SCHEMA)
