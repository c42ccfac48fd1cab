"""Language-model scoring with a hashed maximum-entropy model.

The probability of a word is factored into its class, its place within the class and
its share of the place:
``P(word | history) = P(class | history) * P(place | class, history) * P(word | place)``.

* Class and place are hashes of the word, ``WIDTH`` classes of ``WIDTH`` places. Both are
  chosen by a softmax over sums of weights of hashed features: the previous word, the
  previous two words together, and the word before the previous one alone (a skip
  feature), for the place each together with the class.
* Words that share a place are told apart by their counts over the whole training
  corpus, with ``ALPHA`` added to every word and to one unseen word per place.

Training goes over the training documents once, in ``ROUNDS`` parts. In each round
every task starts from the same weights, makes gradient updates over its documents
in batches and returns its weight changes. A feature's weights move by the average
change, weighted by how often each task saw the feature. The weights have a fixed size
(``FEATURES`` x ``WIDTH``), so a task takes at least ``TASK_TOKENS`` tokens if it can: many
small input files don't make many small changes.

Counts grow with the corpus and are never held in one place: the ``frequent`` most
common words, a fixed number, go to every worker, and only the other words of a
document are joined with the count table.

Each document ends with one end mark, which counts as a word. A null text is an
empty document. Rows that repeat an id are scored each by its own text. Without
training documents every word is unseen. An empty table gives an empty table. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.llm.text import NON_SPACE, find_words, mix, pieces, span_hashes
from riffbase.session import materialise

ALPHA = 0.1
WIDTH = 32
PLACES = WIDTH * WIDTH
FEATURES = 1 << 16
ROUNDS = 3
LEARNING_RATE = 0.5
BATCH = 4096
TASK_TOKENS = 1_000_000
MOST_WEIGHT = 20.0  # sums of three weights stay within the range of exp
ONES = np.ones(WIDTH, np.float32)
FREQUENT = 1 << 18

END = np.uint64(0x656E64)  # the end mark's fingerprint
SLICES = 64  # the weights travel in this many parts


def document_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of each document with its end mark, and document offsets."""
    words = find_words(data, offsets, NON_SPACE)
    return np.insert(words.hashes(), words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of all words of ``docs`` (``text``): ``word`` (fingerprint), ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, at = np.unique(np.concatenate([w for w, _ in kept]), return_inverse=True)
            return words, np.bincount(at, np.concatenate([n for _, n in kept])).astype(np.int64)

        for _, data, offsets in pieces(batches):
            kept.append(np.unique(document_tokens(data, offsets)[0], return_counts=True))
            if len(kept) == 16:
                kept = [merged()]
                if len(kept[0][0]) > 1_000_000:  # a bounded share of the words at a time
                    yield _word_counts(*kept.pop())
        if kept:
            yield _word_counts(*merged())

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_counts(words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


def word_place(words: np.ndarray) -> np.ndarray:
    """The place of each word among all; ``WIDTH`` places in a row are a class."""
    return (words % np.uint64(PLACES)).astype(np.int64)


def choices(places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two choices that lead to each place: among what (0 for the classes, 1 + class
    for the places of a class), and which."""
    classes = places // WIDTH
    yield np.zeros_like(places), classes
    yield 1 + classes, places % WIDTH


def features(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Three features of each token, from the tokens before it in its document."""
    n = len(tokens)
    place = np.arange(n) - np.repeat(offsets[:-1], np.diff(offsets))
    one, two = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    one[1:], two[2:] = tokens[:-1], tokens[:-2]
    one[place < 1] = 0
    two[place < 2] = 0
    return mix(np.stack([one * np.uint64(3) + np.uint64(1), mix(one + np.uint64(7)) ^ two, two * np.uint64(5) + np.uint64(2)]))


def feature_rows(codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where the weights of features stand for a choice."""
    return (mix(codes + among.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)


def option_sums(rows: np.ndarray, among: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Sums of weights for all options, tokens x ``WIDTH``."""
    z = prior.take(among, 0)
    for row in rows:
        z += weights.take(row, 0)
    return z


def update(weights: np.ndarray, seen: np.ndarray, codes: np.ndarray, places: np.ndarray, prior: np.ndarray) -> None:
    """One gradient step per batch and choice; a row moves by the mean error of its tokens,
    times the root of their number. ``seen`` counts the uses of each row."""
    for a in range(0, len(places), BATCH):
        for among, wanted in choices(places[a : a + BATCH]):
            rows = feature_rows(codes[:, a : a + BATCH], among)
            error = np.exp(option_sums(rows, among, weights, prior))
            error *= (-1 / (error @ ONES))[:, None]
            error[np.arange(len(wanted)), wanted] += 1
            for row in rows:
                order = np.argsort(row.astype(np.uint16), kind="stable")  # FEATURES fit; short keys sort faster
                ordered = row[order]
                first = np.flatnonzero(np.diff(ordered, prepend=-1))
                used, n = ordered[first], np.diff(first, append=len(ordered))
                moved = np.add.reduceat(error.take(order, 0), first, axis=0)
                moved *= (LEARNING_RATE / np.sqrt(n + 1)).astype(np.float32)[:, None]
                moved += weights.take(used, 0)
                weights[used] = np.clip(moved, -MOST_WEIGHT, MOST_WEIGHT, out=moved)
                seen[used] += n


def log_p(codes: np.ndarray, places: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's place."""
    found = np.zeros(len(places))
    for a in range(0, len(places), BATCH):
        for among, wanted in choices(places[a : a + BATCH]):
            z = option_sums(feature_rows(codes[:, a : a + BATCH], among), among, weights, prior)
            found[a : a + BATCH] += z[np.arange(len(z)), wanted] - np.log(np.exp(z) @ ONES)
    return found / np.log(10)


def train(docs: DataFrame, prior: np.ndarray, tokens: int) -> np.ndarray:
    """Weights learned from ``docs`` (``doc_id``, ``text``), which have about ``tokens`` tokens."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros((FEATURES, WIDTH), np.float32)
    step = FEATURES // SLICES
    for part in range(ROUNDS):
        shared = context.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine, seen = shared.value.copy(), np.zeros(FEATURES, np.float32)
            for _, data, offsets in pieces(batches):
                words, bounds = document_tokens(data, offsets)
                update(mine, seen, features(words, bounds), word_place(words), prior)
            if seen.any():
                mine -= shared.value
                mine *= seen[:, None]
                yield _slices(mine, seen)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    change, seen = total.setdefault(row["slice"], (np.zeros(step * WIDTH), np.zeros(step)))
                    change += np.frombuffer(row["change"], np.float32)
                    seen += np.frombuffer(row["seen"], np.float32)
            for i, (change, seen) in total.items():
                mean = change.reshape(step, WIDTH) / np.maximum(seen, 1)[:, None]
                yield pa.RecordBatch.from_pylist([{"slice": i, "seen": b"", "change": mean.astype(np.float32).tobytes()}], _SLICE)

        some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == part).select("text")
        changes = some.coalesce(max(1, tokens // ROUNDS // TASK_TOKENS)).mapInArrow(run, SLICE_SCHEMA)
        weights = weights.copy()
        for row in changes.repartition(SLICES // 4, "slice").mapInArrow(add, SLICE_SCHEMA).toArrow().to_pylist():  # as large as the weights
            weights[row["slice"] * step : (row["slice"] + 1) * step] += np.frombuffer(row["change"], np.float32).reshape(step, WIDTH)
    return weights


SLICE_SCHEMA = "slice int, seen binary, change binary"
_SLICE = pa.schema({"slice": pa.int32(), "seen": pa.binary(), "change": pa.binary()})


def _slices(change: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    parts = zip(np.split(seen, SLICES), np.split(change, SLICES))
    return pa.RecordBatch.from_pylist([{"slice": i, "seen": n.tobytes(), "change": c.tobytes()} for i, (n, c) in enumerate(parts)], _SLICE)


@dataclass
class Model:
    """What every worker needs; its size does not depend on the corpus."""

    words: np.ndarray  # fingerprints of the frequent words, sorted
    counts: np.ndarray
    place_total: np.ndarray  # log10 of the denominators of P(word | place)
    prior: np.ndarray
    weights: np.ndarray


def option_prior(n: np.ndarray) -> np.ndarray:
    """Natural log shares of the options of every choice, from the word counts of the places."""
    options = np.vstack([(n + 1).reshape(WIDTH, WIDTH).sum(axis=1), (n + 1).reshape(WIDTH, WIDTH)])
    return np.log(options / options.sum(axis=1, keepdims=True)).astype(np.float32)


def score_documents(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) with a model of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from word counts alone) and
    ``score`` (the model's log10 probability).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = training.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = materialise(count_words(known))
    place = F.expr(f"cast(pmod(word, {PLACES}) as int)")  # PLACES divides 2^64: the place of the unsigned value
    of_place = np.zeros((PLACES, 2))
    for r in counts.groupBy(place.alias("place")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        of_place[r["place"]] = r["n"], r["v"]
    total, distinct = int(of_place[:, 0].sum()), int(of_place[:, 1].sum())
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    prior = option_prior(of_place[:, 0])
    weights = train(known, prior, total)
    place_total = np.log10(of_place[:, 0] + ALPHA * (of_place[:, 1] + 1))
    shared = docs.sparkSession.sparkContext.broadcast(Model(words[order], n[order], place_total, prior, weights))

    def look_up(tokens: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for others."""
        m = shared.value
        if not len(m.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(m.words, tokens), len(m.words) - 1)
        return np.where(m.words[at] == tokens, m.counts[at], 0)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            tokens, bounds = document_tokens(data, offsets)
            doc = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            left = look_up(tokens) == 0
            order = np.lexsort((tokens[left], doc[left]))
            word, doc = tokens[left][order], doc[left][order]
            first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])])[: len(word)])
            times = np.diff(np.append(first, len(word)))
            ids, keys = rows.column(0).take(pa.array(doc[first])), span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)[doc[first]]
            yield pa.RecordBatch.from_arrays([pa.array(word[first].view(np.int64)), ids, pa.array(keys), pa.array(times.astype(np.int32))], names=["word", "doc_id", "text_key", "times"])

    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for rows, data, offsets in pieces(batches):
            tokens, bounds = document_tokens(data, offsets)
            places, found = word_place(tokens), look_up(tokens)
            chosen = log_p(features(tokens, bounds), places, m.weights, m.prior) - m.place_total[places]
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (np.where(found > 0, np.log10(found + ALPHA), 0.0), chosen, (found > 0).astype(np.int64))]
            keys = span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(keys), pa.array(np.diff(bounds)), *map(pa.array, sums)], names=["doc_id", "text_key", "n_tokens", "seen_log", "place_log", "n_frequent"])

    left = texts.mapInArrow(rare, "word long, doc_id long, text_key long, times int").join(counts, "word", "left")
    tail = left.groupBy("doc_id", "text_key").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ALPHA)).alias("rare_log"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
    )
    # Equal rows have equal sums; they are scored once and written as often as they occur.
    main = texts.mapInArrow(model, "doc_id long, text_key long, n_tokens long, seen_log double, place_log double, n_frequent long")
    main = main.groupBy("doc_id", "text_key").agg(*[F.first(c).alias(c) for c in ("n_tokens", "seen_log", "place_log", "n_frequent")], F.count(F.lit(1)).cast("int").alias("copies"))
    tail = tail.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "rare_log", "n_rare")
    both = main.join(tail, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    seen = F.col("seen_log") + F.coalesce(F.col("rare_log") / F.col("copies"), F.lit(0.0))
    scored = both.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce(F.col("n_rare") / F.col("copies"), F.lit(0)).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * float(np.log10(total + ALPHA * (distinct + 1)))).alias("base_score"),
        (seen + F.col("place_log")).alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy"),
    )
    return scored.drop("_copy")
