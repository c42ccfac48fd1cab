"""Fuzzy repeated passages: shared seeds, chained in order and aligned.

1. **Seeds** are a third of all four-word shingles, chosen by their fingerprints alone, so
   that a changed word loses only the seeds it stands in. Where every fifth of 50 words is
   changed at random, about six seeds are left. Each is joined with the same seed in the nearest earlier document. A
   family of copies is linked document by document, not pair by pair. Where a seed
   repeats within a document, as in repeated lines, its first place is joined with the
   first, the second with the second, and so on.
2. Per pair of documents, the best **chain** of seeds that stand in the same order in
   both is found in ``n log n`` steps: a Fenwick tree over the places in the one document
   holds the best chain so far while the other is walked through. A gap costs
   ``GAP_COST`` for each word in either text.
3. The passages under a chain are **aligned** by their longest common subsequence and
   widened on both sides, across changed words too, as far as the common words make up
   ``similarity`` of what is added, or farther if they need it to reach ``min_words``. They
   are reported when the longer one has ``min_words`` words and the common words make up
   ``similarity`` of it. A chain that fails is cut at its widest gap.
4. Passages that are similar to each other, directly or over others, are a **class**. A family of
   copies is linked document by document, so a pair of its members may have no link of its
   own, but both are in its class.
5. The nearest document may hold just a phrase of a passage, so each seed is then joined with
   **all** documents that hold it, except for those whose passages there are already in one
   class (:func:`links_between_classes`). What is found is added.

Words are compared by 16-bit fingerprints in the alignment. Texts are taken whole; null, empty
and short ones have no passages. Rows that repeat an id are one document, and a document
is not compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from riffbase.llm.graph import connected_components
from riffbase.llm.order import compare_neighbours
from riffbase.llm.text import find_words, mix, pieces, shingle_hashes
from riffbase.session import materialise, short_lived_shuffles

SEED_WORDS = 4
# One of so many shingles is a seed.
SEED_SHARE = 3
GAP_COST = 0.08

# A seed at more places than this is joined only where a rare word beside it is the same too.
COMMON = 1000
# Words that often stand beside a common seed and are known to every worker (12 bytes each).
MAX_BESIDE = 1_000_000

LINK = StructType([StructField(n, t) for n, t in (("a", LongType()), ("b", LongType()), ("at_a", IntegerType()), ("at_b", IntegerType()), ("seed", LongType()))])
ENDS = ["a", "b", "at_a", "at_b"]
BITS = [f"bits_{i}" for i in range(4)]
CHAIN_SCHEMA = "a long, b long, first_a int, last_a int, first_b int, last_b int, parts array<array<int>>"
PASSAGE_SCHEMA = "a long, b long, first_a int, last_a int, first_b int, last_b int, similarity double"


def occurrence(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How many times each value came before in its document."""
    order = np.lexsort((values, doc))
    value, of = values[order], doc[order]
    start = np.concatenate([[True], (value[1:] != value[:-1]) | (of[1:] != of[:-1])])[: len(order)]
    place = np.arange(len(order))
    out = np.empty(len(order), np.uint64)
    out[order] = place - np.maximum.accumulate(np.where(start, place, 0))
    return out


def seeds(docs: DataFrame) -> DataFrame:
    """A third of the four-word shingles: ``seed``, ``doc_id``, ``at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            shingles, bounds = shingle_hashes(words.hashes(), words.offsets, SEED_WORDS, short=False)
            chosen = np.flatnonzero(shingles % np.uint64(SEED_SHARE) == 0)
            doc = np.searchsorted(bounds, chosen, "right") - 1
            keys = mix(shingles[chosen] + occurrence(shingles[chosen], doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), rows.column(0).take(pa.array(doc)), pa.array((chosen - bounds[doc]).astype(np.int32))], names=["seed", "doc_id", "at"]
            )

    return docs.mapInArrow(run, "seed long, doc_id long, at int")


def word_codes(docs: DataFrame) -> DataFrame:
    """Each document's words as two bytes each: ``doc_id``, ``codes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            words = find_words(data, offsets)
            codes = (words.hashes() >> np.uint64(48)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer((words.offsets * 2).astype(np.int32)), pa.py_buffer(codes)])], names=["doc_id", "codes"]
            )

    return docs.mapInArrow(run, "doc_id long, codes binary")


def link_seeds(rows: pa.RecordBatch, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    seed, doc, at = (rows.column(c).to_numpy() for c in ("seed", "doc_id", "at"))
    i = np.flatnonzero((before >= 0) & (seed[before] == seed))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[before[i]], doc[i], at[before[i]], at[i], seed[i])], names=LINK.names)


Fragment = tuple[int, int, int, int]  # first and last (exclusive) word in a, then in b


def best_chains(fragments: list[Fragment]) -> list[list[Fragment]]:
    """Chains of fragments in the same order in both texts.

    Each fragment belongs to one chain at most. They come ordered by their first words.
    """
    a0, a1, b0, b1 = zip(*fragments)
    n = len(a0)
    places = sorted(set(b1))
    rank = {p: i + 1 for i, p in enumerate(places)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(places) + 1)  # best (value, fragment) of a prefix
    score, source = [0.0] * n, [-1] * n
    by_end = sorted(range(n), key=a1.__getitem__)
    ended = 0
    for i in range(n):
        while ended < n and a1[by_end[ended]] <= a0[i]:
            f = by_end[ended]
            value = (score[f] + GAP_COST * (a1[f] + b1[f]), f)
            r = rank[b1[f]]
            while r < len(tree):
                if tree[r][1] < 0 or value > tree[r]:
                    tree[r] = value
                r += r & -r
            ended += 1
        r = int(np.searchsorted(places, b0[i], "right"))
        best = (0.0, -1)
        while r:
            if tree[r][1] >= 0 and (best[1] < 0 or tree[r] > best):
                best = tree[r]
            r -= r & -r
        score[i] = float(a1[i] - a0[i])
        gain = best[0] - GAP_COST * (a0[i] + b0[i]) if best[1] >= 0 else 0.0
        if gain > 0:
            score[i] += gain
            source[i] = best[1]
    used, chains = [False] * n, []
    for end in sorted(range(n), key=lambda i: -score[i]):
        i, chain = end, []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((a0[i], a1[i], b0[i], b1[i]))
            i = source[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def chain_links(links: DataFrame) -> DataFrame:
    """The chains of every pair of documents that share a seed."""
    n = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # The last pair of a batch may go on in the next one.
            pairs = batch.select(["a", "b"])
            cut = batch.num_rows
            while cut and pairs.slice(cut - 1, 1) == pairs.slice(batch.num_rows - 1, 1):
                cut -= 1
            if cut:
                yield _chains(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _chains(pa.Table.from_batches(held))

    dealt = links.select(*ENDS).repartition(n, "a", "b").sortWithinPartitions("a", "b", "at_a", "at_b")
    return dealt.mapInArrow(run, CHAIN_SCHEMA)


def _chains(table: pa.Table) -> pa.RecordBatch:
    links = [table.column(c).to_numpy() for c in ENDS]
    # The same places can be linked more than once.
    fresh = np.concatenate([[True], np.any([x[1:] != x[:-1] for x in links], axis=0)])
    a, b, at_a, at_b = (x[fresh] for x in links)
    # Seeds close to each other on one diagonal are one fragment.
    step = np.diff(at_a)
    joined = (a[1:] == a[:-1]) & (b[1:] == b[:-1]) & (np.diff(at_b) == step) & (step <= 2 * SEED_WORDS)
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    last = np.append(first[1:], len(a)) - 1
    a, b = a[first], b[first]
    fragments = np.stack([at_a[first], at_a[last] + SEED_WORDS, at_b[first], at_b[last] + SEED_WORDS], axis=1).astype(np.int32)
    starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    sizes = np.diff(np.append(starts, len(a)))
    # Most pairs have a single fragment, which is their chain.
    alone = starts[sizes == 1]
    of, lengths, parts = [alone], [np.ones(len(alone), np.int64)], [fragments[alone]]
    for i, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        chains = best_chains(fragments[i : i + n].tolist())
        of.append(np.full(len(chains), i))
        lengths.append(np.array([len(c) for c in chains]))
        parts.append(np.array([f for c in chains for f in c], np.int32))
    pair, length, part = np.concatenate(of), np.concatenate(lengths), np.concatenate(parts)
    bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    head, tail = part[bounds[:-1]], part[bounds[1:] - 1]
    inner = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * 4), pa.array(part.ravel()))
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, (a[pair], b[pair], head[:, 0], tail[:, 1], head[:, 2], tail[:, 3])), pa.ListArray.from_arrays(pa.array(bounds), inner)],
        names=["a", "b", "first_a", "last_a", "first_b", "last_b", "parts"],
    )


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table as one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def common_by_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of the first 0, 1, 2, ... words of both.
    The shorter text stays whole while the longer one goes on."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | (1 << i)
    row = full = (1 << len(a)) - 1
    same, mask = [0], 0
    for word in b.tolist():
        hit = row & places.get(word, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
        mask = (mask << 1 | 1) & full
        same.append((mask & ~row).bit_count())
    for _ in range(len(a) - len(b)):
        mask = mask << 1 | 1
        same.append((mask & ~row).bit_count())
    return np.array(same)


def most_common(a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[int, float]:
    """Bounds for :func:`common_by_length`: its largest value, and by how much it exceeds ``similarity``
    of the words of ``a`` at most. Each word of ``a`` that stands anywhere in ``b`` counts."""
    others = set(b.tolist())
    common, surplus = 0, 0.0
    for n, word in enumerate(a.tolist(), 1):
        if word in others:
            common += 1
            surplus = max(surplus, common - similarity * n)
    return common, surplus


def align(a: np.ndarray, b: np.ndarray, chain: Fragment, min_words: int, similarity: float) -> tuple[int, int, int, int, float] | None:
    """The best passage of at least ``min_words`` around a chain, if it is similar enough."""
    a0, a1, b0, b1 = chain
    x, y = a[a0:a1], b[b0:b1]
    k = min(len(x), len(y))
    differ = np.flatnonzero(x[:k] != y[:k])
    head = int(differ[0]) if len(differ) else k
    differ = np.flatnonzero(x[len(x) - k + head :][::-1] != y[len(y) - k + head :][::-1])
    tail = int(differ[0]) if len(differ) else k - head
    same = head + tail + common_words(x[head : len(x) - tail], y[head : len(y) - tail])
    sides = [(a[max(a0 - min_words, 0) : a0][::-1], b[max(b0 - min_words, 0) : b0][::-1]), (a[a1 : a1 + min_words], b[b1 : b1 + min_words])]
    # Most chains end here, before their sides are aligned.
    most, surplus = map(sum, zip(*(most_common(*side, similarity) for side in sides)))
    if same + most < similarity * max(min_words, len(x), len(y)) or same + surplus < similarity * len(x) - 1e-5:
        return None
    left, right = (common_by_length(*side) for side in sides)
    if same + left[-1] + right[-1] < similarity * max(min_words, len(x), len(y)):
        return None
    # Every number of words added on the left (rows) and on the right (columns).
    more_left, more_right = np.arange(len(left))[:, None], np.arange(len(right))
    in_a = len(x) + np.minimum(more_left, a0) + np.minimum(more_right, len(a) - a1)
    in_b = len(y) + np.minimum(more_left, b0) + np.minimum(more_right, len(b) - b1)
    longer = np.maximum(in_a, in_b)
    common = same + left[:, None] + right
    surplus = np.where(longer >= min_words, np.round(common - similarity * longer, 6), -np.inf)
    i, j = np.unravel_index(surplus.argmax(), surplus.shape)
    if surplus[i, j] < 0:
        return None
    return max(a0 - int(i), 0), min(a1 + int(j), len(a)), max(b0 - int(i), 0), min(b1 + int(j), len(b)), float(common[i, j] / longer[i, j])


def similar_parts(a: np.ndarray, b: np.ndarray, chain: list[Fragment], min_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Align a chain; one that is not similar as a whole is cut at its widest gap (of
    equal ones, the one nearest to its middle), and so are its parts."""
    found: list[tuple[int, int, int, int, float]] = []
    left = [chain]
    while left:
        part = left.pop()
        p = align(a, b, (part[0][0], part[-1][1], part[0][2], part[-1][3]), min_words, similarity)
        if p:
            # Neighbouring parts can widen to the same words.
            if not any(q[0] <= p[0] and p[1] <= q[1] and q[2] <= p[2] and p[3] <= q[3] for q in found):
                found.append(p)
        elif len(part) > 1:
            gaps = [(y[0] - x[1] + y[2] - x[3], -abs(2 * i + 2 - len(part)), i + 1) for i, (x, y) in enumerate(zip(part, part[1:]))]
            cut = max(gaps)[2]
            left += [part[cut:], part[:cut]]
    return found


def may_be_similar(batch: pa.RecordBatch, min_words: int, similarity: float) -> np.ndarray:
    """Whether :func:`align` could find a passage around each chain of one fragment.

    The common words on a side are at most those of ``a`` that also stand there in ``b``, so no
    passage is lost. Most chains are one chance seed and end here. Longer chains all stay.
    """
    n, slots = batch.num_rows, 1024
    size = (batch.column("last_a").to_numpy() - batch.column("first_a").to_numpy()).astype(np.int64)

    def beside(side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, side and distance from the fragment of each word around it, and its slot."""
        texts = batch.column(f"words_{side}").to_pylist()
        count = np.array([len(t) // 2 for t in texts], np.int64)
        row = np.repeat(np.arange(n), count)
        before = (batch.column(f"first_{side}").to_numpy() - batch.column(f"begin_{side}").to_numpy()).astype(np.int64)
        length = (batch.column(f"last_{side}").to_numpy() - batch.column(f"first_{side}").to_numpy()).astype(np.int64)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count + before, count)
        after = place - length[row]
        used = (place < 0) | (after >= 0)
        slot = np.frombuffer(b"".join(texts), np.uint16)[used] % slots
        return row[used], (place >= 0)[used].astype(np.int64), np.where(place < 0, -place, after + 1)[used], slot

    row, right, _, slot = beside("b")
    held = np.zeros((n, 2, slots), bool)
    held[row, right, slot] = True
    row, right, distance, slot = beside("a")
    # Common words and all words of a, by how far the passage goes on each side.
    common, words = (np.zeros((n, 2, min_words + 1), np.float32) for _ in range(2))
    common[row, right, distance] = held[row, right, slot]
    words[row, right, distance] = 1
    common, surplus = common.cumsum(2), (common - np.float32(similarity) * words).cumsum(2)
    alone = batch.column("parts").value_lengths().to_numpy() == 1
    good = ~alone
    left = np.flatnonzero(alone & (size + common[:, :, -1].sum(1) >= similarity * min_words - 0.01))
    for at in range(0, len(left), 1000):
        i = left[at : at + 1000]
        long_enough = common[i, 0, :, None] + common[i, 1, None, :] >= (similarity * min_words - size[i] - 0.01)[:, None, None]
        dense = surplus[i, 0, :, None] + surplus[i, 1, None, :] >= (similarity * size[i] - size[i] - 0.01)[:, None, None]
        good[i] = (long_enough & dense).any((1, 2))
    return good


def beside_keys(rows: pa.RecordBatch, need: int, often: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, ...]:
    """Keys of which two seeds have one in common if ``need`` of the words on one side are the same:
    key, row, and the words of that side as a set of 256 bits.

    A seed in few documents has one key a side. For a common one, the key holds a word too. Of
    ``n`` words, the ``n - need + 1`` that stand beside the seed least often are enough, since no more than
    ``n - need`` differ. ``often`` has the sorted keys that occur often and their numbers. Without it, all
    keys of common seeds are returned.
    """
    seed, common = rows.column("seed").to_numpy().view(np.uint64), rows.column("common").to_numpy(zero_copy_only=False)
    found = []
    for side, name in enumerate(("left", "right")):
        texts = rows.column(name).to_pylist()
        size = np.array([len(t) // 2 for t in texts], np.int64)
        row, word = np.repeat(np.arange(len(size)), size), np.frombuffer(b"".join(texts), np.uint16)
        # The second of two equal words is another one.
        word = mix(word + (occurrence(word, row) << np.uint64(16)) + np.uint64((side + 1) << 40))
        bits = np.zeros((len(size), 256), bool)
        bits[row, word % np.uint64(256)] = True
        bits = np.packbits(bits, axis=1).view(np.int64)
        long_enough = size >= need
        used = (common & long_enough)[row]
        at = row[used]
        key = mix(seed[at] ^ word[used])
        if often is not None:
            slot = np.minimum(np.searchsorted(often[0], key), max(len(often[0]) - 1, 0))
            times = np.where(often[0][slot] == key, often[1][slot], 0) if len(often[0]) else np.zeros(len(key), np.int64)
            order = np.lexsort((key, times, at))
            key, at = key[order], at[order]
            place = np.arange(len(at)) - np.searchsorted(at, at)
            key, at = key[place <= size[at] - need], at[place <= size[at] - need]
            few = np.flatnonzero(~common & long_enough)
            key, at = np.concatenate([key, mix(seed[few] + np.uint64(side + 1))]), np.concatenate([at, few])
        found.append((key, at, *bits[at].T))
    return tuple(np.concatenate(x) for x in zip(*found))


def links_between_classes(links: DataFrame, passages: DataFrame, codes: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Equal seeds of any two documents that do not both stand in passages of one class.

    ``links`` are those of neighbours, ``passages`` what was found with them. Around a seed in a similar
    passage of ``min_words``, half of the other words stand on one side at least, and all but those that may
    differ are common. Seeds without so many common words on either side are left out.
    """
    half = (min_words - SEED_WORDS) // 2
    differ = int((1 - similarity) * min_words + 1e-6)
    need = max(half - differ, 0)
    ends = F.array(*[F.struct(F.col(s).alias("doc_id"), F.col(f"at_{s}").alias("at")) for s in "ab"])
    # The only two holders of a seed are neighbours.
    repeated = links.groupBy("seed").count().where("count > 1").select("seed")
    rows = links.join(repeated, "seed").select("seed", F.inline(ends)).distinct()
    name = F.xxhash64("class_doc_id", "class_first")
    ranges = F.array(*[F.struct(F.col(s).alias("doc"), F.col(f"first_{s}").alias("first"), F.col(f"last_{s}").alias("last"), name.alias("class")) for s in "ab"])
    ranges = passage_classes(passages, min_words).select(F.inline(ranges)).distinct()
    inside = (F.col("doc_id") == F.col("doc")) & (F.col("at") >= F.col("first")) & (F.col("at") + SEED_WORDS <= F.col("last"))
    rows = rows.join(ranges, inside, "left").groupBy("seed", "doc_id", "at").agg(F.min("class").alias("class"))
    rows = materialise(rows.select("seed", "doc_id", "at", F.coalesce("class", F.xxhash64("doc_id")).alias("part")))
    several = rows.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    rows = rows.join(several.select("seed", (F.col("n") > COMMON).alias("common")), "seed")
    left = F.expr(f"substring(codes, 2 * greatest(at - {half}, 0) + 1, 2 * least(at, {half}))")
    right = F.expr(f"substring(codes, 2 * (at + {SEED_WORDS}) + 1, {2 * half})")
    around = materialise(rows.join(codes, "doc_id").select("seed", "doc_id", "at", "part", "common", left.alias("left"), right.alias("right")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = np.unique(beside_keys(batch, need, None)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[times > 1].view(np.int64)), pa.array(times[times > 1])], names=["key", "n"])

    # Which keys are counted as frequent changes the cost, never the result.
    counted = around.where("common").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counted.where("n > 8").orderBy(F.desc("n"), "key").limit(MAX_BESIDE).toArrow()
    keys, times = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    shared = rows.sparkSession.sparkContext.broadcast((keys[order], times[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, row, *bits = beside_keys(batch, need, shared.value)
            place = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *(batch.column(c).take(place) for c in ("doc_id", "at", "part")), *map(pa.array, bits)],
                names=["key", "doc_id", "at", "part", *BITS],
            )

    keyed = materialise(around.mapInArrow(run, "key long, doc_id long, at int, part long, " + ", ".join(f"{c} long" for c in BITS)))
    held = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")

    def missing(side: str, other: str) -> Column:
        return sum(F.bit_count(F.col(f"{c}{side}").bitwiseAND(F.bitwise_not(F.col(f"{c}{other}")))) for c in BITS)

    def second(rows: DataFrame) -> DataFrame:
        return rows.select("key", *[F.col(c).alias(f"{c}_") for c in ("part", "doc_id", "at", *BITS)])

    alike = (F.col("doc_id") != F.col("doc_id_")) & (missing("", "_") <= differ) & (missing("_", "") <= differ)
    places = ["doc_id", "at", "doc_id_", "at_"]
    few = keyed.join(held.where(F.col("n") <= COMMON).select("key"), "key")
    met = few.join(second(few), "key").where((F.col("part") < F.col("part_")) & alike).select(*places)
    # Where a key has many rows, classes are paired first, so the members of one never meet each other.
    many = materialise(keyed.join(held.where(F.col("n") > COMMON).select("key"), "key"))
    parts = many.select("key", "part").distinct()
    pairs = parts.join(parts.select("key", F.col("part").alias("part_")), "key").where("part < part_")
    met = met.union(many.join(pairs, ["key", "part"]).join(second(many), ["key", "part_"]).where(alike).select(*places))
    first = F.col("doc_id") < F.col("doc_id_")
    return met.select(
        F.least("doc_id", "doc_id_").alias("a"),
        F.greatest("doc_id", "doc_id_").alias("b"),
        F.when(first, F.col("at")).otherwise(F.col("at_")).alias("at_a"),
        F.when(first, F.col("at_")).otherwise(F.col("at")).alias("at_b"),
    )


def align_chains(chains: DataFrame, codes: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The similar passages under ``chains``."""

    def near(side: str) -> DataFrame:
        """Chains with the words under them and a margin on both sides."""
        return codes.select(F.col("doc_id").alias(side), F.col("codes").alias(f"codes_{side}"))

    def crop(side: str) -> list:
        begin = F.greatest(F.col(f"first_{side}") - min_words, F.lit(0))
        words = F.substring(F.col(f"codes_{side}"), 2 * begin + 1, 2 * (F.col(f"last_{side}") + min_words - begin))
        return [begin.alias(f"begin_{side}"), words.alias(f"words_{side}")]

    sides = chains.join(near("b"), "b").select(*chains.columns, *crop("b"))
    sides = sides.join(near("a"), "a").select(*chains.columns, "begin_b", "words_b", *crop("a"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.filter(pa.array(may_be_similar(batch, min_words, similarity))).to_pylist():
                x, y = np.frombuffer(r["words_a"], np.uint16), np.frombuffer(r["words_b"], np.uint16)
                at, bt = r["begin_a"], r["begin_b"]
                parts = [(p[0] - at, p[1] - at, p[2] - bt, p[3] - bt) for p in r["parts"]]
                for a0, a1, b0, b1, score in similar_parts(x, y, parts, min_words, similarity):
                    out.append((r["a"], r["b"], a0 + at, a1 + at, b0 + bt, b1 + bt, score))
            names = ["a", "b", "first_a", "last_a", "first_b", "last_b", "similarity"]
            kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], kind) for i, kind in enumerate(kinds)], names=names)

    return sides.mapInArrow(run, PASSAGE_SCHEMA).dropDuplicates(["a", "b", "first_a", "last_a", "first_b", "last_b"])


def fuzzy_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Similar passages of ``docs`` (``doc_id``, ``text``) in pairs of documents: ``a``, ``b``,
    the word range in each and ``similarity``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    with short_lived_shuffles(docs.sparkSession):
        links = compare_neighbours(seeds(docs), ["seed", "doc_id", "at"], link_seeds, LINK)
        chains = materialise(chain_links(links))
        wanted = chains.select(F.col("a").alias("doc_id")).union(chains.select("b")).distinct()
        codes = materialise(word_codes(docs).join(wanted, "doc_id", "left_semi"))
        near = materialise(align_chains(chains, codes, min_words, similarity))
        more = materialise(chain_links(links_between_classes(links, near, codes, min_words, similarity)))
    fresh = align_chains(more, codes, min_words, similarity).alias("f")

    def outside(side: str) -> Column:
        """Words of a new passage that are not in a known one."""
        first, last = (F.greatest(f"f.first_{side}", f"n.first_{side}"), F.least(f"f.last_{side}", f"n.last_{side}"))
        return F.col(f"f.last_{side}") - F.col(f"f.first_{side}") - F.greatest(last - first, F.lit(0))

    # Seeds at the edge of a known passage find a part of it again.
    known = (F.col("f.a") == F.col("n.a")) & (F.col("f.b") == F.col("n.b")) & (outside("a") < min_words // 2) & (outside("b") < min_words // 2)
    return near.union(fresh.join(near.alias("n"), known, "left_anti")).dropDuplicates(["a", "b", "first_a", "last_a", "first_b", "last_b"])


def passage_classes(pairs: DataFrame, min_words: int = 50) -> DataFrame:
    """``pairs`` (:func:`fuzzy_passages`, a written table) with ``class_doc_id`` and ``class_first``, the
    document and first word of the first passage in the class of both.

    Ranges of one document are the same passage if half of ``min_words`` lie in both, or if
    others between them join them this way.
    """
    columns = ["a", "b", "first_a", "last_a", "first_b", "last_b"]
    ends = [F.struct(F.lit(s).alias("side"), F.col(s).alias("doc"), F.col(f"first_{s}").alias("first"), F.col(f"last_{s}").alias("last")) for s in "ab"]
    sides = pairs.select(F.struct(*columns).alias("pair"), F.inline(F.array(*ends)))
    order = Window.partitionBy("doc").orderBy("first", "last", "side", "pair")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach - F.col("first") >= min_words // 2, None).otherwise(F.col("first"))
    place = F.last("_begin", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    nodes = sides.withColumn("_begin", begins).withColumn("node", F.struct("doc", place.alias("first")))
    linked = nodes.groupBy("pair").agg(*[F.max(F.when(F.col("side") == s, F.col("node"))).alias(s) for s in "ab"])
    linked = materialise(linked.select("pair", F.col("a").alias("node_a"), F.col("b").alias("node_b")))
    classes = connected_components(linked.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    found = linked.join(classes, linked["node_a"] == classes["node"]).select("pair.*", F.col("component.doc").alias("class_doc_id"), F.col("component.first").alias("class_first"))
    return pairs.join(found, columns)
