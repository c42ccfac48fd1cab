"""Approximate nearest neighbours by cosine with multiprobe p-stable hashing.

Vectors are scaled to length 1, where the nearest by distance is the nearest by
cosine. Each of ``TABLES`` hash tables puts a vector into a bucket by
``FUNCTIONS`` random projections, cut into steps of ``WIDTH``. A query visits its own
bucket and those next to it, in the order of their estimated success: the fewer
and smaller the steps over bucket borders, the sooner. The ``PROBES`` best buckets of
every table are merged, and all vectors in them are ranked by their exact cosine in
double precision.

Queries are a stated set. They go to the workers in blocks of ``QUERY_BLOCK``, and
every row of the table is hashed and compared where it lies: vectors are not
shuffled, a bucket that holds many equal vectors costs no more than others, and a
task keeps only the best ``k`` rows per query.

Queries whose buckets hold fewer than ``k`` vectors, as in small tables or far from a tight
cluster, are compared with all rows in a second pass.

With the default parameters at least nine of ten true neighbours are found even
among vectors without any clusters, where the nearest have a cosine of 0.4.

Vectors that are null, zero or hold a null or non-finite component take no part.
Vectors of another length than the query's are not compared with it. A row never
finds rows with its own id. Equal cosines are ordered by id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffbase.session import materialise

TABLES = 10
FUNCTIONS = 8
WIDTH = 2.0
PROBES = 64
QUERY_BLOCK = 4096
SEED = 20

NEAR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass
class Hashing:
    """Random projections for vectors of one length."""

    projections: np.ndarray  # tables x length x functions
    shifts: np.ndarray  # tables x functions

    @classmethod
    def of_length(cls, n: int) -> Hashing:
        random = np.random.default_rng([SEED, n])
        return cls(random.normal(size=(TABLES, n, FUNCTIONS)), random.uniform(0, WIDTH, (TABLES, FUNCTIONS)))

    def places(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Where vectors fall, in bucket widths; the whole part names the bucket."""
        return (unit @ self.projections[table] + self.shifts[table]) / WIDTH


def bucket_codes(steps: np.ndarray) -> np.ndarray:
    """One number per bucket from its steps (last axis)."""
    return ((steps.astype(np.int64) + 64) * 128 ** np.arange(FUNCTIONS, dtype=np.int64)).sum(axis=-1)


_NEXT = np.array(list(itertools.product((0, -1, 1), repeat=FUNCTIONS)))


def probe_codes(places: np.ndarray) -> np.ndarray:
    """Codes of the ``PROBES`` most promising buckets of each query."""
    own = np.floor(places)
    below = places - own
    # Squared distances to the borders that a step down or up crosses.
    cost = (below**2) @ (_NEXT.T == -1) + ((1 - below) ** 2) @ (_NEXT.T == 1)
    best = np.argpartition(cost, PROBES, axis=1)[:, :PROBES]
    return bucket_codes(own[:, None, :] + _NEXT[best])


@dataclass
class Queries:
    """A block of queries of one vector length."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    hashing: Hashing
    probes: list[np.ndarray]  # by table: queries x probes


def prepare_queries(ids: np.ndarray, vectors: np.ndarray) -> Queries:
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    hashing = Hashing.of_length(vectors.shape[1])
    unit = vectors / norms[:, None]
    probes = [np.concatenate([probe_codes(part) for part in np.array_split(hashing.places(unit, t), len(ids) // 256 + 1)]) for t in range(TABLES)]
    return Queries(ids, vectors, norms, hashing, probes)


def candidates(q: Queries, unit: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the rows of ``unit`` that lie in a visited bucket of any table."""
    tables = []
    for t in range(TABLES):
        codes, of = np.unique(bucket_codes(np.floor(q.hashing.places(unit, t))), return_inverse=True)
        tables.append((codes, of))
    for a in range(0, len(q.ids), 256):
        found = np.zeros((len(q.ids[a : a + 256]), len(unit)), bool)
        for (codes, of), probes in zip(tables, q.probes):
            wanted = probes[a : a + 256]
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            visited = np.zeros((len(found), len(codes)), bool)
            row, column = np.nonzero(codes[at] == wanted)
            visited[row, at[row, column]] = True
            found |= visited[:, of]
        for i, mask in enumerate(found):
            yield a + i, np.flatnonzero(mask)


def nearest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def usable(vector: str) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & whole & F.exists(vector, lambda x: x != 0)


def search_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (both
    ``vec_id``, ``embedding``), or all if there are fewer: ``query_id``, ``rank``, ``vec_id``,
    ``score``."""
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    rows, asked = (t.select(*columns).where(usable("embedding")) for t in (vectors, queries))
    found = materialise(_search(rows, asked, k))
    full = found.where(F.col("rank") == k).select("query_id")
    short = materialise(asked.join(full, asked["vec_id"] == full["query_id"], "left_anti"))
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(_search(rows, short, k, everywhere=True))


def _search(rows: DataFrame, asked: DataFrame, k: int, everywhere: bool = False) -> DataFrame:
    """Search in the visited buckets, or ``everywhere``."""
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = []
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        by_length = {n: prepare_queries(*group) for n, group in _by_length(block)}
        found.append(_search_block(rows, by_length, k, everywhere))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_length(rows: pa.Table) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Ids and vectors of the rows, apart for each vector length."""
    for batch in rows.combine_chunks().to_batches():
        lengths = batch.column(1).value_lengths().to_numpy()
        for n in np.unique(lengths):
            some = batch.take(pa.array(np.flatnonzero(lengths == n)))
            yield int(n), (some.column(0).to_numpy(), some.column(1).flatten().to_numpy().reshape(-1, n))


def _search_block(rows: DataFrame, by_length: dict[int, Queries], k: int, everywhere: bool) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(by_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for n, (ids, vectors) in _by_length(pa.Table.from_batches([batch])):
                q = shared.value.get(n)
                if q is None:
                    continue
                norms = np.sqrt((vectors * vectors).sum(axis=1))
                compared = ((i, np.arange(len(ids))) for i in range(len(q.ids))) if everywhere else candidates(q, vectors / norms[:, None])
                for i, near in compared:
                    near = near[ids[near] != q.ids[i]]
                    scores = (vectors[near] * q.vectors[i]).sum(axis=1) / (norms[near] * q.norms[i])
                    old_ids, old_scores = best.get((n, i), (ids[:0], scores[:0]))
                    all_ids, all_scores = np.concatenate([old_ids, ids[near]]), np.concatenate([old_scores, scores])
                    keep = nearest(all_ids, all_scores, k)
                    best[n, i] = all_ids[keep], all_scores[keep]
        if best:
            query = np.concatenate([np.full(len(found), shared.value[n].ids[i]) for (n, i), (found, _) in best.items()])
            yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate(x)) for x in zip(*best.values()))], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, NEAR_SCHEMA)
