"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are the leaves of one tree for each group (such as a language), in the order of
their ids. Every ``ARITY`` consecutive nodes have a parent, the SHA-256 of their digests,
until one node is left. The roots of the groups are the leaves of one more tree. With
the digests of its siblings on the way up, its proof, a row can be checked against the
root without any other row.

Digests travel through the tree by time-forward processing. Nodes have labels, by level
and then by place. A node sends its digest to its parent's label through a priority
queue; when the queue comes to that label, all children have arrived. The queue is kept
outside the tasks: nodes are dealt to blocks of 4096 neighbours, a task works
through the four levels of a block with a heap, and the tops of all blocks are the next,
far smaller table. A second sweep in reverse order sends proofs from the root down:
each node passes on its own proof and adds what its children need. No task holds more
than a block, and the number of passes grows with the logarithm of the rows to the base 4096.

Nulls have an encoding of their own, so no value can pass for a null. Rows with equal
ids are ordered by their digests, a null id comes first and null is a group of its own. An
empty table gives an empty table. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.llm.hot_keys import join_facts
from riffbase.operators.relational import number_rows
from riffbase.session import materialise

ARITY = 8
BLOCK_LEVELS = 4


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns as text: each its UTF-8 length, ``:`` and value, or ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def join_digests(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels_above(n: int) -> int:
    """Levels from ``n`` nodes up to a single one."""
    levels = 0
    while n > 1:
        n = -(-n // ARITY)
        levels += 1
    return levels


def fold(digests: Sequence[str], levels: int) -> list[list[str]]:
    """The digests of a block by level, from its bottom nodes to its top."""
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]
    found: list[list[str]] = [[] for _ in range(levels + 1)]
    while queue:
        level, place = queue[0][:2]
        arrived = []
        while queue and queue[0][:2] == (level, place):
            arrived.append(heapq.heappop(queue)[3])
        digest = arrived[0] if level == 0 else join_digests(arrived)
        found[level].append(digest)
        if level < levels:
            heapq.heappush(queue, (level + 1, place // ARITY, place % ARITY, digest))
    return found


def proofs(found: list[list[str]], before: list[str], after: list[str]) -> Iterator[tuple[list[str], list[str]]]:
    """The siblings of each bottom node at every level up to the root, joined before and
    after the node's own branch. ``before`` and ``after`` are those of the block's top."""
    above = [(before, after)]
    for level in range(len(found) - 2, -1, -1):
        nodes, below = found[level], []
        for place in range(len(nodes)):
            first = place - place % ARITY
            upper = above[place // ARITY]
            below.append((["".join(nodes[first:place]), *upper[0]], ["".join(nodes[place + 1 : first + ARITY]), *upper[1]]))
        above = below
    yield from above


def fold_proof(digest: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a digest and its siblings lead to."""
    for left, right in zip(before, after):
        digest = join_digests([left, digest, right])
    return digest


NODES = "tree long, place long, size long, digest string"
PROOF = "before array<string>, after array<string>"


def _blocks(nodes: DataFrame, rise: int):
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY**rise)).groupBy("tree", "block")


def _fold_block(table: pa.Table, rise: int) -> list[list[str]]:
    """Fold a sorted block by ``rise`` levels, or by fewer if its tree ends before."""
    return fold(table["digest"].to_pylist(), min(levels_above(table["size"][0].as_py()), rise))


def _tops(nodes: DataFrame, rise: int) -> DataFrame:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        top = _fold_block(table, rise)[-1][0]
        size = -(-table["size"][0].as_py() // ARITY**rise)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": [top]})

    return materialise(_blocks(nodes.select("tree", "place", "size", "digest"), rise).applyInArrow(run, NODES))


def _rise(nodes: DataFrame, most: int, rise: int) -> list[DataFrame]:
    """The nodes of every pass, up to one node per tree. ``most`` is the size of the largest tree."""
    passes = [nodes]
    while most > 1:
        passes.append(_tops(passes[-1], rise))
        most = -(-most // ARITY**rise)
    return passes


def _hand_down(nodes: DataFrame, tops: DataFrame, rise: int) -> DataFrame:
    """The proof of each node from those of the ``tops`` (``tree``, ``place``, proof) of its block."""

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        before, after = zip(*proofs(_fold_block(table, rise), top["before"][0].as_py(), top["after"][0].as_py()))
        return pa.table({"tree": table["tree"], "place": table["place"], "before": pa.array(before, pa.list_(pa.string())), "after": pa.array(after, pa.list_(pa.string()))})

    above = tops.withColumnRenamed("place", "block").groupBy("tree", "block")
    return materialise(_blocks(nodes.select("tree", "place", "size", "digest"), rise).cogroup(above).applyInArrow(run, f"tree long, place long, {PROOF}"))


def _check(leaves: DataFrame, tops: DataFrame, rise: int) -> DataFrame:
    """The last step down: proofs of the leaves, the root of their tree, and the root that
    each ``found`` digest leads to."""

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests, inside = table["digest"].to_pylist(), levels_above(table["size"][0].as_py())
        steps = proofs(_fold_block(table, rise), top["before"][0].as_py(), top["after"][0].as_py())
        sums, roots, subroot = [], [], None
        for digest, now, (before, after) in zip(digests, table["found"].to_pylist(), steps):
            subroot = subroot or fold_proof(digest, before[:inside], after[:inside])
            sums.append(join_digests([x for pair in zip(before, after) for x in pair]))
            roots.append(fold_proof(now or digest, before, after))
        return pa.table({"doc_id": table["doc_id"], "leaf": table["digest"], "subroot": [subroot] * len(sums), "proof_sha256": sums, "folded_root": roots})

    above = tops.withColumnRenamed("place", "block").groupBy("tree", "block")
    return _blocks(leaves, rise).cogroup(above).applyInArrow(run, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")


def merkle_manifest(rows: DataFrame, rise: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check digests found later against it.

    ``rows`` has ``doc_id``, ``grp`` (a string), ``digest`` when the manifest was made and
    ``found``, the digest of the row as it is now, or null if it is the same. Returns per row
    ``doc_id``, ``leaf``, ``subroot`` of its group, ``root``, ``proof_sha256`` over its siblings' digests,
    ``folded_root``, to which the found digest and the siblings lead, and ``verified``.
    Blocks have ``rise`` levels.
    """
    # A text that sorts and compares like the group, null included.
    named = rows.select("doc_id", F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("grp"), "digest", "found")
    numbered = materialise(number_rows(named, ["grp", "doc_id", "digest", "found"], "at"))
    groups = numbered.groupBy("grp").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = materialise(number_rows(groups, ["grp"], "tree"))
    most, trees = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    leaves = join_facts(numbered, groups, "grp", F.col("at"))
    leaves = materialise(leaves.select("doc_id", "tree", (F.col("at") - F.col("first")).alias("place"), "size", "digest", "found"))

    passes = _rise(leaves, most, rise)
    subroots = passes[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).cast("long").alias("size"), "digest")
    upper = _rise(subroots, trees, rise)
    root = upper[-1].first()

    none = F.array().cast("array<string>")
    proof = upper[-1].select("tree", "place", none.alias("before"), none.alias("after"))
    for nodes in reversed(upper[:-1]):
        proof = _hand_down(nodes, proof, rise)
    # The place of a group among the roots is the number of its tree.
    proof = proof.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after")
    for nodes in reversed(passes[1:-1]):
        proof = _hand_down(nodes, proof, rise)
    found = _check(leaves, proof, rise).withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def versions_manifest(rows: DataFrame, fields: Sequence[str], group: str, now: dict[str, str]) -> DataFrame:
    """A manifest over ``fields`` of ``rows`` with one tree per value of ``group``, against which
    the rows are checked as they are now: ``now`` names for a field the column that holds
    its present value. Returns what ``merkle_manifest`` does."""
    same = F.lit(True)
    for was, is_now in now.items():
        same &= F.col(was).eqNullSafe(F.col(is_now))
    return merkle_manifest(
        rows.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(group).cast("string").alias("grp"),
            row_digest([F.col(f) for f in fields]).alias("digest"),
            F.when(~same, row_digest([F.col(now.get(f, f)) for f in fields])).alias("found"),
        )
    )
