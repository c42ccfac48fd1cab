"""Comparing rows that stand next to each other in one global order.

A window function over a frequent key brings all its rows to one task. Here rows are
dealt out by ranges of the whole order, which ends in a unique position, so equal keys
spread over as many tasks as they need. Rows at the borders of the ranges are compared
in a second, small step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from riffbase.session import materialise


def minimisers(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest of every ``window`` consecutive values of a document
    (the last of equal ones), or of all its values if it has fewer. Equal stretches of text choose equal places."""
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    value = hashes >> np.uint64(1)
    chosen = np.zeros(n, bool)
    counts = np.diff(offsets)
    # The smallest value of each window, by doubling the width that is covered.
    low, at = value.copy(), np.arange(n)
    width = 1
    while width < window:
        step = min(width, window - width)
        other, other_at = low[step:], at[step:]
        take = other <= low[: n - step]
        low = np.concatenate([np.where(take, other, low[: n - step]), low[n - step :]])
        at = np.concatenate([np.where(take, other_at, at[: n - step]), at[n - step :]])
        width += step
    place = np.arange(n) - np.repeat(offsets[:-1], counts)
    chosen[at[place <= np.repeat(counts - window, counts)]] = True
    for d in np.flatnonzero((counts > 0) & (counts < window)):
        part = value[offsets[d] : offsets[d + 1]]
        chosen[offsets[d] + len(part) - 1 - int(part[::-1].argmin())] = True
    return np.flatnonzero(chosen)


def other_neighbours(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the nearest rows before and after it of another document (-1: none),
    and whether rows beyond this partition could be nearer than none."""
    n = len(doc)
    starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    before = starts[run] - 1
    after = np.append(starts[1:], n)[run]
    after[after == n] = -1
    border = (before < 0) | (after < 0)
    # The next document at each end is what a row beyond the border is compared with.
    border[[starts[min(1, len(starts) - 1)], max(starts[-1] - 1, 0)]] = True
    return before, after, border


def compare_neighbours(
    rows: DataFrame,
    order: Sequence[str],
    compare: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Sort ``rows`` by ``order``, which must be unique, and compare neighbours.

    ``compare`` gets sorted rows and for each of them the row number of the nearest
    earlier and later row with another ``doc_id`` (-1: none) and returns rows of
    ``schema``. A pair at a border may be compared twice.
    """
    found_type, row_type = to_arrow_schema(schema), to_arrow_schema(rows.schema)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    out = StructType([StructField("part", IntegerType()), StructField("found", schema), StructField("border", rows.schema)])

    def structs(batch: pa.RecordBatch, kind: pa.Schema) -> pa.Array:
        return pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, kind)], fields=list(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), row_type) if row_type else None
        if not table.num_rows:
            return
        batch = table.combine_chunks().to_batches()[0]
        before, after, border = other_neighbours(batch.column("doc_id").to_numpy())
        part = TaskContext.get().partitionId()
        for found, edge in ((compare(batch, before, after), None), (None, batch.filter(pa.array(border)))):
            size = len(found if edge is None else edge)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, part, np.int32)),
                    structs(found, found_type) if edge is None else pa.nulls(size, pa.struct(list(found_type))),
                    structs(edge, row_type) if found is None else pa.nulls(size, pa.struct(list(row_type))),
                ],
                names=["part", "found", "border"],
            )

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), row_type)
        if table.num_rows:
            batch = table.combine_chunks().to_batches()[0]
            before, after, _ = other_neighbours(batch.column("doc_id").to_numpy())
            yield compare(batch, before, after)

    written = materialise(sorted_rows.mapInArrow(run, out))
    # A few rows per range.
    borders = written.where("border is not null").select("border.*").coalesce(1).sortWithinPartitions(*order)
    return written.where("found is not null").select("found.*").union(borders.mapInArrow(again, schema))


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join overlapping or touching ranges (``first``, ``last``) of the same keys."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = ranges.withColumn("_new", F.when(F.col("first") <= reach, 0).otherwise(1))
    numbered = fresh.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")
