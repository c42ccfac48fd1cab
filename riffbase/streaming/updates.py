"""Keyed result tables maintained by Structured Streaming without a state store.

``foreachBatch`` reduces each micro-batch to one row per key and writes it to
``<root>/updates/batch_id=<n>``. A micro-batch replayed after a failure replaces its own
folder instead of adding to it. The reduction can be applied again to its own results (a
minimum, a sum), so the current table is the reduction of all written rows.

Every ``MERGE_EVERY`` batches the table is merged: it is written anew to
``<root>/merged/upto=<n>`` with the updates since the last merge applied to their keys.
Readers take the last complete merge and the few updates after it, so neither the cost of
reading nor that of a batch grows with the number of batches. A merge counts once its
number stands in ``<root>/merges``, which is written last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGE_EVERY = 20


def _note_merge(spark: SparkSession, root: str, upto: int) -> None:
    spark.range(1, numPartitions=1).select(F.lit(upto).cast("long").alias("upto")).write.mode("append").parquet(f"{root}/merges")


def start_updates(
    rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], schema: str, root: str, checkpoint: str, available_now: bool = True, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Keep the table at ``root``, of ``schema``, current with the stream ``rows``, from where
    ``checkpoint`` ended."""
    _note_merge(rows.sparkSession, root, -1)  # so that there is something to read before the first merge

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
        if batch_id % merge_every == merge_every - 1:
            table = reduce(read_updates(batch.sparkSession, root, schema))
            table.write.mode("overwrite").parquet(f"{root}/merged/upto={batch_id}")
            _note_merge(batch.sparkSession, root, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_updates(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The last merged table and all updates after it; an error if no batch was written."""
    upto = spark.read.parquet(f"{root}/merges").agg(F.max("upto")).first()[0]
    later = spark.read.schema(f"{schema}, batch_id long").parquet(f"{root}/updates").where(F.col("batch_id") > upto).drop("batch_id")
    return later if upto < 0 else spark.read.schema(schema).parquet(f"{root}/merged/upto={upto}").unionByName(later)
