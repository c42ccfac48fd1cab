"""Incremental jobs over rows that arrive as a stream.

* ``accepted_responses_stream``: the accepted answer per request kept current
  while landed answers arrive. A late row with a lower attempt simply wins the
  ``min``, and exact duplicates change nothing.
* ``genre_listing_counts_stream``: listings and distinct names per genre kept
  current while scraped listings arrive, from counts per (genre, name) pair, so a
  name repeated in later batches is counted once.

Each micro-batch is reduced on its own and merged into a table by key
(:mod:`riffbase.streaming.updates`); reading reduces the written rows once more.
Rerunning with the same table and checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riffbase import schemas
from riffbase.streaming.updates import MERGE_EVERY, read_updates, start_updates

ACCEPTED_KEYS = ["endpoint", "request_key"]
ACCEPTED_VALUES = ["attempt", "received_at", "body"]
ACCEPTED_SCHEMA = "endpoint string, request_key string, attempt int, received_at timestamp, body string"

PAIR_KEYS = ["genre", "artist_name"]
PAIR_SCHEMA = "genre string, artist_name string, n long"


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet tables ``<table>*.parquet`` arriving in ``folder``, each a
    file or a folder of part files. With none there yet, an error says so."""
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    spark.read.schema(schemas.STORED_TABLES[table]).parquet(path)
    reader = spark.readStream.schema(schemas.STORED_TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _best_answers(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(*ACCEPTED_KEYS).agg(F.min(F.struct(*ACCEPTED_VALUES)).alias("_b"))
    return best.select(*ACCEPTED_KEYS, *[F.col("_b")[c].alias(c) for c in ACCEPTED_VALUES])


def _pair_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_KEYS).agg(F.sum("n").cast("long").alias("n"))


def accepted_responses_stream(
    spark: SparkSession, folder: str, root: str, checkpoint: str, available_now: bool = True, max_files: int | None = None, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    rows = read_stream(spark, folder, "api_responses", max_files)
    return start_updates(rows.where(F.col("status").between(200, 299)), _best_answers, ACCEPTED_SCHEMA, root, checkpoint, available_now, merge_every)


def accepted_table(spark: SparkSession, root: str) -> DataFrame:
    return _best_answers(read_updates(spark, root, ACCEPTED_SCHEMA))


def genre_listing_counts_stream(
    spark: SparkSession, folder: str, root: str, checkpoint: str, available_now: bool = True, max_files: int | None = None, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    rows = read_stream(spark, folder, "band_listings", max_files)
    return start_updates(rows.withColumn("n", F.lit(1)), _pair_counts, PAIR_SCHEMA, root, checkpoint, available_now, merge_every)


def genre_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = _pair_counts(read_updates(spark, root, PAIR_SCHEMA))
    return pairs.groupBy("genre").agg(F.sum("n").cast("long").alias("n"), F.count("artist_name").alias("names"))
