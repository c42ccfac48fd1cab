"""Streaming jobs: several micro-batches, a restart from the checkpoint, and
the final table equal to the batch job over the same rows."""

import os
import tempfile

from pyspark.sql import functions as F

from riffbase import jobs
from riffbase.operators.payloads import accepted_responses
from riffbase.plans.listings import listings_per_genre
from riffbase.session import OUTPUT_DIR
from riffbase.sources.tables import load_table
from riffbase.streaming import jobs as streams
from tests.compare import same_rows


def _split(df, folder, name, parts):
    """Write ``df`` as ``parts`` Parquet files named like the table."""
    rows = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        out = os.path.join(folder, f"spark-{p}")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".parquet")]
        os.replace(os.path.join(out, part), os.path.join(folder, f"{name}-{p:03d}.parquet"))


def _land(df, src, stage, name, parts):
    """Land ``df`` in ``src`` as new files (never reusing a file name)."""
    tmp = tempfile.mkdtemp(dir=stage)
    _split(df, tmp, f"{name}-{os.path.basename(tmp)}", parts)
    for f in sorted(os.listdir(tmp)):
        if f.endswith(".parquet"):
            os.replace(os.path.join(tmp, f), os.path.join(src, f))


def test_listing_counts_survive_restart(spark, sf001):
    listings = load_table(spark, sf001, "band_listings")
    work = tempfile.mkdtemp(prefix="riffbase-stream-")
    src, stage = os.path.join(work, "src"), os.path.join(work, "stage")
    os.makedirs(src)
    os.makedirs(stage)
    first, second = listings.where(F.col("ord") % 2 == 0), listings.where(F.col("ord") % 2 == 1)
    root, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _land(first, src, stage, "band_listings", 3)
    streams.genre_listing_counts_stream(spark, src, root, ckpt, max_files=1).awaitTermination()
    _land(second, src, stage, "band_listings", 3)
    # The same name can now arrive again under a genre it was already seen in.
    repeat = first.orderBy("ord").limit(20)
    _land(repeat, src, stage, "band_listings", 1)
    streams.genre_listing_counts_stream(spark, src, root, ckpt, max_files=2, merge_every=2).awaitTermination()
    got = [tuple(r) for r in streams.genre_listing_counts(spark, root).collect()]
    everything = listings.unionByName(repeat)
    want = [tuple(r) for r in listings_per_genre(everything).select("genre", "n", "names").collect()]
    assert same_rows(got, want) is None


def test_accepted_responses_stream_equals_batch(spark, sf001):
    responses = load_table(spark, sf001, "api_responses")
    work = tempfile.mkdtemp(prefix="riffbase-stream-")
    src, stage = os.path.join(work, "src"), os.path.join(work, "stage")
    os.makedirs(src)
    os.makedirs(stage)
    root, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    late = responses.where(F.col("attempt") == 1)
    early = responses.where(F.col("attempt") > 1)
    _land(early, src, stage, "api_responses", 2)
    streams.accepted_responses_stream(spark, src, root, ckpt, max_files=1, merge_every=3).awaitTermination()
    _land(late, src, stage, "api_responses", 2)
    _land(late.orderBy("request_key", "attempt", "received_at").limit(30), src, stage, "api_responses", 1)
    streams.accepted_responses_stream(spark, src, root, ckpt, max_files=1, merge_every=3).awaitTermination()
    assert "upto=2" in os.listdir(os.path.join(root, "merged"))
    got = [tuple(r) for r in streams.accepted_table(spark, root).collect()]
    want = [tuple(r) for r in accepted_responses(responses).collect()]
    assert same_rows(got, want) is None


def test_a_second_call_takes_in_only_what_is_new(spark, sf001, tmp_path):
    listings = load_table(spark, sf001, "band_listings")
    src, stage = tmp_path / "src", tmp_path / "stage"
    src.mkdir()
    stage.mkdir()
    spark.conf.set(OUTPUT_DIR, str(tmp_path / "out"))
    try:
        for times in (1, 2, 3):
            _land(listings, str(src), str(stage), "band_listings", 1)
            got = {r.genre: r.n for r in jobs.stream_genre_listing_counts(spark, str(src)).collect()}
            assert got == {r.genre: r.n * times for r in listings_per_genre(listings).collect()}
        assert len(list((tmp_path / "out").rglob("batch_id=*"))) == 3
    finally:
        spark.conf.unset(OUTPUT_DIR)
