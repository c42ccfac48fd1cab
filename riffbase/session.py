"""Session settings and the shared work folder.

Jobs that write intermediate tables (the refresh entry points, the streaming
jobs) put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the folder for saved tables; without it they go to the shared work folder.
OUTPUT_DIR = "spark.riffbase.output.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "riffbase", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder; a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
            root = tempfile.mkdtemp(prefix="riffbase-")
        # Registered with the context so that checkpoint() writes there too.
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/riffbase/{job}/{uuid.uuid4().hex}"


def output_root(spark: SparkSession, job: str) -> str:
    """The fixed place of the tables that ``job`` saves."""
    root = spark.conf.get(OUTPUT_DIR, None) or f"{checkpoint_root(spark)}/riffbase"
    return f"{root.rstrip('/')}/{job}"


def publish(spark: SparkSession, job: str, folder: str) -> None:
    """Make a finished ``folder`` of tables the current result of ``job``.

    Each run saves to a folder of its own and is published last, so readers see the
    older tables until all new ones are complete, also when a run stops half way.
    """
    entry = spark.range(1, numPartitions=1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished"))
    entry.write.mode("append").parquet(f"{output_root(spark, job)}/published")


def current_folder(spark: SparkSession, job: str) -> str:
    """The folder that ``job`` published last."""
    runs = spark.read.parquet(f"{output_root(spark, job)}/published")
    return runs.agg(F.max_by("folder", "finished")).first()[0]


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder as Parquet and read it from there.

    For inputs that several passes read: each pass scans the columns it needs of
    the written copy instead of recomputing the plan, and lineage is cut, so a
    lost executor costs a re-read rather than a recomputation from the sources.
    """
    path = run_folder(df.sparkSession, "work")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block delete their shuffle files when they end.

    For jobs of many steps that write their tables with :func:`materialise`. Otherwise the files of
    all steps stay on the executors' disks until the driver collects its garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
