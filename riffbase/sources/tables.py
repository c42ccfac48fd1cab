"""Reading and writing the catalogue's Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Reads always use the declared
schema from :mod:`riffbase.schemas`; column pruning and filter pushdown then
reach the Parquet scan as usual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riffbase import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read one stored table with its declared schema.

    With ``strict`` the file's own footer schema is checked first and a declared
    column that the file lacks raises ``ValueError`` (a plain schema read would
    fill it with nulls instead).
    """
    schema = schemas.STORED_TABLES[name]
    path = table_path(folder, name)
    if strict:
        landed = {f.name for f in spark.read.parquet(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name not in landed]
        if missing:
            raise ValueError(f"table {name} at {path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Catalog:
    """The five stored catalogue tables."""

    listings: DataFrame
    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    features: DataFrame


def load_catalog(spark: SparkSession, folder: str, strict: bool = False) -> Catalog:
    return Catalog(
        listings=load_table(spark, folder, "band_listings", strict),
        artists=load_table(spark, folder, "artist_catalog", strict),
        albums=load_table(spark, folder, "album_catalog", strict),
        tracks=load_table(spark, folder, "track_catalog", strict),
        features=load_table(spark, folder, "track_features", strict),
    )


def save_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as ``<folder>/<name>.parquet``, replacing an older copy.

    Overwrite makes the write idempotent: a rerun after a failure leaves the
    same table, never a doubled one.
    """
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_saved(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read back a table written by :func:`save_table` (schema from its footer)."""
    return spark.read.parquet(table_path(folder, name))
