"""Load-time checks of the saved catalogue tables.

``catalog_integrity_check`` reports one count per (table, check), every check
present even when it finds nothing, so a dashboard or an alert can compare runs.
All counts of one table come from a single aggregate over it; the orphan
checks are left-anti joins of per-key child counts against the parent's key
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.sources.tables import Catalog

KEYED = [
    ("artist_catalog", "artists", "artist_id"),
    ("album_catalog", "albums", "album_id"),
    ("track_catalog", "tracks", "track_id"),
    ("track_features", "features", "track_id"),
]

# (child table, child attribute, foreign key, parent attribute, parent key)
REFERENCES = [
    ("album_catalog", "albums", "artist_id", "artists", "artist_id"),
    ("track_catalog", "tracks", "album_id", "albums", "album_id"),
    ("track_features", "features", "track_id", "tracks", "track_id"),
]


def _rows(name: str, checks: dict[str, F.Column], df: DataFrame) -> DataFrame:
    agg = df.agg(*[c.alias(k) for k, c in checks.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in checks)
    return agg.selectExpr(f"'{name}' as table_name", f"stack({len(checks)}, {stack}) as (check, n)")


def catalog_integrity_check(cat: Catalog) -> DataFrame:
    parts = [
        _rows(
            "band_listings",
            {"rows": F.count(F.lit(1)), "null_name": F.count_if(F.col("artist_name").isNull())},
            cat.listings,
        )
    ]
    for name, attr, key in KEYED:
        df = getattr(cat, attr)
        parts.append(
            _rows(
                name,
                {
                    "rows": F.count(F.lit(1)),
                    "null_key": F.count_if(F.col(key).isNull()),
                    "repeated_key": F.count(F.lit(1)) - F.count_distinct(key),
                },
                df,
            )
        )
    for child, attr, fk, parent_attr, pk in REFERENCES:
        # Child rows are counted per foreign key before the anti-join, so a
        # parent with a third of all children is one row in the join.
        kids = getattr(cat, attr).groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_c"))
        parents = getattr(cat, parent_attr).select(F.col(pk).alias("_pk")).distinct()
        orphans = kids.join(parents, kids["_fk"] == parents["_pk"], "left_anti")
        parts.append(_rows(child, {"orphan": F.coalesce(F.sum("_c"), F.lit(0))}, orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", F.col("n").cast("long"))


# Reference SQL (DuckDB) stating what the check returns, over views named like
# the stored tables; tests compare the job with it.
CATALOG_INTEGRITY_CHECK_SQL = """
select 'band_listings' as table_name, 'rows' as "check", count(*) as n from band_listings
union all select 'band_listings', 'null_name', count(*) filter (where artist_name is null) from band_listings
union all select 'artist_catalog', 'rows', count(*) from artist_catalog
union all select 'artist_catalog', 'null_key', count(*) filter (where artist_id is null) from artist_catalog
union all select 'artist_catalog', 'repeated_key', count(*) - count(distinct artist_id) from artist_catalog
union all select 'album_catalog', 'rows', count(*) from album_catalog
union all select 'album_catalog', 'null_key', count(*) filter (where album_id is null) from album_catalog
union all select 'album_catalog', 'repeated_key', count(*) - count(distinct album_id) from album_catalog
union all select 'album_catalog', 'orphan', count(*) from album_catalog
  where artist_id is null or artist_id not in (select artist_id from artist_catalog where artist_id is not null)
union all select 'track_catalog', 'rows', count(*) from track_catalog
union all select 'track_catalog', 'null_key', count(*) filter (where track_id is null) from track_catalog
union all select 'track_catalog', 'repeated_key', count(*) - count(distinct track_id) from track_catalog
union all select 'track_catalog', 'orphan', count(*) from track_catalog
  where album_id is null or album_id not in (select album_id from album_catalog where album_id is not null)
union all select 'track_features', 'rows', count(*) from track_features
union all select 'track_features', 'null_key', count(*) filter (where track_id is null) from track_features
union all select 'track_features', 'repeated_key', count(*) - count(distinct track_id) from track_features
union all select 'track_features', 'orphan', count(*) from track_features
  where track_id is null or track_id not in (select track_id from track_catalog where track_id is not null)
"""
