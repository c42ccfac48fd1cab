"""Entry points that rebuild whole tables and write them.

Each stage writes its table with overwrite and the next stage reads that saved
table back, so lineage is cut at every stage, a lost executor only costs the
current stage, and a rerun after a stop rewrites the same tables without
doubling rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffbase.functions.expressions import display_genre
from riffbase.operators.payloads import accepted_responses
from riffbase.plans import catalog, ingest, listings, report, scrape
from riffbase.sources.tables import Catalog, read_saved, save_table


def _summary(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    parts = [read_saved(spark, folder, n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_refresh(listings: DataFrame, responses: DataFrame, out: str) -> DataFrame:
    """Rebuild artists, albums, tracks and audio_features from landed answers
    and write the resume worklist; returns (table_name, rows) per table."""
    spark = listings.sparkSession
    save_table(accepted_responses(responses), out, "accepted_responses")
    accepted = read_saved(spark, out, "accepted_responses")
    save_table(ingest.artist_resolution(listings, accepted), out, "artists")
    artists = read_saved(spark, out, "artists")
    save_table(ingest.album_ingest(artists, accepted), out, "albums")
    albums = read_saved(spark, out, "albums")
    save_table(ingest.track_ingest(albums, accepted), out, "tracks")
    tracks = read_saved(spark, out, "tracks")
    save_table(ingest.audio_feature_ingest(tracks, accepted), out, "audio_features")
    names = ingest.search_worklist(listings)
    save_table(ingest.resume_worklist(responses, names, artists, albums, tracks), out, "resume_worklist")
    return _summary(spark, out, ["artists", "albums", "tracks", "audio_features"])


REPORT_TABLES = {
    "explicit_share_by_genre": report.explicit_share_by_genre,
    "energy_extremes": report.energy_extremes,
    "danceability_extremes": report.danceability_extremes,
    "genre_key_shares": report.genre_key_shares,
    "genre_key_profile": report.genre_key_profile,
    "gothic_metal_key_profile": partial(report.genre_key_profile, genre="Gothic Metal"),
    "genre_feature_means": report.genre_feature_means,
    "genre_year_means": report.genre_year_means,
    "danceability_density": report.danceability_density,
    "approx_genre_quartiles": report.approx_genre_quartiles,
}

CATALOG_TABLES = {
    "catalog_summary": catalog.catalog_summary,
    "mean_loudness": catalog.mean_loudness,
    "table_counts": catalog.table_counts,
}


LISTING_TABLES = {
    "multi_listed_artists": listings.multi_listed_artists,
    "artist_listing_count": listings.artist_listing_count,
}


def report_refresh(cat: Catalog, out: str) -> DataFrame:
    """Write ``genre_features`` once, then every report table computed from
    the saved copy; returns (table_name, rows) per written table."""
    spark = cat.listings.sparkSession
    save_table(report.genre_features(cat), out, "genre_features")
    gf = read_saved(spark, out, "genre_features")
    for name, build in REPORT_TABLES.items():
        save_table(build(gf), out, name)
    artist = report.most_listed_artist(cat)
    save_table(report.tempo_density_by_album(gf, artist or ""), out, "tempo_density_by_album")
    for name, build in CATALOG_TABLES.items():
        save_table(build(cat), out, name)
    for name, build in LISTING_TABLES.items():
        save_table(build(cat.listings), out, name)
    return _summary(spark, out, ["genre_features", *REPORT_TABLES, "tempo_density_by_album", *CATALOG_TABLES, *LISTING_TABLES])


def genre_yield(cat: Catalog, gf: DataFrame) -> DataFrame:
    """What the catalogue holds of each listed genre (display label; rows without a genre
    count nowhere): listing rows, distinct artists with a listed name, their albums and
    tracks, and the number and means of the genre's rows in ``gf``, the fact table.

    An album has one artist and a track one album, so each artist's albums and tracks are
    counted once and added up for every genre that lists it.
    """
    listed = cat.listings.where(F.col("genre").isNotNull()).select(display_genre("genre").alias("genre"), "artist_name")
    rows = listed.groupBy("genre").agg(F.count(F.lit(1)).alias("listings"))
    sizes = (
        cat.albums.join(cat.tracks.groupBy("album_id").agg(F.count(F.lit(1)).alias("tracks")), "album_id", "left")
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("albums"), F.sum("tracks").alias("tracks"))
    )
    found = listed.distinct().join(cat.artists, "artist_name").select("genre", "artist_id").distinct().join(sizes, "artist_id", "left")
    artists = found.groupBy("genre").agg(F.count(F.lit(1)).alias("artists"), F.sum("albums").alias("albums"), F.sum("tracks").alias("tracks"))
    facts = gf.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.avg("energy").alias("energy"), F.avg("danceability").alias("danceability"))
    joined = rows.join(artists, "genre", "left").join(facts, "genre", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("listings", "artists", "albums", "tracks", "n")]
    return joined.select("genre", *counts, "energy", "danceability")


def full_rebuild(pages: DataFrame, responses: DataFrame, out: str) -> DataFrame:
    """Everything from landed pages and answers: the listings, the catalogue that answers
    for the names listed, the fact table and the report; returns :func:`genre_yield`.

    No saved table is read. Each stage reads what the stage before has written to ``out``,
    a new folder, so a run that stops half way leaves earlier results as they were.
    """
    spark = pages.sparkSession
    save_table(scrape.genre_list_urls(pages), out, "genre_list_urls")
    urls = read_saved(spark, out, "genre_list_urls")
    save_table(scrape.genre_labels(urls), out, "genres")
    save_table(scrape.band_name_scrape(pages, urls), out, "band_names")
    names = read_saved(spark, out, "band_names")
    catalog_refresh(names, responses, out)
    cat = Catalog(names, *(read_saved(spark, out, t) for t in ("artists", "albums", "tracks", "audio_features")))
    report_refresh(cat, out)
    save_table(genre_yield(cat, read_saved(spark, out, "genre_features")), out, "genre_yield")
    return read_saved(spark, out, "genre_yield")
