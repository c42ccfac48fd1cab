"""Comparing a new crawl with the saved catalogue.

Ids differ between crawls, so artists are matched by name, and albums by artist and album
name, both exactly. Namesakes on one side are taken together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.operators.relational import number_rows
from riffbase.session import materialise
from riffbase.sources.tables import Catalog, save_table


def _names(artists: DataFrame, albums: DataFrame, side: str) -> DataFrame:
    """Each artist name once with a null album, and once with each album name."""
    named = artists.where(F.col("artist_name").isNotNull()).select("artist_id", "artist_name")
    titles = albums.where(F.col("album_name").isNotNull()).select("artist_id", "album_name").join(named, "artist_id")
    rows = titles.select("artist_name", "album_name").unionByName(named.select("artist_name", F.lit(None).cast("string").alias("album_name")))
    return rows.withColumn("side", F.lit(side))


def catalog_changes(new_artists: DataFrame, new_albums: DataFrame, saved_artists: DataFrame, saved_albums: DataFrame) -> DataFrame:
    """One row per artist name of either side: ``new``, ``lost`` or ``kept``, its distinct album
    names on each side and those on both.

    Both sides are counted in one table instead of joined: an album name is first reduced to
    the sides that have it, then added up for its artist, each combined before its shuffle.
    An artist without albums, or with albums without a name, still has its row.
    """
    rows = _names(saved_artists, saved_albums, "saved").unionByName(_names(new_artists, new_albums, "new"))
    saved, new = (F.max(F.col("side") == side).alias(side) for side in ("saved", "new"))
    titles = rows.groupBy("artist_name", "album_name").agg(saved, new)
    album = F.col("album_name").isNotNull()
    found = titles.groupBy("artist_name").agg(
        F.max("saved").alias("saved"),
        F.max("new").alias("new"),
        F.count_if(album & F.col("saved")).alias("saved_albums"),
        F.count_if(album & F.col("new")).alias("new_albums"),
        F.count_if(album & F.col("saved") & F.col("new")).alias("common_albums"),
    )
    state = F.when(~F.col("saved"), "new").when(~F.col("new"), "lost").otherwise("kept")
    return found.select("artist_name", state.alias("state"), "saved_albums", "new_albums", "common_albums")


def _sized_albums(cat: Catalog, source: str) -> DataFrame:
    """Albums with their artist's name, their number of tracks and of those with features."""
    known = cat.features.select("track_id").distinct().withColumn("_known", F.lit(1))
    sizes = cat.tracks.join(known, "track_id", "left").groupBy("album_id").agg(F.count(F.lit(1)).alias("tracks"), F.count("_known").alias("featured"))
    albums = cat.albums.join(cat.artists.select("artist_id", "artist_name"), "artist_id").join(sizes, "album_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tracks", "featured")]
    return albums.select("album_id", "album_name", "release_date", "artist_id", "artist_name", F.lit(source).alias("source"), *counts, "ord")


def best_albums(new: Catalog, saved: Catalog) -> DataFrame:
    """The albums of both catalogues, each pair of artist and album name from one side: the
    one with more tracks with features, then with more tracks, then the new one."""
    both = materialise(_sized_albums(new, "new").unionByName(_sized_albums(saved, "saved")))
    names = ["artist_name", "album_name"]
    sides = both.groupBy(*names, "source").agg(F.sum("featured").alias("featured"), F.sum("tracks").alias("tracks"))
    order = F.struct("featured", "tracks", F.col("source") == "new")
    best = sides.groupBy(*names).agg(F.max_by("source", order).alias("source")).alias("best")
    return both.alias("both").join(best, [F.col(f"both.{c}").eqNullSafe(F.col(f"best.{c}")) for c in (*names, "source")]).select("both.*")


def catalog_merge(new: Catalog, saved: Catalog, out: str) -> DataFrame:
    """Write the merged artists, albums, tracks and audio features to ``out``, a new folder, and
    return the albums taken. An artist stays with its albums. A name that has no album on
    either side keeps its artists, from the new side if it is there."""
    albums = materialise(best_albums(new, saved))
    saved_order = ["source", "ord"]

    def numbered(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
        return number_rows(rows, order, "_place").select(*columns, F.col("_place").alias("ord"))

    sides = {"new": new, "saved": saved}
    artists = [c.artists.select("artist_id", "artist_name", "ord").withColumn("source", F.lit(s)) for s, c in sides.items()]
    artists = artists[0].unionByName(artists[1])
    bare = artists.join(albums.select("artist_name").distinct(), "artist_name", "left_anti")
    first = bare.groupBy("artist_name").agg(F.min("source").alias("source"))
    kept = artists.join(albums.select("artist_id", "source").distinct(), ["artist_id", "source"], "left_semi").unionByName(bare.join(first, ["artist_name", "source"], "left_semi"))
    save_table(numbered(kept, saved_order, ["artist_id", "artist_name"]), out, "artists")
    save_table(numbered(albums, saved_order, ["album_id", "album_name", "release_date", "artist_id"]), out, "albums")

    columns = ["track_id", "track_name", "track_number", "explicit", "album_id"]

    def tracks_of(source: str) -> DataFrame:
        taken = albums.where(F.col("source") == source).select("album_id", F.col("ord").alias("album_ord"))
        return sides[source].tracks.select(*columns).join(taken, "album_id").withColumn("source", F.lit(source))

    tracks = materialise(tracks_of("new").unionByName(tracks_of("saved")))
    save_table(numbered(tracks, ["source", "album_ord", "track_number", "track_id"], columns), out, "tracks")
    features = [c.features.join(tracks.where(F.col("source") == s).select("track_id"), "track_id", "left_semi") for s, c in sides.items()]
    save_table(features[0].unionByName(features[1]), out, "audio_features")
    return albums.drop("ord")
