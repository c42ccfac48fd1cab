"""Rebuilding the catalogue from landed API answers.

Stages, each a DataFrame function of the landed answers and the previous
stage's table:

``search_worklist`` -> ``artist_resolution`` -> ``album_request_worklist`` ->
``album_ingest`` -> ``track_batch_worklist`` -> ``track_ingest`` ->
``feature_batch_worklist`` -> ``audio_feature_ingest``; ``resume_worklist`` says
what a stopped crawl must still ask.

"First" always means saved order: request order, then position in the answer.
Choosing the first row per key is an aggregate over a sort struct
(``keep_first``), and global positions come from ``number_rows``; neither
moves a whole table or a whole group into one task. Batches are matched to
parents by the ids inside each answer, never by the batch string, so answers
stay usable when batch boundaries shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.functions.expressions import complete_release_date, key_label, params_map
from riffbase.operators.payloads import album_items, album_track_items, feature_items, search_candidates, search_hits
from riffbase.operators.relational import id_batches, keep_first, number_rows
from riffbase.operators.similar_names import similar_names
from riffbase.schemas import FEATURE_COLUMNS

ALBUM_BATCH = 20
FEATURE_BATCH = 100
MAX_ATTEMPTS = 3


def search_worklist(listings: DataFrame) -> DataFrame:
    """One search request per distinct non-null listed name, ordered by the
    name's first listing."""
    names = listings.where(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(F.min("ord").alias("ord"))
    return names.select(
        F.lit("search").alias("endpoint"),
        F.col("artist_name").alias("request_key"),
        F.lit("v1/search").alias("path"),
        params_map([("q", F.col("artist_name")), ("type", "artist"), ("limit", "10")]).alias("params"),
        "ord",
    )


def artist_resolution(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Catalogue artists for the listed names.

    Hits of every searched name in (request order, rank) order; the first hit
    per exact hit name is kept, then lower-cased and kept only if it equals any
    listed name. ``ord`` numbers the kept hits in that order.
    """
    requests = search_worklist(listings).select("request_key", F.col("ord").alias("req_ord"))
    hits = search_hits(accepted).join(requests, "request_key")
    first = keep_first(hits.select("name", "artist_id", "req_ord", "rank"), ["name"], ["req_ord", "rank"])
    listed = listings.select(F.col("artist_name").alias("_listed")).where(F.col("_listed").isNotNull()).distinct()
    lowered = first.select("artist_id", F.lower("name").alias("artist_name"), "req_ord", "rank")
    kept = lowered.join(listed, lowered["artist_name"] == listed["_listed"], "left_semi")
    return number_rows(kept, ["req_ord", "rank"], "ord").select("artist_id", "artist_name", "ord")


def artist_disambiguation(listings: DataFrame, accepted: DataFrame) -> DataFrame:
    """The best catalogue artist for each searched name among hits of that very name.

    Candidates are the hits with an id whose name equals the searched one in lower case; an
    id counts at its first hit. The first candidate with a listed genre is chosen, or
    without one the first of all. Genres are compared in lower case with underscores as
    spaces; a hit without genres has no listed one. ``changed`` says whether the genre led
    to another artist than the rank alone.
    """

    def plain(genre: Column) -> Column:
        return F.lower(F.translate(genre, "_", " "))

    hits = search_candidates(accepted).join(search_worklist(listings).select("request_key"), "request_key")
    same = hits.where(F.col("artist_id").isNotNull() & (F.lower("name") == F.lower("request_key")))
    first = keep_first(same.select("request_key", "artist_id", "rank", "genres"), ["request_key", "artist_id"], ["rank"])
    genres = first.select("request_key", "artist_id", "rank", F.explode_outer("genres").alias("_g")).withColumn("_g", plain(F.col("_g")))
    listed = listings.where(F.col("genre").isNotNull()).select(plain(F.col("genre")).alias("_g")).distinct().withColumn("_metal", F.lit(True))
    marked = genres.join(listed, "_g", "left").groupBy("request_key", "artist_id", "rank").agg(F.count("_metal").alias("_n"))
    metal = F.when(F.col("_n") > 0, F.struct("rank", "artist_id"))
    best = marked.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct("rank", "artist_id"))["artist_id"].alias("_first"), F.min(metal)["artist_id"].alias("_metal")
    )
    chosen = F.coalesce("_metal", "_first")
    return best.select(
        F.col("request_key").alias("artist_name"),
        chosen.alias("artist_id"),
        "candidates",
        F.col("_metal").isNotNull().alias("metal"),
        (chosen != F.col("_first")).alias("changed"),
    )


def missed_artists(listings: DataFrame, artists: DataFrame, accepted: DataFrame, most_edits: int = 2) -> DataFrame:
    """Catalogue artists with nearly the name of a listed band that resolved to none.

    Hits of every search answer are suggested, not only those of the name's own search, at
    most ``most_edits`` edits and less than a quarter of the name's characters away.
    """
    listed = listings.where(F.col("artist_name").isNotNull()).select("artist_name").distinct()
    missed = listed.join(artists.select("artist_name"), "artist_name", "left_anti").select(F.col("artist_name").alias("name"))
    hits = search_hits(accepted).where(F.col("artist_id").isNotNull() & F.col("name").isNotNull())
    found = hits.select("artist_id", F.lower("name").alias("other")).distinct()
    near = similar_names(missed, found.select("other").distinct(), most_edits).join(found, "other")
    return near.select(F.col("name").alias("artist_name"), "artist_id", F.col("other").alias("found_name"), "edits")


def album_request_worklist(artists: DataFrame) -> DataFrame:
    return artists.select(
        F.lit("artist_albums").alias("endpoint"),
        F.col("artist_id").alias("request_key"),
        F.concat(F.lit("v1/artists/"), F.col("artist_id"), F.lit("/albums")).alias("path"),
        params_map([("market", "SE"), ("limit", "10"), ("include_groups", "album,single")]).alias("params"),
        "ord",
    )


def album_ingest(artists: DataFrame, accepted: DataFrame, exclude_year: int = 2023) -> DataFrame:
    """Albums of the resolved artists. A shared album goes to the first artist
    in saved order; the first copy decides, so a nameless first copy drops the
    album. Dates are completed from their precision; null dates and
    ``exclude_year`` releases are dropped."""
    items = album_items(accepted).where(F.col("album_id").isNotNull())
    tagged = items.join(artists.select("artist_id", F.col("ord").alias("artist_ord")), "artist_id")
    first = keep_first(
        tagged.select("album_id", "album_name", "release_date", "release_date_precision", "artist_id", "artist_ord", "pos"),
        ["album_id"],
        ["artist_ord", "pos"],
    )
    dated = first.where(F.col("album_name").isNotNull()).withColumn(
        "date", complete_release_date("release_date", "release_date_precision")
    )
    kept = dated.where(F.col("date").isNotNull() & (F.year("date") != exclude_year))
    numbered = number_rows(kept, ["artist_ord", "pos"], "ord")
    return numbered.select("album_id", "album_name", F.col("date").alias("release_date"), "artist_id", "ord")


def track_batch_worklist(albums: DataFrame) -> DataFrame:
    batches = id_batches(albums, "album_id", "ord", ALBUM_BATCH)
    return batches.select(
        "batch_no",
        F.lit("album_tracks").alias("endpoint"),
        "request_key",
        "n_ids",
        F.lit("v1/albums").alias("path"),
        params_map([("ids", F.col("request_key")), ("limit", "20"), ("market", "SE")]).alias("params"),
    )


def _track_occurrences(albums: DataFrame, accepted: DataFrame) -> DataFrame:
    items = album_track_items(accepted).where(F.col("track_id").isNotNull())
    return items.join(albums.select("album_id", F.col("ord").alias("album_ord")), "album_id")


def track_ingest_ordered(albums: DataFrame, accepted: DataFrame) -> DataFrame:
    """Tracks with the sort keys of their chosen occurrence (album ord, then
    request key, then position), used to order the feature batches."""
    occ = _track_occurrences(albums, accepted)
    return keep_first(
        occ.select(
            "track_id", "track_name", "track_number", "explicit", "album_id",
            "album_ord", "request_key", "album_pos", "track_pos",
        ),
        ["track_id"],
        ["album_ord", "request_key", "album_pos", "track_pos"],
    )


def track_ingest(albums: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per track id found in any accepted album-track answer for an
    ingested album."""
    return track_ingest_ordered(albums, accepted).select(
        "track_id", "track_name", "track_number", "explicit", "album_id"
    )


def feature_batch_worklist(tracks_ordered: DataFrame) -> DataFrame:
    numbered = number_rows(
        tracks_ordered.select("track_id", "album_ord", "track_pos"), ["album_ord", "track_pos", "track_id"], "pos"
    )
    batches = id_batches(numbered, "track_id", "pos", FEATURE_BATCH)
    return batches.select(
        "batch_no",
        F.lit("features").alias("endpoint"),
        "request_key",
        "n_ids",
        F.lit("v1/audio-features").alias("path"),
        params_map([("ids", F.col("request_key"))]).alias("params"),
    )


def audio_feature_ingest(tracks: DataFrame, accepted: DataFrame) -> DataFrame:
    """One complete feature row per ingested track, pitch classes named.

    Elements with any null or NaN field are not candidates; among the rest the
    lowest (request key, position) wins.
    """
    items = feature_items(accepted)
    complete = F.lit(True)
    for c in ["track_id", *FEATURE_COLUMNS]:
        complete = complete & F.col(c).isNotNull()
    for c in FEATURE_COLUMNS:
        if dict(items.dtypes)[c] == "double":
            complete = complete & ~F.isnan(c)
    candidates = items.where(complete).join(tracks.select("track_id"), "track_id", "left_semi")
    first = keep_first(candidates, ["track_id"], ["request_key", "pos"])
    return first.select("track_id", *[key_label("key").alias("key") if c == "key" else F.col(c) for c in FEATURE_COLUMNS])


def analysis_request_worklist(tracks: DataFrame) -> DataFrame:
    return tracks.select(
        F.lit("analysis").alias("endpoint"),
        F.col("track_id").alias("request_key"),
        F.concat(F.lit("v1/audio-analysis/"), F.col("track_id")).alias("path"),
        params_map([]).alias("params"),
    )


def resume_worklist(
    responses: DataFrame,
    names: DataFrame,
    artists: DataFrame,
    albums: DataFrame,
    tracks: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Units without an accepted answer, with the highest attempt landed for
    them and whether they are worth retrying.

    A unit is a name, an artist id, an album id or a track id. Batched answers
    are split into their ids (at most 100 per key), so a unit is done when any
    accepted batch contains it. A key has an accepted answer exactly when one
    of its rows has a 2xx status, so done and tried units come from one
    aggregate over the landed rows that reads neither bodies nor the choice of
    the accepted copy.
    """
    units = (
        names.select(F.lit("search").alias("endpoint"), F.col("request_key").alias("unit"))
        .unionByName(artists.select(F.lit("artist_albums").alias("endpoint"), F.col("artist_id").alias("unit")))
        .unionByName(albums.select(F.lit("album_tracks").alias("endpoint"), F.col("album_id").alias("unit")))
        .unionByName(tracks.select(F.lit("features").alias("endpoint"), F.col("track_id").alias("unit")))
    )
    batched = F.col("endpoint").isin("album_tracks", "features")
    keys = F.when(batched, F.split("request_key", ",")).otherwise(F.array("request_key"))
    landed = responses.where(F.col("endpoint").isin("search", "artist_albums", "album_tracks", "features")).select(
        "endpoint", F.explode(keys).alias("unit"), "attempt", F.col("status").between(200, 299).alias("ok")
    )
    per_unit = landed.groupBy("endpoint", "unit").agg(
        F.max("attempt").alias("attempts"), F.max(F.coalesce("ok", F.lit(False))).alias("done")
    )
    open_units = units.join(per_unit, ["endpoint", "unit"], "left").where(~F.coalesce("done", F.lit(False)))
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("int")
    return open_units.select(
        "endpoint",
        "unit",
        attempts.alias("attempts"),
        F.when(attempts >= max_attempts, F.lit("exhausted")).otherwise(F.lit("retry")).alias("state"),
    )


def crawl_progress(open_units: DataFrame, names: DataFrame, artists: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per endpoint: units to ask, units answered, and open units by state.

    ``open_units`` is the output of :func:`resume_worklist` for the same
    stages; ``done_share`` is answered units over all units.
    """
    totals = (
        names.select(F.lit("search").alias("endpoint"))
        .unionByName(artists.select(F.lit("artist_albums").alias("endpoint")))
        .unionByName(albums.select(F.lit("album_tracks").alias("endpoint")))
        .unionByName(tracks.select(F.lit("features").alias("endpoint")))
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    states = open_units.groupBy("endpoint").agg(
        F.count_if(F.col("state") == "retry").alias("retry"),
        F.count_if(F.col("state") == "exhausted").alias("exhausted"),
    )
    out = totals.join(states, "endpoint", "left").fillna(0, subset=["retry", "exhausted"])
    done = F.col("units") - F.col("retry") - F.col("exhausted")
    return out.select(
        "endpoint", "units", done.alias("done"), "retry", "exhausted", (done / F.col("units")).alias("done_share")
    )
