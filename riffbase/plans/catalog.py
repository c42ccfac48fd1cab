"""Statistics over the saved catalogue tables themselves (no genre fan-out).

Tracks are dated through their album; a track with several feature rows counts
once per feature row wherever features are joined, as in the stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.functions.expressions import key_rank, signed_for_minor
from riffbase.operators.relational import at_group_extreme, keep_first, one_row_join, share_within
from riffbase.schemas import FEATURE_COLUMNS
from riffbase.session import materialise
from riffbase.sources.tables import Catalog

# Audio measures profiled by track position; liveness is left out and key is
# reported as a null mean (a mean pitch label has no meaning).
POSITION_MEASURES = [
    "danceability",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "duration_ms",
    "time_signature",
    "valence",
    "tempo",
    "energy",
]


def dated_tracks(cat: Catalog) -> DataFrame:
    """Each track with its album's release date (inner join on album_id)."""
    tracks = cat.tracks.select("track_id", "track_name", "track_number", "explicit", "album_id")
    return tracks.join(cat.albums.select("album_id", "release_date"), "album_id").select(
        "track_id", "track_name", "track_number", "explicit", "album_id", "release_date"
    )


def _artist_tracks(cat: Catalog) -> DataFrame:
    artists = cat.artists.select("artist_id", "artist_name", F.col("ord").alias("artist_ord"))
    albums = cat.albums.select(
        "album_id", "album_name", "release_date", "artist_id", F.col("ord").alias("album_ord")
    )
    tracks = cat.tracks.select(
        "track_id", "track_name", "track_number", "explicit", "album_id", F.col("ord").alias("track_ord")
    )
    return artists.join(albums, "artist_id").join(tracks, "album_id")


def unique_song_features(cat: Catalog) -> DataFrame:
    """One row per (artist name, song title), the first copy in saved order
    (artist, album, track ord) winning, then joined to its features.

    The first copy is chosen before the feature join, so a song whose first
    copy has no features is lost; several feature rows give several rows.
    """
    rows = _artist_tracks(cat).select(
        "artist_name", "track_name", "artist_ord", "album_ord", "track_ord",
        "track_id", "album_name", "track_number", "explicit", "release_date",
    )
    first = keep_first(rows, ["artist_name", "track_name"], ["artist_ord", "album_ord", "track_ord"])
    joined = first.join(cat.features, "track_id")
    return joined.select(
        "artist_name", "album_name", "track_name", "track_number", "explicit",
        F.year("release_date").alias("year"), *FEATURE_COLUMNS,
    )


def original_releases(cat: Catalog) -> DataFrame:
    """Every copy of a song (artist name, title) released on the song's
    earliest date; ties all kept, null titles form one group."""
    rows = _artist_tracks(cat).select("artist_name", "track_name", "track_id", "release_date")
    # Written once: the group minimum and the rows it is joined back to both
    # read the three-table join.
    return at_group_extreme(materialise(rows), ["artist_name", "track_name"], "release_date", "min")


def _years_of_audio(features: DataFrame) -> DataFrame:
    seconds_per_year = 60 * 60 * 24 * 365
    return features.agg(F.bround(F.sum("duration_ms") / 1000 / seconds_per_year, 1).alias("years"))


def catalog_summary(cat: Catalog) -> DataFrame:
    """Distinct bands (null counts as one name), genres, distinct album and
    track rows (ord ignored), and years of audio over all feature rows."""
    listings = cat.listings.agg(
        F.count_distinct(F.struct("artist_name")).alias("bands"),
        F.count_distinct(F.struct("genre")).alias("genres"),
    )
    album_cols = [c for c in cat.albums.columns if c != "ord"]
    track_cols = [c for c in cat.tracks.columns if c != "ord"]
    albums = cat.albums.select(*album_cols).distinct().agg(F.count(F.lit(1)).alias("albums"))
    tracks = cat.tracks.select(*track_cols).distinct().agg(F.count(F.lit(1)).alias("tracks"))
    return one_row_join([listings, albums, tracks, _years_of_audio(cat.features)]).select(
        "bands", "genres", "albums", "tracks", "years"
    )


def approx_catalog_summary(cat: Catalog, lg_k: int = 15) -> DataFrame:
    """``catalog_summary`` with HyperLogLog distinct counts; years stays exact.

    Each count is a DataSketches HLL sketch with ``2^lg_k`` buckets (relative
    standard error about ``1.04 / sqrt(2^lg_k)``; 15 gives 0.6%, so a 2% error
    is about 3.5 standard errors), built per partition and merged, so no
    distinct values are shuffled and the cost per sketch is one binary buffer.
    A whole row is counted through a 64-bit hash of its columns with a null
    flag before each, so rows differing only in where a null sits stay apart.
    """

    def sketch(target: F.Column) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(target, lg_k))

    def row_hash(cols: list[str]) -> F.Column:
        return F.xxhash64(*[part for c in cols for part in (F.col(c).isNull(), F.col(c))])

    def with_null(col: str) -> F.Column:
        return sketch(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))

    listings = cat.listings.agg(with_null("artist_name").alias("bands"), with_null("genre").alias("genres"))
    albums = cat.albums.agg(sketch(row_hash([c for c in cat.albums.columns if c != "ord"])).alias("albums"))
    tracks = cat.tracks.agg(sketch(row_hash([c for c in cat.tracks.columns if c != "ord"])).alias("tracks"))
    return one_row_join([listings, albums, tracks, _years_of_audio(cat.features)]).select(
        F.col("bands").cast("long"),
        F.col("genres").cast("long"),
        F.col("albums").cast("long"),
        F.col("tracks").cast("long"),
        "years",
    )


def table_counts(cat: Catalog) -> DataFrame:
    return one_row_join(
        [
            cat.artists.agg(F.count(F.lit(1)).alias("artists")),
            cat.albums.agg(F.count(F.lit(1)).alias("albums")),
            cat.tracks.agg(F.count(F.lit(1)).alias("tracks")),
        ]
    )


def mean_loudness(cat: Catalog) -> DataFrame:
    return cat.features.agg(F.bround(F.avg("loudness"), 0).alias("loudness"))


def _dated(cat: Catalog) -> DataFrame:
    return cat.tracks.select("track_id", "explicit", "album_id").join(
        cat.albums.select("album_id", F.year("release_date").alias("year")), "album_id"
    )


def songs_per_year(cat: Catalog) -> DataFrame:
    counts = _dated(cat).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, "n", [])


def explicit_per_year(cat: Catalog) -> DataFrame:
    counts = _dated(cat).groupBy("year", "explicit").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, "n", ["year"])


def keys_per_year(cat: Catalog) -> DataFrame:
    rows = _dated(cat).join(cat.features.select("track_id", "key", "mode"), "track_id")
    counts = rows.groupBy("year", "key", "mode").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("year", "key", "mode", signed_for_minor(F.col("n"), "mode").alias("n"))


def track_position_profile(cat: Catalog) -> DataFrame:
    rows = (
        cat.tracks.select("track_id", "track_number", "album_id")
        .join(cat.features, "track_id")
        .join(cat.albums.select("album_id"), "album_id")
    )
    return rows.groupBy("track_number").agg(
        *[F.avg(c).alias(c) for c in POSITION_MEASURES],
        F.lit(None).cast("double").alias("key"),
        F.avg("mode").alias("mode"),
    )


def feature_means_per_year(cat: Catalog) -> DataFrame:
    rows = _dated(cat).join(cat.features, "track_id")
    cols = ["energy", "danceability", "valence", "tempo", "loudness", "acousticness"]
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(c) for c in cols],
        F.avg(F.when(F.col("mode") == 0, 1.0).otherwise(0.0)).alias("minor_share"),
    )


def key_mode_counts(cat: Catalog) -> DataFrame:
    counts = cat.features.groupBy("key", "mode").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("key_rank", key_rank("key"))


def artist_catalog_depth(cat: Catalog) -> DataFrame:
    """Albums, tracks and first/last release year per artist (0 and null when
    it has no albums). Tracks are counted per album before joining, so no
    artist's rows are gathered unaggregated."""
    per_album = cat.tracks.groupBy("album_id").agg(F.count(F.lit(1)).alias("t"))
    albums = cat.albums.select("album_id", "artist_id", F.year("release_date").alias("y")).join(
        per_album, "album_id", "left"
    )
    per_artist = albums.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("albums"),
        F.sum(F.coalesce("t", F.lit(0))).alias("tracks"),
        F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
    )
    out = cat.artists.select("artist_id", "artist_name").join(per_artist, "artist_id", "left")
    return out.select(
        "artist_id",
        "artist_name",
        F.coalesce("albums", F.lit(0)).cast("long").alias("albums"),
        F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


def artist_namesakes(cat: Catalog) -> DataFrame:
    """Names held by two or more artist ids, the first id by saved order, and
    the albums owned by all of them."""
    per_album = cat.albums.groupBy("artist_id").agg(F.count(F.lit(1)).alias("a"))
    ids = cat.artists.select("artist_id", "artist_name", "ord").join(per_album, "artist_id", "left")
    per_name = ids.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.min(F.struct("ord", "artist_id"))["artist_id"].alias("first_artist_id"),
        F.sum(F.coalesce("a", F.lit(0))).cast("long").alias("albums"),
    )
    return per_name.where(F.col("n_ids") >= 2)



def album_track_coverage(cat: Catalog) -> DataFrame:
    """Per catalogued artist: album rows, how many of them have at least one
    stored track and how many have none, the stored tracks, and the share of
    albums covered (null without albums).

    An album without tracks is one whose track request never landed or came
    back empty, so this sizes what a stopped crawl still has to fetch. Tracks
    are counted per album first (partial aggregate), then albums per artist, so
    an artist owning a third of all albums is still combined map-side.
    """
    per_album = cat.tracks.groupBy("album_id").agg(F.count(F.lit(1)).alias("t"))
    albums = cat.albums.select("album_id", "artist_id").join(per_album, "album_id", "left")
    per_artist = albums.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("albums"),
        F.count("t").alias("with_tracks"),
        F.sum(F.coalesce("t", F.lit(0))).alias("tracks"),
    )
    out = cat.artists.select("artist_id", "artist_name").join(per_artist, "artist_id", "left")
    n = F.coalesce("albums", F.lit(0)).cast("long")
    covered = F.coalesce("with_tracks", F.lit(0)).cast("long")
    return out.select(
        "artist_id",
        "artist_name",
        n.alias("albums"),
        covered.alias("with_tracks"),
        (n - covered).alias("without_tracks"),
        F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
        F.when(n > 0, covered / n).alias("coverage"),
    )


def feature_repeat_report(cat: Catalog) -> DataFrame:
    """Track ids with more than one stored feature row: how many copies, how
    many distinct feature rows among them, and whether all copies agree.

    Every statistic that joins features counts a track once per copy, so
    repeats weight report means. Copies are first counted per (track, whole
    feature row), then per track; both are partial aggregates, so a track
    repeated very often is combined before any shuffle. Nulls compare equal
    here, as in a ``group by``.
    """
    feats = cat.features.where(F.col("track_id").isNotNull())
    per_row = feats.groupBy("track_id", *FEATURE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_track = per_row.groupBy("track_id").agg(
        F.sum("c").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("variants")
    )
    return per_track.where(F.col("copies") > 1).select(
        "track_id", "copies", "variants", (F.col("variants") == 1).alias("agree")
    )


# Reference SQL (DuckDB) stating what each query returns, over views named
# like the stored tables; tests compare the jobs with these.

DATED_TRACKS_SQL = """
select t.track_id, t.track_name, t.track_number, t.explicit, t.album_id, a.release_date
from track_catalog t join album_catalog a on t.album_id = a.album_id
"""

UNIQUE_SONG_FEATURES_SQL = """
with rows as (
  select ar.artist_name, al.album_name, t.track_name, t.track_number, t.explicit, t.track_id,
         al.release_date,
         row_number() over (partition by ar.artist_name, t.track_name
                            order by ar.ord, al.ord, t.ord) as rn
  from artist_catalog ar
  join album_catalog al on al.artist_id = ar.artist_id
  join track_catalog t on t.album_id = al.album_id
)
select r.artist_name, r.album_name, r.track_name, r.track_number, r.explicit,
       cast(year(r.release_date) as int) as year,
       f.energy, f.key, f.mode, f.valence, f.tempo, f.danceability, f.loudness, f.speechiness,
       f.acousticness, f.instrumentalness, f.liveness, f.duration_ms, f.time_signature
from rows r join track_features f on f.track_id = r.track_id
where r.rn = 1
"""

ORIGINAL_RELEASES_SQL = """
with rows as (
  select ar.artist_name, t.track_name, t.track_id, al.release_date,
         min(al.release_date) over (partition by ar.artist_name, t.track_name) as first_date
  from artist_catalog ar
  join album_catalog al on al.artist_id = ar.artist_id
  join track_catalog t on t.album_id = al.album_id
)
select artist_name, track_name, track_id, release_date from rows where release_date = first_date
"""

CATALOG_SUMMARY_SQL = """
select
  (select count(distinct artist_name) + max(case when artist_name is null then 1 else 0 end)
   from band_listings) as bands,
  (select count(distinct genre) + max(case when genre is null then 1 else 0 end)
   from band_listings) as genres,
  (select count(*) from (select distinct album_id, album_name, release_date, artist_id
                         from album_catalog)) as albums,
  (select count(*) from (select distinct track_id, track_name, track_number, explicit, album_id
                         from track_catalog)) as tracks,
  (select round_even(sum(duration_ms) / 1000 / 60 / 60 / 24 / 365, 1) from track_features) as years
"""

TABLE_COUNTS_SQL = """
select (select count(*) from artist_catalog) as artists,
       (select count(*) from album_catalog) as albums,
       (select count(*) from track_catalog) as tracks
"""

MEAN_LOUDNESS_SQL = "select round_even(avg(loudness), 0) as loudness from track_features"

SONGS_PER_YEAR_SQL = """
with d as (
  select cast(year(a.release_date) as int) as year
  from track_catalog t join album_catalog a on t.album_id = a.album_id
)
select year, count(*) as n, count(*) / sum(count(*)) over () as prop from d group by year
"""

EXPLICIT_PER_YEAR_SQL = """
with d as (
  select cast(year(a.release_date) as int) as year, t.explicit
  from track_catalog t join album_catalog a on t.album_id = a.album_id
)
select year, explicit, count(*) as n, count(*) / sum(count(*)) over (partition by year) as prop
from d group by year, explicit
"""

KEYS_PER_YEAR_SQL = """
select cast(year(a.release_date) as int) as year, f.key, f.mode,
       case when f.mode = 0 then -count(*) else count(*) end as n
from track_catalog t
join album_catalog a on t.album_id = a.album_id
join track_features f on f.track_id = t.track_id
group by 1, 2, 3
"""

TRACK_POSITION_PROFILE_SQL = """
select t.track_number, avg(f.danceability) as danceability, avg(f.loudness) as loudness,
       avg(f.speechiness) as speechiness, avg(f.acousticness) as acousticness,
       avg(f.instrumentalness) as instrumentalness, avg(f.duration_ms) as duration_ms,
       avg(f.time_signature) as time_signature, avg(f.valence) as valence, avg(f.tempo) as tempo,
       avg(f.energy) as energy, cast(null as double) as key, avg(f.mode) as mode
from track_catalog t
join track_features f on f.track_id = t.track_id
join album_catalog a on a.album_id = t.album_id
group by t.track_number
"""

FEATURE_MEANS_PER_YEAR_SQL = """
select cast(year(a.release_date) as int) as year, count(*) as n, avg(f.energy) as energy,
       avg(f.danceability) as danceability, avg(f.valence) as valence, avg(f.tempo) as tempo,
       avg(f.loudness) as loudness, avg(f.acousticness) as acousticness,
       avg(case when f.mode = 0 then 1.0 else 0.0 end) as minor_share
from track_catalog t
join album_catalog a on t.album_id = a.album_id
join track_features f on f.track_id = t.track_id
group by 1
"""

KEY_MODE_COUNTS_SQL = """
select key, mode, count(*) as n,
       cast(coalesce(list_position(['C', 'G', 'D', 'A', 'E', 'B', 'F#', 'Db', 'Ab', 'Eb', 'Bb', 'F'], key), 13)
            as int) as key_rank
from track_features group by key, mode
"""

ARTIST_CATALOG_DEPTH_SQL = """
select ar.artist_id, ar.artist_name,
       count(distinct al.album_id) as albums,
       count(t.track_id) as tracks,
       cast(min(year(al.release_date)) as int) as first_year,
       cast(max(year(al.release_date)) as int) as last_year
from artist_catalog ar
left join album_catalog al on al.artist_id = ar.artist_id
left join track_catalog t on t.album_id = al.album_id
group by ar.artist_id, ar.artist_name
"""

ARTIST_NAMESAKES_SQL = """
with named as (
  select artist_name, count(*) as n_ids, arg_min(artist_id, ord) as first_artist_id
  from artist_catalog group by artist_name having count(*) >= 2
)
select n.artist_name, n.n_ids, n.first_artist_id,
       (select count(*) from album_catalog al join artist_catalog ar on al.artist_id = ar.artist_id
        where ar.artist_name = n.artist_name) as albums
from named n
"""

ALBUM_TRACK_COVERAGE_SQL = """
with per_album as (select album_id, count(*) as t from track_catalog group by album_id),
per_artist as (
  select al.artist_id, count(*) as albums, count(pa.t) as with_tracks, sum(coalesce(pa.t, 0)) as tracks
  from album_catalog al left join per_album pa on pa.album_id = al.album_id
  group by al.artist_id
)
select ar.artist_id, ar.artist_name,
       coalesce(p.albums, 0) as albums,
       coalesce(p.with_tracks, 0) as with_tracks,
       coalesce(p.albums, 0) - coalesce(p.with_tracks, 0) as without_tracks,
       cast(coalesce(p.tracks, 0) as bigint) as tracks,
       case when coalesce(p.albums, 0) > 0 then p.with_tracks / p.albums end as coverage
from artist_catalog ar left join per_artist p on p.artist_id = ar.artist_id
"""

FEATURE_REPEAT_REPORT_SQL = """
select track_id, count(*) as copies,
       count(distinct (energy, "key", "mode", valence, tempo, danceability, loudness, speechiness,
                       acousticness, instrumentalness, liveness, duration_ms, time_signature)) as variants,
       count(distinct (energy, "key", "mode", valence, tempo, danceability, loudness, speechiness,
                       acousticness, instrumentalness, liveness, duration_ms, time_signature)) = 1 as agree
from track_features
where track_id is not null
group by track_id
having count(*) > 1
"""
