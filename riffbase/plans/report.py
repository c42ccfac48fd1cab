"""The report: the wide genre fact table and the statistics read from it.

``genre_features`` joins every genre listing to the catalogue artist of the same
name, that artist's albums and tracks, and the tracks' audio features. Its grain
is one row per listing row, artist, album, track and feature row; nothing is
deduplicated, so genre statistics are weighted by how often an artist is listed.

Every aggregate below is a ``groupBy`` (partial aggregation before the
shuffle); windows only run over already-aggregated tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffbase.functions.expressions import display_genre, key_rank, mode_label, shown_within, signed_for_minor
from riffbase.operators.density import group_density
from riffbase.operators.relational import first_per_group
from riffbase.schemas import FEATURE_COLUMNS, FEATURE_MEASURES
from riffbase.session import materialise
from riffbase.sources.tables import Catalog

GENRE_FEATURE_COLUMNS = [
    "genre",
    "artist_name",
    "artist_id",
    "album_id",
    "album_name",
    "release_date",
    "track_id",
    "track_name",
    "track_number",
    "explicit",
    *FEATURE_COLUMNS,
]

DEFAULT_EXPLICIT_GENRES = ["Deathcore", "Black Metal", "Christian Metal"]


def _complete(rows: DataFrame) -> DataFrame:
    """Rows without a null. A NaN is a value and stays."""
    for c in rows.columns:
        rows = rows.where(F.col(c).isNotNull())
    return rows


def genre_features(cat: Catalog) -> DataFrame:
    """The wide fact table (see module docstring).

    Albums are joined to their artists first (the smaller tables), tracks to
    their features, then tracks to album owners, and the listings last, so the
    large side is shuffled three times (track, album, name) and the listing
    fan-out multiplies only the final join. Adaptive execution picks broadcast
    or sort-merge per join from run-time sizes and splits skewed partitions (a
    name listed very often).
    """
    features = cat.features.select("track_id", *FEATURE_COLUMNS)
    tracks = cat.tracks.select("track_id", "track_name", "track_number", "explicit", "album_id")
    albums = cat.albums.select("album_id", "album_name", "release_date", "artist_id")
    artists = cat.artists.select("artist_id", "artist_name")
    listings = cat.listings.select("genre", "artist_name")
    owners = albums.join(artists, "artist_id")
    chain = tracks.join(features, "track_id").join(owners, "album_id")
    wide = chain.join(listings, "artist_name")
    out = wide.select(display_genre("genre").alias("genre"), *GENRE_FEATURE_COLUMNS[1:])
    return _complete(out)


def genre_feature_weights(cat: Catalog) -> DataFrame:
    """``genre_features`` with repeated listings folded into a weight.

    Listings are first counted per (genre, name), a partial aggregate, so a
    name listed many times under one genre joins the catalogue once with
    ``w`` = its number of listings instead of once per listing. Every report
    statistic below accepts this form (a missing ``w`` means 1) and gives the
    same result as over the expanded table.
    """
    features = cat.features.select("track_id", *FEATURE_COLUMNS)
    tracks = cat.tracks.select("track_id", "track_name", "track_number", "explicit", "album_id")
    albums = cat.albums.select("album_id", "album_name", "release_date", "artist_id")
    artists = cat.artists.select("artist_id", "artist_name")
    listed = cat.listings.groupBy("genre", "artist_name").agg(F.count(F.lit(1)).alias("w"))
    owners = albums.join(artists, "artist_id")
    chain = tracks.join(features, "track_id").join(owners, "album_id")
    wide = chain.join(listed, "artist_name")
    out = wide.select(display_genre("genre").alias("genre"), *GENRE_FEATURE_COLUMNS[1:], "w")
    return _complete(out)


def _w(gf: DataFrame):
    return F.col("w") if "w" in gf.columns else F.lit(1)


def _wsum(gf: DataFrame, cond=None):
    w = _w(gf)
    return F.sum(w if cond is None else F.when(cond, w).otherwise(0)).cast("long")


def _wavg(gf: DataFrame, x):
    w = _w(gf)
    x = F.col(x) if isinstance(x, str) else x
    return F.sum(w * x) / F.sum(w)


def explicit_share_by_genre(gf: DataFrame, genres: Sequence[str] = DEFAULT_EXPLICIT_GENRES) -> DataFrame:
    """Percent explicit per chosen genre, one decimal (half-even).

    The share is taken over all the genre's rows; genres without explicit rows,
    or absent, give no row.
    """
    per = gf.where(F.col("genre").isin(*genres)).groupBy("genre").agg(
        _wsum(gf).alias("n"), _wsum(gf, F.col("explicit")).alias("n_explicit")
    )
    return per.where(F.col("n_explicit") > 0).select(
        "genre", F.bround(100 * F.col("n_explicit") / F.col("n"), 1).alias("prop")
    )


def _genre_means(gf: DataFrame, measure: str) -> DataFrame:
    """Mean of ``measure`` per genre, written once: the extremes read it several
    times, and each read would otherwise rebuild the fact-table joins.

    The sum is taken in decimals, so that equal means are equal whatever the order of
    the rows. Values that have none (NaN, infinities and very large numbers) are added
    apart as doubles, and so a NaN gives a mean of NaN.
    """
    x, w = F.col(measure), _w(gf).cast("int")
    exact = F.abs(x) < 1e5
    decimals = F.sum(F.when(exact, w * F.when(exact, x).cast("decimal(22,17)"))).cast("double")
    others = F.sum(F.when(~exact, w * x))
    total = F.coalesce(decimals + others, decimals, others)
    return materialise(gf.groupBy("genre").agg((total / F.sum(w)).alias("m")))


def energy_extremes(gf: DataFrame) -> DataFrame:
    """Genres at the lowest and highest mean energy, ties kept; rounded to two
    places after choosing. Both extremes come from the same aggregate, so the
    equality test compares identical doubles."""
    means = _genre_means(gf, "energy")
    bounds = means.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).withColumn("_one", F.lit(1))
    marked = means.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
    least = marked.where(F.col("m") == F.col("lo")).select(F.lit("least").alias("side"), "genre", "m")
    most = marked.where(F.col("m") == F.col("hi")).select(F.lit("most").alias("side"), "genre", "m")
    return least.unionByName(most).select("side", "genre", F.bround("m", 2).alias("en"))


def danceability_extremes(gf: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` least and ``k`` most danceable genres; ties go to the genre
    that sorts first. Each side is a distributed top-k (sort and limit), and
    ranks are numbered over those ``k`` rows only."""
    means = _genre_means(gf, "danceability")

    def side(label: str, order) -> DataFrame:
        top = means.orderBy(order, F.col("genre").asc()).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col("genre").asc())).cast("int"))
        return ranked.select(F.lit(label).alias("side"), "rank", "genre", F.col("m").alias("dance"))

    return side("least", F.col("m").asc()).unionByName(side("most", F.col("m").desc()))


def listed_songs(cat: Catalog, values: DataFrame) -> DataFrame:
    """Each song with the ``genres`` that list its artist's name and its ``values`` (one row per
    ``track_id``). A song is one row in however many genres it stands."""
    songs = _complete(cat.tracks.select("track_id", "track_name", "track_number", "explicit", "album_id"))
    albums = _complete(cat.albums.select("album_id", "album_name", "release_date", "artist_id"))
    listed = cat.listings.where(F.col("genre").isNotNull()).groupBy("artist_name").agg(F.collect_set(display_genre("genre")).alias("genres"))
    owners = albums.join(cat.artists.select("artist_id", "artist_name"), "artist_id").join(listed, "artist_name").select("album_id", "artist_id", "artist_name", "genres")
    return songs.drop("track_number", "explicit").join(values, "track_id").join(owners, "album_id")


def songs_per_genre(cat: Catalog, values: DataFrame) -> DataFrame:
    """Each song once in each genre that lists its artist's name, with its ``values`` (one row
    per ``track_id``): the songs of :func:`genre_features` without its repeats."""
    return listed_songs(cat, values).withColumn("genre", F.explode("genres")).drop("genres")


def _leading_songs(songs: DataFrame, ends: Sequence[tuple[str, str]], k: int) -> DataFrame:
    """The rows of :func:`listed_songs` that are among the first ``k`` of a genre on one of the
    ``ends`` (measure and side) within their batch: a few of each batch, and all that count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, genres = batch.column("track_id"), batch.column("genres")
            place = np.empty(len(ids), np.int64)
            place[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            song, names = pc.list_parent_indices(genres).to_numpy(), genres.flatten()
            genre = names.dictionary_encode().indices.to_numpy()
            for measure, side in ends:
                value = batch.column(f"{side}_{measure}").to_numpy(zero_copy_only=False)
                order = value if side == "low" else -value
                rows = np.flatnonzero(~np.isnan(value[song]))
                rows = rows[np.lexsort((place[song[rows]], order[song[rows]], genre[rows]))]
                # Sorted by genre, a row is among the first k if the one k rows before it is of another.
                first = np.ones(len(rows), bool)
                first[k:] = genre[rows[k:]] != genre[rows[:-k]]
                rows = rows[first]
                of = pa.array(song[rows])
                columns = {
                    "genre": names.take(pa.array(rows)),
                    "measure": pa.array([measure] * len(rows), pa.string()),
                    "side": pa.array([side] * len(rows), pa.string()),
                    "value": pa.array(value[song[rows]]),
                    "_order": pa.array(order[song[rows]]),
                    **{c: batch.column(c).take(of) for c in ("track_id", "track_name", "artist_name")},
                }
                yield pa.RecordBatch.from_pydict(columns)

    return songs.mapInArrow(run, "genre string, measure string, side string, value double, _order double, track_id string, track_name string, artist_name string")


def genre_extreme_songs(cat: Catalog, measures: Sequence[str] = ("tempo", "energy", "danceability"), k: int = 1) -> DataFrame:
    """The ``k`` songs with the lowest and the ``k`` with the highest value of each measure per
    genre, over the rows of :func:`genre_features`; ties go to the smaller track id.

    A song counts once in a genre. Its feature rows are reduced to their smallest and
    largest values before any join, and repeated listings to one. NaN is no value. Only
    songs that lead their batch are sorted.
    """
    if unknown := set(measures) - set(FEATURE_MEASURES):
        raise ValueError(f"unknown measures {sorted(unknown)}; expected some of {FEATURE_MEASURES}")
    rows = _complete(cat.features.select("track_id", *FEATURE_COLUMNS))
    values = {m: F.when(~F.isnan(m), F.col(m)) for m in measures}
    ends = [a for m, v in values.items() for a in (F.min(v).alias(f"low_{m}"), F.max(v).alias(f"high_{m}"))]
    songs = listed_songs(cat, rows.groupBy("track_id").agg(*ends)).drop("album_id", "artist_id")
    leading = _leading_songs(songs, [(m, side) for m in measures for side in ("low", "high")], k)
    best = first_per_group(leading, ["genre", "measure", "side"], ["_order", "track_id"], k)
    return best.select("genre", "measure", "side", "rank", "track_id", "track_name", "artist_name", "value")


def genre_key_shares(gf: DataFrame) -> DataFrame:
    """Share of each (key, mode) within its genre, negative for minor."""
    counts = gf.groupBy("genre", "key", "mode").agg(_wsum(gf).alias("num_keys"))
    with_total = counts.withColumn("num_genre", F.sum("num_keys").over(Window.partitionBy("genre")))
    return with_total.select(
        "genre",
        "key",
        mode_label("mode").alias("mode"),
        "num_keys",
        "num_genre",
        signed_for_minor(F.col("num_keys") / F.col("num_genre"), "mode").alias("prop"),
    )


def genre_key_profile(gf: DataFrame, genre: str = "Grindcore", limit: float = 0.15) -> DataFrame:
    """One genre's key shares with its circle-of-fifths rank and the share as
    plotted (null outside ``[-limit, limit]``)."""
    shares = genre_key_shares(gf.where(F.col("genre") == genre))
    return shares.withColumn("key_rank", key_rank("key")).withColumn("shown_prop", shown_within("prop", limit))


def genre_feature_means(gf: DataFrame) -> DataFrame:
    """Row-weighted means of every numeric feature per genre."""
    cols = [*FEATURE_MEASURES, "duration_ms", "time_signature"]
    return gf.groupBy("genre").agg(
        _wsum(gf).alias("n"),
        *[_wavg(gf, c).alias(c) for c in cols],
        _wavg(gf, F.when(F.col("mode") != 0, 1.0).otherwise(0.0)).alias("major_share"),
    )


def genre_year_means(gf: DataFrame) -> DataFrame:
    return gf.groupBy("genre", F.year("release_date").alias("year")).agg(
        _wsum(gf).alias("n"), _wavg(gf, "energy").alias("energy"), _wavg(gf, "danceability").alias("danceability")
    )


def tempo_density_by_album(gf: DataFrame, artist: str, skip_album: str | None = None) -> DataFrame:
    """Tempo curves per album name for one artist, genre fan-out removed by a
    whole-row distinct after dropping the genre."""
    rows = gf.where(F.col("artist_name") == artist)
    if skip_album is not None:
        rows = rows.where(F.col("album_name") != skip_album)
    songs = rows.drop("genre", "w").distinct()
    return group_density(songs, "album_name", "tempo")


def danceability_density(gf: DataFrame, k: int = 3) -> DataFrame:
    """Danceability curves for the genres chosen by ``danceability_extremes``.

    Choosing the genres and drawing their curves both read the fact table, so
    only the three columns they need are written once and both read that.
    """
    narrow = materialise(gf.select("genre", "danceability", *(["w"] if "w" in gf.columns else [])))
    chosen = danceability_extremes(narrow, k).select("genre").distinct()
    rows = narrow.join(F.broadcast(chosen), "genre", "left_semi")
    return group_density(rows, "genre", "danceability", weight="w" if "w" in gf.columns else None)


def feature_density_by_genre(gf: DataFrame, measure: str = "tempo") -> DataFrame:
    if measure not in FEATURE_MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {FEATURE_MEASURES}")
    return group_density(gf, "genre", measure, weight="w" if "w" in gf.columns else None)


def approx_genre_quartiles(gf: DataFrame, measure: str = "tempo", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per genre; ``accuracy`` bounds the rank error at
    ``n / accuracy``. A bounded sketch per group, merged map-side."""
    if measure not in FEATURE_MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {FEATURE_MEASURES}")
    if "w" in gf.columns:
        # The sketch takes no weights, so repeated listings are expanded here.
        gf = gf.select("genre", measure, F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))).alias("_copy"))
    q = F.percentile_approx(measure, [0.25, 0.5, 0.75], accuracy)
    per = gf.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("genre", "n", *[F.col("q")[i].alias(f"q{i + 1}") for i in range(3)])


def most_listed_artist(cat: Catalog) -> str | None:
    """The listed name with the most listings that has catalogue rows (ties:
    smallest name). A scalar, used to pick a default artist for the album
    density report."""
    names = cat.listings.where(F.col("artist_name").isNotNull()).groupBy("artist_name").count()
    known = names.join(cat.artists.select("artist_name").distinct(), "artist_name", "left_semi")
    top = known.orderBy(F.col("count").desc(), F.col("artist_name")).limit(1).collect()
    return top[0]["artist_name"] if top else None


# Reference SQL (DuckDB) stating what each report query returns, over views
# named like the stored tables; tests compare the jobs with these. DuckDB has
# no initcap, so the display label title-cases the parts between spaces and
# hyphens (the only word breaks genre labels contain).

DISPLAY_GENRE_SQL = (
    "array_to_string(list_transform(string_split(replace(genre, '_', ' '), ' '), "
    "lambda w: array_to_string(list_transform(string_split(w, '-'), "
    "lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ')"
)

GENRE_FEATURES_SQL = f"""
select {DISPLAY_GENRE_SQL} as genre, ar.artist_name, ar.artist_id, al.album_id, al.album_name,
       al.release_date, t.track_id, t.track_name, t.track_number, t.explicit,
       f.energy, f.key, f.mode, f.valence, f.tempo, f.danceability, f.loudness, f.speechiness,
       f.acousticness, f.instrumentalness, f.liveness, f.duration_ms, f.time_signature
from band_listings l
join artist_catalog ar on ar.artist_name = l.artist_name
join album_catalog al on al.artist_id = ar.artist_id
join track_catalog t on t.album_id = al.album_id
join track_features f on f.track_id = t.track_id
where l.genre is not null and ar.artist_id is not null and al.album_name is not null
  and al.release_date is not null and t.track_name is not null and t.track_number is not null
  and t.explicit is not null and f.energy is not null and f.key is not null and f.mode is not null
  and f.valence is not null and f.tempo is not null and f.danceability is not null
  and f.loudness is not null and f.speechiness is not null and f.acousticness is not null
  and f.instrumentalness is not null and f.liveness is not null and f.duration_ms is not null
  and f.time_signature is not null
"""

EXPLICIT_SHARE_BY_GENRE_SQL = f"""
with gf as ({GENRE_FEATURES_SQL})
select genre, round_even(100.0 * count(*) filter (where explicit) / count(*), 1) as prop
from gf where genre in ('Deathcore', 'Black Metal', 'Christian Metal')
group by genre having count(*) filter (where explicit) > 0
"""

ENERGY_EXTREMES_SQL = f"""
with gf as ({GENRE_FEATURES_SQL}), m as (select genre, avg(energy) as m from gf group by genre)
select 'least' as side, genre, round_even(m, 2) as en from m where m = (select min(m) from m)
union all
select 'most', genre, round_even(m, 2) from m where m = (select max(m) from m)
"""

DANCEABILITY_EXTREMES_SQL = f"""
with gf as ({GENRE_FEATURES_SQL}), m as (select genre, avg(danceability) as m from gf group by genre),
r as (select genre, m, row_number() over (order by m asc, genre asc) as lo,
             row_number() over (order by m desc, genre asc) as hi from m)
select 'least' as side, cast(lo as int) as rank, genre, m as dance from r where lo <= 3
union all
select 'most', cast(hi as int), genre, m from r where hi <= 3
"""

GENRE_KEY_SHARES_SQL = f"""
with gf as ({GENRE_FEATURES_SQL}),
c as (select genre, key, mode, count(*) as num_keys from gf group by genre, key, mode)
select genre, key, case when mode = 0 then 'minor' else 'major' end as mode, num_keys,
       sum(num_keys) over (partition by genre) as num_genre,
       (case when mode = 0 then -1 else 1 end) * num_keys / sum(num_keys) over (partition by genre) as prop
from c
"""

GENRE_KEY_PROFILE_SQL = f"""
with s as ({GENRE_KEY_SHARES_SQL})
select *, cast(coalesce(list_position(['C', 'G', 'D', 'A', 'E', 'B', 'F#', 'Db', 'Ab', 'Eb', 'Bb', 'F'], key), 13)
               as int) as key_rank,
       case when prop between -0.15 and 0.15 then prop end as shown_prop
from s where genre = 'Grindcore'
"""

GENRE_FEATURE_MEANS_SQL = f"""
with gf as ({GENRE_FEATURES_SQL})
select genre, count(*) as n, avg(energy) as energy, avg(valence) as valence, avg(tempo) as tempo,
       avg(danceability) as danceability, avg(loudness) as loudness, avg(speechiness) as speechiness,
       avg(acousticness) as acousticness, avg(instrumentalness) as instrumentalness,
       avg(liveness) as liveness, avg(duration_ms) as duration_ms, avg(time_signature) as time_signature,
       avg(case when mode <> 0 then 1.0 else 0.0 end) as major_share
from gf group by genre
"""

GENRE_YEAR_MEANS_SQL = f"""
with gf as ({GENRE_FEATURES_SQL})
select genre, cast(year(release_date) as int) as year, count(*) as n, avg(energy) as energy,
       avg(danceability) as danceability
from gf group by 1, 2
"""

FEATURE_DENSITY_BY_GENRE_SQL = f"""
with gf as ({GENRE_FEATURES_SQL}),
v as (select genre as g, tempo as x from gf where tempo is not null),
st as (select g, count(*) as n, stddev_samp(x) as sd, quantile_cont(x, 0.25) as q1,
              quantile_cont(x, 0.75) as q3, min(x) as lo, max(x) as hi, any_value(x) as a
       from v group by g),
bw as (select g, n, lo, hi,
              case when n >= 2 then 0.9 * (case when least(sd, (q3 - q1) / 1.34) > 0 then least(sd, (q3 - q1) / 1.34)
                                                when sd > 0 then sd when abs(a) > 0 then abs(a) else 1 end)
                                   * pow(n, -0.2) end as bw
       from st),
h as (select avg(bw) as h, min(lo) as glo, max(hi) as ghi from bw),
grid as (select range as i, glo - 3 * h + (range - 1) * (ghi - glo + 6 * h) / 511 as x, h
         from h, range(1, 513)),
dens as (select b.g, grid.i, grid.x,
                sum(exp(-0.5 * pow((grid.x - v.x) / grid.h, 2))) / (b.n * grid.h * sqrt(2 * pi())) as density
         from bw b join v on v.g = b.g, grid where b.n >= 3
         group by b.g, grid.i, grid.x, b.n, grid.h),
peak as (select max(density) as p from dens)
select g as genre, cast(i as int) as i, x, density from dens, peak where density >= 0.05 * p
"""

APPROX_GENRE_QUARTILES_EXACT_SQL = f"""
with gf as ({GENRE_FEATURES_SQL})
select genre, count(*) as n, quantile_disc(tempo, 0.25) as q1, quantile_disc(tempo, 0.5) as q2,
       quantile_disc(tempo, 0.75) as q3
from gf group by genre
"""

GENRE_EXTREME_SONGS_SQL = f"""
with gf as ({GENRE_FEATURES_SQL}),
t as (select genre, track_id, track_name, artist_name,
             unnest([{{'m': 'tempo', 'lo': min(tempo), 'hi': max(tempo)}}, {{'m': 'energy', 'lo': min(energy), 'hi': max(energy)}},
                     {{'m': 'danceability', 'lo': min(danceability), 'hi': max(danceability)}}]) as v
      from gf group by genre, track_id, track_name, artist_name),
r as (select *, row_number() over (partition by genre, v.m order by v.lo, track_id) as low,
             row_number() over (partition by genre, v.m order by v.hi desc, track_id) as high from t)
select genre, v.m as measure, 'low' as side, cast(low as int) as rank, track_id, track_name, artist_name, v.lo as value from r where low = 1
union all
select genre, v.m, 'high', cast(high as int), track_id, track_name, artist_name, v.hi from r where high = 1
"""
