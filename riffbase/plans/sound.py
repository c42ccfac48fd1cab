"""How artists, genres and songs sound: distances between their mean audio features.

A sound is a list of the nine measures. Feature rows that are equal in every column count
once, and rows in which one of the nine is missing, NaN or infinite are left out. To
compare measures of different size, each is divided by its standard deviation; one that is the
same everywhere says nothing and is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase.functions.expressions import display_genre
from riffbase.operators.clusters import group_points
from riffbase.operators.nearest import DECIMALS, matrix, nearest_neighbours
from riffbase.plans.report import genre_feature_weights, listed_songs, songs_per_genre
from riffbase.schemas import FEATURE_MEASURES
from riffbase.session import materialise
from riffbase.sources.tables import Catalog

# Genre profiles that are compared with an artist at once.
GENRE_BLOCK = 1000


def _audible(rows: DataFrame) -> DataFrame:
    """Rows with nine finite measures."""
    for m in FEATURE_MEASURES:
        rows = rows.where(F.abs(m) < float("inf"))  # false for NaN, which sorts above infinity
    return rows


def _means(weight: Column | None = None) -> list[Column]:
    if weight is None:
        return [F.avg(m).alias(m) for m in FEATURE_MEASURES]
    return [(F.sum(weight * F.col(m)) / F.sum(weight)).alias(m) for m in FEATURE_MEASURES]


def track_sounds(features: DataFrame) -> DataFrame:
    """The mean measures of each track."""
    return _audible(features.distinct()).groupBy("track_id").agg(*_means())


def artist_profiles(cat: Catalog) -> DataFrame:
    """``artist_id``, ``artist_name`` and the mean measures over the feature rows of all its tracks."""
    # Dealt by track, equal rows meet without a shuffle of their own.
    rows = _audible(cat.features.repartition("track_id").distinct()).select("track_id", *FEATURE_MEASURES)
    owners = cat.albums.select("album_id", "artist_id").join(cat.artists.select("artist_id", "artist_name"), "artist_id")
    return cat.tracks.select("track_id", "album_id").join(rows, "track_id").join(owners, "album_id").groupBy("artist_id", "artist_name").agg(*_means())


def deviations(sounds: DataFrame) -> dict[str, float]:
    """The standard deviation of each measure that differs by more than rounding errors."""
    found = sounds.agg(*[f(m).alias(f"{n}_{m}") for m in FEATURE_MEASURES for n, f in (("sd", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).first()

    def differs(m: str) -> bool:
        lo, hi = found[f"lo_{m}"], found[f"hi_{m}"]
        return lo is not None and hi - lo > 1e-12 * max(abs(lo), abs(hi))

    return {m: found[f"sd_{m}"] for m in FEATURE_MEASURES if differs(m)}


def scaled(deviation: dict[str, float]) -> Column:
    return F.array(*[F.col(m) / F.lit(sd) for m, sd in deviation.items()]).cast("array<double>")


def related_artists(cat: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` artists that sound most like each artist, nearest first."""
    profiles = materialise(artist_profiles(cat))
    points = materialise(profiles.select(F.col("artist_id").alias("id"), scaled(deviations(profiles)).alias("x")))
    names = profiles.select(F.col("artist_id").alias("related_id"), F.col("artist_name").alias("related_name"))
    near = nearest_neighbours(points, k).withColumnsRenamed({"id": "artist_id", "other": "related_id"})
    return near.join(names, "related_id").select("artist_id", "rank", "related_id", "related_name", "distance")


def _distance(a: Column, b: Column) -> Column:
    """The rounded distance of two lists of numbers."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.round(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s)), DECIMALS)


def genre_by_sound(cat: Catalog, block: int = GENRE_BLOCK) -> DataFrame:
    """The genre that each artist sounds most like, and whether it is listed there.

    A genre's profile is the mean over its rows of the fact table. Profiles are packed into
    rows of ``block`` genres; an artist meets each of these rows once.
    """
    profiles = materialise(artist_profiles(cat))
    x = scaled(deviations(profiles)).alias("x")
    facts = _audible(genre_feature_weights(cat))
    genres = materialise(facts.groupBy("genre").agg(*_means(F.col("w"))).select("genre", x))
    blocks = -(-genres.count() // block)
    part = F.pmod(F.xxhash64("genre"), F.lit(max(blocks, 1))).alias("part")
    packed = genres.groupBy(part).agg(F.collect_list(F.struct("genre", "x")).alias("genres"))

    artists = profiles.select("artist_id", "artist_name", x, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1))).alias("part"))
    met = artists.join(F.broadcast(packed) if blocks == 1 else packed, "part")
    best = F.array_min(F.transform("genres", lambda g: F.struct(_distance(g["x"], F.col("x")).alias("distance"), g["genre"].alias("genre"))))
    nearest = met.groupBy("artist_id", "artist_name").agg(F.min(best).alias("best")).select("artist_id", "artist_name", "best.genre", "best.distance")
    listed = cat.listings.select("artist_name", display_genre("genre").alias("genre")).distinct().withColumn("_listed", F.lit(True))
    found = nearest.join(listed, ["artist_name", "genre"], "left")
    return found.select("artist_id", "artist_name", "genre", "distance", F.coalesce("_listed", F.lit(False)).alias("listed"))


def sound_groups(features: DataFrame, k: int) -> DataFrame:
    """Each track with a sound in one of ``k`` groups of tracks that sound alike."""
    sounds = materialise(track_sounds(features))
    # Equal sounds can differ in the last digit, by the order in which their rows were added up.
    x = F.transform(scaled(deviations(sounds)), lambda v: F.round(v, 9))
    points = materialise(sounds.select(F.col("track_id").alias("id"), x.alias("x")))
    return group_points(points, max(k, 1)).select(F.col("id").alias("track_id"), F.col("grp").alias("group"))


def _next_songs(songs: DataFrame, marks: dict[str, list[list[float]]], taken: set[tuple[str, str]], farthest: bool) -> DataFrame:
    """Per genre of ``marks`` the song nearest to its one mark, or the one farthest from the nearest
    of its marks, without those ``taken`` (genre and track id): ``genre`` and ``song``.

    Each batch of songs passes on one song per genre, so that no song is sorted or moved.
    """
    names, points = pa.array(list(marks), pa.string()), np.array(list(marks.values()), float)
    codes = {genre: i for i, genre in enumerate(marks)}
    gone = {(codes[genre], track) for genre, track in taken if genre in codes}
    gone_ids = pa.array(sorted({track for _, track in gone}), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x, genres = batch.column("track_id"), matrix(batch.column("x")), batch.column("genres")
            song, genre = pc.list_parent_indices(genres).to_numpy(), pc.index_in(genres.flatten(), value_set=names).fill_null(-1).to_numpy()
            left = genre >= 0
            known = pc.is_in(ids, value_set=gone_ids).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(left & known[song]):
                left[i] = (genre[i], ids[song[i]].as_py()) not in gone
            song, genre = song[left], genre[left]
            away = np.full(len(song), np.inf)
            for mark in range(points.shape[1]):
                squares = np.zeros(len(song))
                for i in range(x.shape[1]):
                    squares += (x[song, i] - points[genre, mark, i]) ** 2
                away = np.minimum(away, np.round(np.sqrt(squares), DECIMALS))
            order = -away if farthest else away
            best = np.full(len(names), np.inf)
            np.minimum.at(best, genre, order)
            rows = np.flatnonzero(order == best[genre])
            by_id = pc.sort_indices(ids.take(pa.array(song[rows]))).to_numpy()
            rows = rows[by_id]
            rows = rows[np.unique(genre[rows], return_index=True)[1]]
            of = pa.array(song[rows])
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(genre[rows])), pa.array(order[rows]), pa.array(away[rows]), ids.take(of), batch.column("x").take(of)], names=["genre", "order", "distance", "track_id", "x"]
            )

    found = songs.select("track_id", "x", "genres").mapInArrow(run, "genre string, order double, distance double, track_id string, x array<double>")
    return found.groupBy("genre").agg(F.min(F.struct("order", "track_id", "distance", "x")).alias("song"))


def genre_samplers(cat: Catalog, k: int = 10) -> DataFrame:
    """``k`` songs per genre that show its breadth: first the one nearest to the genre's mean,
    then always the one farthest from those already picked. Ties go to the smaller track id.

    Each pick is one pass over the written songs. The picks, at most ``k`` per genre, are
    sent to the tasks of the next pass.
    """
    # Dealt by track, equal rows meet without a shuffle of their own.
    sounds = materialise(track_sounds(cat.features.repartition("track_id")))
    x = scaled(deviations(sounds)).alias("x")
    songs = materialise(listed_songs(cat, sounds.select("track_id", x)).select("track_id", "track_name", "artist_name", "x", "genres"))
    width = len(songs.first().x) if not songs.isEmpty() else 0
    means = songs.select(F.explode("genres").alias("genre"), "x").groupBy("genre").agg(F.array(*[F.avg(F.col("x")[i]) for i in range(width)]).cast("array<double>").alias("mean"))
    marks = {r.genre: [r["mean"]] for r in means.collect()}
    picks: list[tuple[str, int, str, float]] = []
    for rank in range(1, k + 1):
        # A genre without a song left is complete.
        found = _next_songs(songs, marks, {(p[0], p[2]) for p in picks}, rank > 1).collect() if marks else []
        picks += [(r.genre, rank, r.song.track_id, r.song.distance) for r in found]
        marks = {r.genre: [*(marks[r.genre] if rank > 1 else []), r.song.x] for r in found}
    picked = songs.sparkSession.createDataFrame(picks, "genre string, rank int, track_id string, distance double")
    named = songs.select("track_id", "track_name", "artist_name", "genres").join(F.broadcast(picked), "track_id").where(F.array_contains("genres", F.col("genre")))
    rows = named.groupBy("genre", "rank", "track_id", "distance").agg(F.min(F.struct("track_name", "artist_name")).alias("song"))
    return rows.select("genre", "rank", "track_id", "song.track_name", "song.artist_name", "distance")


def sound_variance_levels(cat: Catalog) -> DataFrame:
    """How much of each measure's variation lies between genres, between the artists of a
    genre, between an artist's albums and between an album's songs.

    The sum of squares between the groups of a level is that of their means, each counted for
    all its songs, less that of the level above. Sums of the finest groups are enough for all.
    """
    songs = materialise(songs_per_genre(cat, track_sounds(cat.features)).select("genre", "artist_id", "album_id", *FEATURE_MEASURES))
    ends = songs.agg(F.count(F.lit(1)).alias("n"), *[f(m).alias(f"{n}_{m}") for m in FEATURE_MEASURES for n, f in (("mean", F.avg), ("lo", F.min), ("hi", F.max))]).first()
    # Around the overall mean the sums stay small, and so do their rounding errors.
    around = {m: F.col(m) - F.lit(ends[f"mean_{m}"]) for m in FEATURE_MEASURES}
    levels = ["genre", "artist_id", "album_id"]
    sums = songs.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(m) for m, v in around.items()], *[F.sum(v * v).alias(f"all_{m}") for m, v in around.items()])
    parts = []
    for depth in (3, 2, 1):
        if depth < 3:
            sums = sums.groupBy(*levels[:depth]).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for m in FEATURE_MEASURES for c in (m, f"all_{m}")])
        sums = materialise(sums)
        squares = [F.sum(F.col(m) * F.col(m) / F.col("n")).alias(m) for m in FEATURE_MEASURES]
        parts.append(sums.agg(*squares, *[F.sum(f"all_{m}").alias(f"all_{m}") for m in FEATURE_MEASURES]).first())
    rows = []
    for m in FEATURE_MEASURES:
        albums, artists, genres = (p[m] for p in parts)
        total, lo, hi = parts[0][f"all_{m}"], ends[f"lo_{m}"], ends[f"hi_{m}"]
        if total and hi - lo > 1e-12 * max(abs(lo), abs(hi)):
            rows.append((m, ends["n"], genres / total, (artists - genres) / total, (albums - artists) / total, (total - albums) / total))
        else:
            rows.append((m, ends["n"], None, None, None, None))
    return songs.sparkSession.createDataFrame(rows, "measure string, n long, genre_share double, artist_share double, album_share double, track_share double")
