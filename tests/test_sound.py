"""Nearest artists, genres by sound and groups of tracks against comparing everything with numpy."""

import random

import numpy as np
import pytest

from riffbase import schemas
from riffbase.operators.nearest import _compare, nearest_neighbours
from riffbase.plans import sound
from riffbase.schemas import FEATURE_COLUMNS, FEATURE_MEASURES
from riffbase.sources.tables import Catalog, load_catalog


def neighbours_of_all(points, k):
    """Per id its k nearest others by rounded distance, then id."""
    ids = sorted(points)
    x = np.array([points[i] for i in ids], float)
    out = {}
    for i, mine in zip(ids, x):
        away = np.round(np.sqrt(((x - mine) ** 2).sum(axis=1)), 6)
        out[i] = [(ids[j], away[j]) for j in np.argsort(away, kind="stable") if ids[j] != i][:k]
    return out


def found_neighbours(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r.rank):
        out.setdefault(r.id, []).append((r.other, r.distance))
        assert r.rank == len(out[r.id])
    return out


def made_points(kind):
    rng = np.random.default_rng(5)
    if kind == "clusters":  # tight and wide ones, many equal points, and a far one
        x = np.vstack([rng.normal(0, 0.001, (150, 3)), rng.normal(5, 2, (150, 3)), np.ones((200, 3)), [[1e4, 0, 0]]])
    elif kind == "grid":  # many equal distances
        x = np.array([[i, j] for i in range(20) for j in range(20)], float)
    elif kind == "all equal":
        x = np.zeros((50, 0))
    else:
        x = rng.normal(size=(int(kind), 9))
    names = [f"{chr(65 + i % 26)}{'é' * (i % 3)}{i}" for i in range(len(x))]
    return dict(zip(random.Random(1).sample(names, len(names)), x.tolist()))


@pytest.mark.parametrize("kind", ["clusters", "grid", "all equal", "700", "5", "1", "0"])
def test_neighbours_equal_comparing_all_pairs(spark, kind):
    points = made_points(kind)
    table = spark.createDataFrame(list(points.items()), "id string, x array<double>")
    found = found_neighbours(nearest_neighbours(table, 4, block=60).collect())
    assert found == {i: near for i, near in neighbours_of_all(points, 4).items() if near}


def test_a_spot_is_sent_once_to_all_cells_of_a_part(spark):
    asked = spark.createDataFrame([("a", [0.0], 2.5, [0, 2], 0, 0)], "spot string, x array<double>, within double, cells array<int>, part int, slice int")
    members = [(["a"], [0.0], 0), (["near"], [0.5], 1), (["b", "c"], [2.0], 2), (["d"], [3.0], 2)]
    table = spark.createDataFrame([(*m, 0, 0) for m in members], "ids array<string>, x array<double>, cell int, part int, slice int")
    # Cell 1 is not asked, and d is beyond the bound.
    assert sorted(map(tuple, _compare(asked, table, 5).collect())) == [("a", 0.0, "a"), ("a", 2.0, "b"), ("a", 2.0, "c")]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    cat = load_catalog(spark, sf001)
    rows = {}
    for r in cat.features.distinct().collect():
        rows.setdefault(r.track_id, []).append([r[m] for m in FEATURE_MEASURES])
    owner = {r.album_id: r.artist_id for r in cat.albums.collect()}
    mine = {}
    for t in cat.tracks.collect():
        mine.setdefault(owner.get(t.album_id), []).extend(rows.get(t.track_id, []))
    names = {r.artist_id: r.artist_name for r in cat.artists.collect()}
    profiles = {a: np.mean(mine[a], axis=0) for a in names if mine.get(a)}
    return cat, rows, names, profiles, np.std(list(profiles.values()), axis=0)


def test_related_artists_of_the_catalogue(tables):
    cat, _, names, profiles, sd = tables
    want = neighbours_of_all({a: p / sd for a, p in profiles.items()}, 10)
    rows = sound.related_artists(cat).collect()
    assert all(r.related_name == names[r.related_id] for r in rows)
    got = {}
    for r in sorted(rows, key=lambda r: r.rank):
        got.setdefault(r.artist_id, []).append((r.related_id, r.distance))
    assert got.keys() == want.keys()
    for a in want:
        assert [d for _, d in got[a]] == pytest.approx([d for _, d in want[a]], abs=2e-6)
        assert [i for i, _ in got[a]] == [i for i, _ in want[a]]


@pytest.mark.parametrize("block", [1000, 5])
def test_genres_by_sound(tables, block):
    cat, _, names, profiles, sd = tables
    from riffbase.plans.report import genre_features

    genres = {}
    for r in genre_features(cat).collect():
        genres.setdefault(r.genre, []).append([r[m] for m in FEATURE_MEASURES])
    labels = sorted(genres)
    centres = np.array([np.mean(genres[g], axis=0) for g in labels]) / sd
    listed = {(r.artist_name, r.genre.replace("_", " ").title()) for r in cat.listings.collect()}
    rows = sound.genre_by_sound(cat, block).collect()
    assert {r.artist_id for r in rows} == set(profiles) and len(rows) == len(profiles)
    for r in rows:
        away = np.round(np.sqrt(((centres - profiles[r.artist_id] / sd) ** 2).sum(axis=1)), 6)
        assert r.genre == labels[int(away.argmin())] and r.distance == pytest.approx(away.min(), abs=2e-6)
        assert r.artist_name == names[r.artist_id]
        assert r.listed == ((r.artist_name, r.genre) in listed)


def check_groups(rows, sounds, k):
    group = {r.track_id: r.group for r in rows}
    assert group.keys() == sounds.keys() and len(rows) == len(sounds)
    assert set(group.values()) == set(range(1, k + 1))
    ids = list(sounds)
    x = np.array([sounds[i] for i in ids])
    sd = x.std(axis=0)
    x = x[:, sd > 1e-9] / sd[sd > 1e-9]
    of = np.array([group[i] for i in ids])
    means = np.array([x[of == g].mean(axis=0) for g in range(1, k + 1)])
    away = np.sqrt(((x[:, None] - means) ** 2).sum(axis=2))
    assert (away[np.arange(len(x)), of - 1] <= away.min(axis=1) + 1e-9).mean() >= 0.95
    same = {}
    for i, row in zip(ids, np.round(x, 9).tolist()):
        assert same.setdefault(tuple(row), group[i]) == group[i]


@pytest.mark.parametrize("k", [1, 7, 36])
def test_groups_of_the_catalogue(tables, k):
    cat, rows, *_ = tables
    check_groups(sound.sound_groups(cat.features, k).collect(), {t: np.mean(r, axis=0) for t, r in rows.items()}, k)


def feature_rows(sounds):
    fixed = {"key": "C", "mode": 1, "duration_ms": 1, "time_signature": 4}
    return [(t, *[fixed[c] if c in fixed else s[FEATURE_MEASURES.index(c)] for c in FEATURE_COLUMNS]) for t, s in sounds]


def test_few_and_uneven_sounds(spark):
    # Values are made up: nearly all tracks sound the same, and some measures never change.
    sounds = {f"t{i}": [0.1, 0.2, 100.0, 0.5, -5.0, 0.1, 0.1, 0.1, 0.1] for i in range(300)}
    sounds |= {f"u{i}": [0.1 + i / 100, 0.2, 100.0 + i, 0.5, -5.0, 0.1, 0.1, 0.1, 0.1] for i in range(1, 12)}
    nan = [("n", [float("nan"), *[0.1] * 8]), ("i", [float("inf"), *[0.1] * 8])]
    table = spark.createDataFrame(feature_rows([*sounds.items(), *list(sounds.items())[:5], *nan]), schemas.TRACK_FEATURES)
    for k in (11, 12, 40):
        check_groups(sound.sound_groups(table, k).collect(), sounds, min(k, 12))
    assert sound.sound_groups(table.limit(0), 3).count() == 0


def test_catalogues_without_sounds(spark, tables):
    cat = tables[0]
    none = Catalog(cat.listings, cat.artists, cat.albums, cat.tracks, cat.features.limit(0))
    assert sound.related_artists(none).count() == 0 and sound.genre_by_sound(none).count() == 0
    unlisted = Catalog(cat.listings.limit(0), cat.artists, cat.albums, cat.tracks, cat.features)
    assert sound.genre_by_sound(unlisted).count() == 0


@pytest.fixture(scope="module")
def genre_songs(tables):
    """Per genre its songs with artist, album and mean sound, from the fact table."""
    from riffbase.plans.report import genre_features

    cat, rows, *_ = tables
    found = {}
    for r in genre_features(cat).select("genre", "track_id", "artist_id", "album_id").distinct().collect():
        found.setdefault(r.genre, {})[r.track_id] = (r.artist_id, r.album_id, np.mean(rows[r.track_id], axis=0))
    return found


def test_samplers_go_from_the_typical_song_to_the_least_alike(tables, genre_songs):
    cat, rows, *_ = tables
    sd = np.std([np.mean(r, axis=0) for r in rows.values()], axis=0)
    got = {}
    for r in sorted(sound.genre_samplers(cat, 5).collect(), key=lambda r: r.rank):
        got.setdefault(r.genre, []).append((r.track_id, r.distance))
    assert got.keys() == genre_songs.keys()
    for genre, songs in genre_songs.items():
        ids = sorted(songs)
        x = np.array([songs[i][2] for i in ids]) / sd
        away = np.round(np.sqrt(((x - x.mean(axis=0)) ** 2).sum(axis=1)), 6)
        best, want, nearest = int(away.argmin()), [], np.full(len(ids), np.inf)
        distance = away[best]
        for _ in range(min(5, len(ids))):
            want.append((ids[best], distance))
            nearest = np.minimum(nearest, np.round(np.sqrt(((x - x[best]) ** 2).sum(axis=1)), 6))
            nearest[best] = -1
            best = int(nearest.argmax())
            distance = nearest[best]
        assert [i for i, _ in got[genre]] == [i for i, _ in want]
        assert [d for _, d in got[genre]] == pytest.approx([d for _, d in want], abs=2e-6)


def test_shares_of_variation(tables, genre_songs):
    entries = [(g, a, b, x) for g, songs in genre_songs.items() for a, b, x in songs.values()]
    x = np.array([e[3] for e in entries])

    def means(depth):
        groups = {}
        for i, e in enumerate(entries):
            groups.setdefault(e[:depth], []).append(i)
        out = np.zeros_like(x)
        for places in groups.values():
            out[places] = x[places].mean(axis=0)
        return out

    levels = [means(0), means(1), means(2), means(3), x]
    total = ((x - levels[0]) ** 2).sum(axis=0)
    want = np.array([((b - a) ** 2).sum(axis=0) / total for a, b in zip(levels, levels[1:])])
    got = {r.measure: tuple(r)[1:] for r in sound.sound_variance_levels(tables[0]).collect()}
    for i, m in enumerate(FEATURE_MEASURES):
        assert got[m][0] == len(entries)
        assert got[m][1:] == pytest.approx(want[:, i], abs=1e-9) and sum(got[m][1:]) == pytest.approx(1)


def test_samplers_and_shares_without_songs(tables):
    cat = tables[0]
    none = Catalog(cat.listings.limit(0), cat.artists, cat.albums, cat.tracks, cat.features)
    assert sound.genre_samplers(none).count() == 0
    assert {tuple(r)[1:] for r in sound.sound_variance_levels(none).collect()} == {(0, None, None, None, None)}


def test_picking_the_next_song_moves_and_sorts_no_other(spark):
    songs = [(f"t{i:03}", [float(i // 2), 0.0], ["Doom Metal", "Grindcore"]) for i in range(400)]
    table = spark.createDataFrame(songs, "track_id string, x array<double>, genres array<string>").coalesce(1)
    marks = {"Doom Metal": [[0.0, 0.0]], "Grindcore": [[199.0, 0.0]]}
    found = sound._next_songs(table, marks, {("Doom Metal", "t398")}, True)
    assert {r.genre: (r.song.track_id, r.song.distance) for r in found.collect()} == {"Doom Metal": ("t399", 199.0), "Grindcore": ("t000", 199.0)}
    # The sort of the aggregate stands behind the step that leaves one song per genre and batch.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("MapInArrow") :]
