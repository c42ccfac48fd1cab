"""Common names of genres, namesakes, and a new crawl beside the saved catalogue. All rows are made up."""

import json
import random

import pytest

from riffbase.operators.payloads import accepted_responses
from riffbase.plans import changes, ingest, listings
from riffbase.sources.tables import Catalog, read_saved


@pytest.mark.parametrize("block", [2, 64])
def test_overlap_equals_comparing_all_genres(spark, block):
    rng = random.Random(1)
    rows = [(f"g{rng.randrange(9)}", f"n{rng.randrange(40)}") for _ in range(200)]
    rows += [(f"g{i}", "everywhere") for i in range(150)] + [("g1", None), ("g2", None), ("g1", ""), ("g2", ""), ("g3", "N1"), ("g4", "n1 ")]
    names = {}
    for genre, name in rows:
        names.setdefault(genre, set()).update({name} - {None})
    want = {}
    for a in names:
        for b in names:
            if a < b and names[a] & names[b]:
                want[a, b] = (len(names[a] & names[b]), len(names[a] & names[b]) / len(names[a] | names[b]))
    found = listings.genre_overlap(spark.createDataFrame(rows + rows[:50], "genre string, artist_name string"), block).collect()
    assert {(r.genre_a, r.genre_b): (r.shared, r.share) for r in found} == want and len(found) == len(want)


def test_namesakes_are_told_apart_by_genre(spark):
    hit = lambda i, name, **more: {"id": i, "name": name, **more}
    answers = {
        "ash": [hit("1", "Ash", genres=["pop"]), hit("2", "ASH", genres=["Black Metal", "x"]), hit("3", "ash", genres=["doom metal"]), hit("4", "Ashes", genres=["doom metal"])],
        "first": [hit("5", "First", genres=["doom_METAL"]), hit("6", "first", genres=["black metal"])],
        "none": [hit("7", "None", genres=None), hit("8", "none"), hit("9", "none", genres=[]), hit("10", "none", genres=[None])],
        "again": [hit(None, "again", genres=["black metal"]), hit("11", "again"), hit("12", "again"), hit("11", "Again", genres=["black metal"])],
        "else": [hit("13", "other", genres=["black metal"])],
        "late": [hit("14", None), hit("15", "late", genres=["metal"])],
        "not listed": [hit("16", "not listed", genres=["black metal"])],
    }
    rows = [("search", key, 1, 200, json.dumps({"artists": {"items": hits}})) for key, hits in answers.items()]
    rows += [("search", "failed", 1, 500, None), ("search", "empty", 1, 200, '{"artists":{"items":[]}}')]
    landed = spark.createDataFrame(rows, "endpoint string, request_key string, attempt int, status int, body string").selectExpr("*", "timestamp'2023-02-01' as received_at")
    names = [*answers, "failed", "empty", None]
    names.remove("not listed")
    listed = spark.createDataFrame([(g, n, i) for i, n in enumerate(names) for g in ("black_metal", "Doom_metal")], "genre string, artist_name string, ord long")
    got = {r.artist_name: tuple(r)[1:] for r in ingest.artist_disambiguation(listed, accepted_responses(landed)).collect()}
    assert got == {
        "ash": ("2", 3, True, True),
        "first": ("5", 2, True, False),
        "none": ("7", 4, False, False),
        "again": ("11", 2, False, False),
        "late": ("15", 1, False, False),
    }


def test_changes_between_two_catalogues(spark):
    def side(artists, albums):
        return spark.createDataFrame(artists, "artist_id string, artist_name string"), spark.createDataFrame(albums, "album_id string, album_name string, artist_id string")

    saved = side([("s1", "ash"), ("s2", "ash"), ("s3", "lost"), ("s4", "bare"), ("s5", "ås")], [("1", "A", "s1"), ("2", "B", "s2"), ("3", "B", "s1"), ("4", "a", "s1"), ("5", "Gone", "absent"), ("6", "L", "s3")])
    new = side([("n1", "ash"), ("n2", "new"), ("n3", "bare"), ("n4", "as")], [("7", "B", "n1"), ("8", "C", "n1"), ("9", "C", "n1"), ("10", None, "n2")])
    want = {"ash": ("kept", 3, 2, 1), "lost": ("lost", 1, 0, 0), "bare": ("kept", 0, 0, 0), "new": ("new", 0, 0, 0), "ås": ("lost", 0, 0, 0), "as": ("new", 0, 0, 0)}
    assert {r.artist_name: tuple(r)[1:] for r in changes.catalog_changes(*new, *saved).collect()} == want
    other = {"new": "lost", "lost": "new", "kept": "kept"}
    assert {r.artist_name: tuple(r)[1:] for r in changes.catalog_changes(*saved, *new).collect()} == {n: (other[s], b, a, c) for n, (s, a, b, c) in want.items()}


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_that_resolved_to_none(spark):
    hits = [("ashfall", "1", "Ashfall"), ("ashfall", "2", "Ashfal"), ("other", "3", "BRIMSTONE"), ("other", "4", None), ("other", None, "brimstone"), ("third", "3", "Brimstone")]
    bodies = {}
    for key, i, name in hits:
        bodies.setdefault(key, []).append({"id": i, "name": name})
    rows = [("search", key, 1, 200, json.dumps({"artists": {"items": items}})) for key, items in bodies.items()]
    landed = spark.createDataFrame(rows, "endpoint string, request_key string, attempt int, status int, body string").selectExpr("*", "timestamp'2023-02-01' as received_at")
    names = ["ashfall", "brimstone ", "brímstone", "brimstone ", "cinder", None, ""]
    listed = spark.createDataFrame([("g", n, i) for i, n in enumerate(names)], "genre string, artist_name string, ord long")
    artists = spark.createDataFrame([("1", "ashfall")], "artist_id string, artist_name string")
    found = ingest.missed_artists(listed, artists, accepted_responses(landed)).collect()
    assert sorted(map(tuple, found)) == [("brimstone ", "3", "brimstone", 1), ("brímstone", "3", "brimstone", 1)]


def test_merge_takes_each_album_from_the_fuller_side(spark, tmp_path):
    def side(artists, albums, tracks, features):
        return Catalog(
            None,
            spark.createDataFrame([(*r, i) for i, r in enumerate(artists)], "artist_id string, artist_name string, ord long"),
            spark.createDataFrame([(*r, i) for i, r in enumerate(albums)], "album_id string, album_name string, artist_id string, ord long").selectExpr("album_id", "album_name", "date'2001-01-01' as release_date", "artist_id", "ord"),
            spark.createDataFrame([(t, t, 1, False, a) for t, a in tracks], "track_id string, track_name string, track_number int, explicit boolean, album_id string"),
            spark.createDataFrame([(t, 0.5) for t in features], "track_id string, energy double"),
        )

    saved = side(
        [("s1", "ash"), ("s2", "ash"), ("s3", "bare"), ("s4", "old")],
        [("a1", "One", "s1"), ("a2", "Two", "s1"), ("a3", "One", "s2"), ("a4", "Same", "s1"), ("a5", "Lost", "absent"), ("a6", "Old", "s4")],
        [("t1", "a1"), ("t2", "a3"), ("t3", "a2"), ("t4", "a4")],
        ["t1", "t1", "t1"],
    )
    new = side(
        [("n1", "ash"), ("n2", "bare"), ("n3", "fresh")],
        [("b1", "One", "n1"), ("b2", "Two", "n1"), ("b4", "Same", "n1"), ("b5", "one", "n1")],
        [("u1", "b1"), ("u2", "b1"), ("u3", "b1"), ("u4", "b2"), ("u5", "b2"), ("u6", "b4")],
        [],
    )
    out = str(tmp_path / "merged")
    found = {(r.source, r.album_id): (r.artist_id, r.artist_name, r.tracks, r.featured) for r in changes.catalog_merge(new, saved, out).collect()}
    assert found == {
        ("saved", "a1"): ("s1", "ash", 1, 1),
        ("saved", "a3"): ("s2", "ash", 1, 0),
        ("saved", "a6"): ("s4", "old", 0, 0),
        ("new", "b2"): ("n1", "ash", 2, 0),
        ("new", "b4"): ("n1", "ash", 1, 0),
        ("new", "b5"): ("n1", "ash", 0, 0),
    }
    read = lambda name, key: [r[key] for r in read_saved(spark, out, name).orderBy("ord").collect()]
    assert read("artists", "artist_id") == ["n1", "n2", "n3", "s1", "s2", "s4"]
    assert read("albums", "album_id") == ["b2", "b4", "b5", "a1", "a3", "a6"]
    assert read("tracks", "track_id") == ["u4", "u5", "u6", "t1", "t2"]
    assert read_saved(spark, out, "tracks").columns == ["track_id", "track_name", "track_number", "explicit", "album_id", "ord"]
    assert read_saved(spark, out, "audio_features").count() == 3
