"""Ingest stages on small hand-built landed answers.

All ids, names and bodies here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from riffbase import schemas
from riffbase.operators import payloads
from riffbase.operators.relational import id_batches, number_rows
from riffbase.plans import ingest

T0 = dt.datetime(2023, 2, 1, 12, 0, 0)


def responses(spark, rows):
    """rows: (endpoint, request_key, attempt, status, body, minutes after T0)."""
    data = [(e, k, a, s, b if b is None or isinstance(b, str) else json.dumps(b), T0 + dt.timedelta(minutes=m)) for e, k, a, s, b, m in rows]
    return spark.createDataFrame(data, schemas.API_RESPONSES)


def listings(spark, names):
    return spark.createDataFrame([(g, n, i) for i, (g, n) in enumerate(names)], schemas.BAND_LISTINGS)


def search_body(hits):
    return {"artists": {"items": [{"id": i, "name": n, "type": "artist", "popularity": 1, "genres": []} for i, n in hits]}}


def test_accepted_picks_lowest_successful_attempt(spark):
    rs = responses(
        spark,
        [
            ("search", "a", 1, 500, None, 0),
            ("search", "a", 2, 200, {"v": 2}, 5),
            ("search", "a", 3, 200, {"v": 3}, 1),  # later attempt landed earlier
            ("search", "b", 1, 429, {"error": 1}, 0),
            ("search", "c", 2, 200, {"v": "late"}, 9),
            ("search", "c", 2, 200, {"v": "late"}, 9),  # exact copy
            ("search", "c", 1, 200, {"v": "first"}, 30),  # late row with lower attempt
        ],
    )
    got = {r["request_key"]: (r["attempt"], json.loads(r["body"])["v"]) for r in payloads.accepted_responses(rs).collect()}
    assert got == {"a": (2, 2), "c": (1, "first")}


def test_artist_resolution_keeps_first_hit_per_exact_name(spark):
    lst = listings(spark, [("grindcore", "cinder"), ("doom", "ashfall"), ("doom", "cinder")])
    rs = responses(
        spark,
        [
            ("search", "cinder", 1, 200, search_body([("a3", "Cinder"), ("a9", "Cinder"), ("a4", "CINDER"), ("a8", "Cinders")]), 0),
            ("search", "ashfall", 1, 200, search_body([("a1", "Ashfall"), ("a3", "Cinder")]), 0),
        ],
    )
    acc = payloads.accepted_responses(rs)
    got = sorted((r["ord"], r["artist_id"], r["artist_name"]) for r in ingest.artist_resolution(lst, acc).collect())
    # 'cinder' is requested first (smaller listing ord), so its hits come first.
    assert got == [(1, "a3", "cinder"), (2, "a4", "cinder"), (3, "a1", "ashfall")]


def albums_body(items):
    return {"items": [{"album_type": "album", "id": i, "name": n, "release_date": d, "release_date_precision": p, "total_tracks": 1} for i, n, d, p in items]}


def test_album_ingest_dates_sharing_and_exclusions(spark):
    artists = spark.createDataFrame([("a1", "x", 1), ("a2", "y", 2)], "artist_id string, artist_name string, ord long")
    rs = responses(
        spark,
        [
            (
                "artist_albums", "a1", 1, 200,
                albums_body(
                    [
                        ("b1", "One", "1999", "year"),
                        ("b2", "Two", "2005-06", "month"),
                        ("b3", "Three", "2005-03-14", "day"),
                        ("b4", "Four", "2024", "year"),
                        ("b5", "Five", "2023", "year"),
                        ("b6", "Six", "1999-13", "month"),
                        ("b7", "Seven", "0000", "year"),
                        ("b8", "Eight", "1999", None),
                        ("b9", None, "1999", "year"),
                    ]
                ),
                0,
            ),
            ("artist_albums", "a2", 1, 200, albums_body([("b1", "One again", "2001", "year"), ("b9", "Named", "2001", "year")]), 0),
            ("artist_albums", "a3", 1, 200, {"items": []}, 0),
        ],
    )
    acc = payloads.accepted_responses(rs)
    got = {r["album_id"]: (r["artist_id"], str(r["release_date"]), r["ord"]) for r in ingest.album_ingest(artists, acc).collect()}
    assert got == {
        "b1": ("a1", "1999-01-01", 1),
        "b2": ("a1", "2005-06-01", 2),
        "b3": ("a1", "2005-03-14", 3),
        "b4": ("a1", "2024-01-01", 4),
    }


def test_album_items_empty_answer_gives_one_null_row(spark):
    rs = responses(spark, [("artist_albums", "a3", 1, 200, {"items": []}, 0), ("artist_albums", "a4", 1, 200, {}, 0)])
    rows = payloads.album_items(payloads.accepted_responses(rs)).collect()
    assert sorted((r["artist_id"], r["pos"], r["album_id"]) for r in rows) == [("a3", None, None), ("a4", None, None)]


def test_track_ingest_uses_every_answer_and_first_album(spark):
    albums = spark.createDataFrame([("b1", 1), ("b2", 2)], "album_id string, ord long")
    body1 = {"albums": [{"id": "b2", "tracks": {"items": [{"id": "t1", "name": "Ember", "track_number": 1, "explicit": False}]}}, None,
                        {"id": "b9", "tracks": {"items": []}}]}
    body2 = {"albums": [{"id": "b1", "tracks": {"items": [{"id": "t2", "name": "Smoke", "track_number": 1, "explicit": True},
                                                           {"id": "t1", "name": "Ember", "track_number": 2, "explicit": False}]}},
                        {"id": "bx", "tracks": {"items": [{"id": "t9", "name": "Other", "track_number": 1, "explicit": False}]}}]}
    rs = responses(spark, [("album_tracks", "b2,b9", 1, 200, body1, 0), ("album_tracks", "b1,bx", 1, 200, body2, 0)])
    got = {r["track_id"]: (r["album_id"], r["track_number"]) for r in ingest.track_ingest(albums, payloads.accepted_responses(rs)).collect()}
    assert got == {"t1": ("b1", 2), "t2": ("b1", 1)}


def feature(track_id, **over):
    f = {"id": track_id, "energy": 0.5, "key": 6, "mode": 1, "valence": 0.5, "tempo": 120.0, "danceability": 0.5,
         "loudness": -6.0, "speechiness": 0.1, "acousticness": 0.1, "instrumentalness": 0.1, "liveness": 0.1,
         "duration_ms": 200000, "time_signature": 4, "type": "audio_features"}
    f.update(over)
    return f


def test_audio_feature_ingest_drops_incomplete_and_names_keys(spark):
    tracks = spark.createDataFrame([("t1",), ("t2",), ("t3",), ("t4",)], "track_id string")
    body_a = {"audio_features": [feature("t1"), None, feature("t2", tempo=None), feature("t3", key=-1)]}
    body_b = {"audio_features": [feature("t1", key=0), feature("t2", key=11), feature("t5")]}
    rs = responses(spark, [("features", "t1,x,t2,t3", 1, 200, body_a, 0), ("features", "t1,t2,t5", 1, 200, body_b, 0)])
    got = {r["track_id"]: r["key"] for r in ingest.audio_feature_ingest(tracks, payloads.accepted_responses(rs)).collect()}
    # request key "t1,t2,t5" sorts before "t1,x,t2,t3", so its t1 wins.
    assert got == {"t1": "C", "t2": "B", "t3": "-1"}


@pytest.mark.parametrize("n,sizes", [(0, []), (1, [1]), (20, [20]), (21, [20, 1]), (40, [20, 20])])
def test_id_batches_sizes(spark, n, sizes):
    ids = spark.createDataFrame([(f"id{i:03d}", i + 1) for i in range(n)], "album_id string, ord long")
    rows = sorted(id_batches(ids, "album_id", "ord", 20).collect(), key=lambda r: r["batch_no"])
    assert [r["n_ids"] for r in rows] == sizes
    joined = ",".join(r["request_key"] for r in rows)
    assert joined == ",".join(f"id{i:03d}" for i in range(n))


def test_number_rows_matches_brute_force_under_repartition(spark):
    data = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(data, "a int, b int, c int").repartition(13)
    got = {(r["a"], r["b"], r["c"]): r["pos"] for r in number_rows(df, ["a", "b", "c"], "pos", partitions=5).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(data))}
    assert got == want


def test_resume_worklist_states(spark):
    names = spark.createDataFrame([("n1",), ("n2",), ("n3",), ("n4",)], "request_key string")
    empty_ids = spark.createDataFrame([], "artist_id string")
    albums = spark.createDataFrame([("b1",), ("b2",)], "album_id string")
    tracks = spark.createDataFrame([], "track_id string")
    rs = responses(
        spark,
        [
            ("search", "n1", 1, 500, None, 0),
            ("search", "n1", 2, 200, search_body([]), 1),
            ("search", "n2", 1, 429, None, 0),
            ("search", "n3", 1, 500, None, 0),
            ("search", "n3", 2, 500, None, 1),
            ("search", "n3", 3, 500, None, 2),
            ("album_tracks", "b1,b2", 1, 502, None, 0),
            ("album_tracks", "b2,b3", 1, 200, {"albums": []}, 0),
        ],
    )
    got = {(r["endpoint"], r["unit"]): (r["attempts"], r["state"]) for r in ingest.resume_worklist(rs, names, empty_ids, albums, tracks).collect()}
    assert got == {
        ("search", "n2"): (1, "retry"),
        ("search", "n3"): (3, "exhausted"),
        ("search", "n4"): (0, "retry"),
        ("album_tracks", "b1"): (1, "retry"),
    }


def test_response_bodies_fails_on_broken_json(spark):
    # A deliberately broken body, made up for the test.
    rs = responses(spark, [("search", "ok", 1, 200, search_body([("a1", "A")]), 0), ("features", "bad,key", 1, 200, '{"audio_features": [', 0)])
    with pytest.raises(Exception, match="bad,key"):
        payloads.response_bodies(payloads.accepted_responses(rs)).collect()


def test_response_bodies_counts_main_arrays(spark):
    rs = responses(
        spark,
        [
            ("search", "s", 1, 200, search_body([("a1", "A"), ("a2", "B")]), 0),
            ("artist_albums", "a1", 1, 200, {"items": None}, 0),
            ("analysis", "t1", 1, 200, {"segments": [{"timbre": [1.0]}]}, 0),
        ],
    )
    got = {r["request_key"]: r["items"] for r in payloads.response_bodies(payloads.accepted_responses(rs)).collect()}
    assert got == {"s": 2, "a1": None, "t1": 1}


def test_timbre_matrix_pads_short_vectors(spark):
    body = {"segments": [{"start": 0.0, "duration": 1.0, "timbre": [float(i) for i in range(12)]}, {"timbre": [1.0, 2.0]}, {"timbre": None}]}
    rows = sorted(payloads.timbre_matrix(payloads.accepted_responses(responses(spark, [("analysis", "t1", 1, 200, body, 0)]))).collect(), key=lambda r: r["segment"])
    assert [r["v12"] for r in rows] == [11.0, None, None]
    assert rows[1]["v2"] == 2.0 and rows[2]["v1"] is None


def test_number_rows_many_buckets_and_shuffled_input(spark):
    data = [(f"k{i % 97:03d}", i) for i in range(3000)]
    df = spark.createDataFrame(data, "a string, b int").repartition(7, "b")
    numbered = number_rows(df, ["a", "b"], "pos", partitions=300)
    got = {(r["a"], r["b"]): r["pos"] for r in numbered.collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(data))}
    assert got == want
