"""From landed pages and answers to the report. Pages and answers are made up."""

import json

import pytest

from riffbase import jobs, schemas
from riffbase.plans import refresh
from riffbase.plans.scrape import HOST, INDEX_PATH


def page(*titles):
    return '<div class="div-col"><ul>' + "".join(f'<li><a href="/x" title="{t}">x</a></li>' for t in titles) + "</ul></div>"


def answer(endpoint, key, body, attempt=1, status=200):
    return endpoint, key, attempt, status, json.dumps(body)


def features(track, energy, **other):
    base = dict.fromkeys(["valence", "tempo", "danceability", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness"], 0.5)
    return {"id": track, "energy": energy, "key": 0, "mode": 1, "duration_ms": 1000, "time_signature": 4, **base, **other}


def album(i, name, date="2001-02-03"):
    return {"id": i, "name": name, "release_date": date, "release_date_precision": "day"}


def tracks(i, *ids):
    return {"id": i, "tracks": {"items": [{"id": t, "name": t.upper(), "track_number": n, "explicit": False} for n, t in enumerate(ids, 1)]}}


INDEX = "".join(f'<ul><li><a href="/wiki/List_of_{g}_bands,_A-Z">x</a></li></ul>' for g in ("doom_metal", "folk_metal", "noise"))
PAGES = [
    (1, INDEX_PATH, INDEX, "2023-02-01"),
    (2, "/wiki/List_of_doom_metal_bands,_A-Z", page("Ashfall (band)", "Brim", "Ashfall"), "2023-02-02"),
    (3, "/wiki/List_of_folk_metal_bands,_A-Z", page("Brim", "Unknown"), "2023-02-02"),
    (4, "/wiki/List_of_noise_bands,_A-Z", page("Unknown"), "2023-02-02"),
]
ANSWERS = [
    answer("search", "ashfall", {"artists": {"items": [{"id": "a1", "name": "Ashfall"}, {"id": "a2", "name": "ASHFALL"}]}}),
    answer("search", "brim", {"artists": {"items": [{"id": "a3", "name": "Brim"}]}}),
    answer("search", "unknown", {"error": 1}, status=500),
    answer("artist_albums", "a1", {"items": [album("b1", "One"), album("b2", "Two")]}),
    answer("artist_albums", "a2", {"items": [album("b1", "One"), album("b3", "Soon", "2023-01-01")]}),
    answer("artist_albums", "a3", {"items": [album("b4", "Four")]}),
    answer("album_tracks", "b1,b2", {"albums": [tracks("b1", "t1", "t2"), tracks("b2", "t3")]}),
    answer("album_tracks", "b4", {"albums": [tracks("b4", "t4"), None]}),
    answer("features", "t1,t2,t4", {"audio_features": [features("t1", 0.25), features("t2", 0.75), None, features("t4", 1.0)]}),
]
# genre, listings, artists, albums, tracks, n, energy, danceability. Ashfall is listed twice.
WANT = [("Doom Metal", 3, 3, 3, 4, 5, 0.6, 0.5), ("Folk Metal", 2, 1, 1, 1, 1, 1.0, 0.5), ("Noise", 1, 0, 0, 0, 0, None, None)]


def landed(spark, folder, order=1):
    pages = spark.createDataFrame([(i, HOST + path, html, at) for i, path, html, at in PAGES][::order], "page_id long, url string, html string, at string")
    pages.selectExpr("page_id", "url", "html", "cast(at as timestamp) as fetched_at").write.parquet(f"{folder}/wiki_pages.parquet")
    rows = spark.createDataFrame(ANSWERS[::order], "endpoint string, request_key string, attempt int, status int, body string")
    rows.selectExpr("*", "timestamp'2023-02-03' as received_at").write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_rebuild_of_a_small_crawl(spark, tmp_path):
    for order in (1, -1):
        folder = landed(spark, str(tmp_path / str(order)), order)
        assert sorted(map(tuple, jobs.full_rebuild(spark, folder).collect())) == WANT
    read = lambda name: jobs.saved_table(spark, "full_rebuild", name)
    assert [(r.genre, r.artist_name) for r in read("band_names").orderBy("ord").collect()] == [
        ("doom_metal", "ashfall"), ("doom_metal", "brim"), ("doom_metal", "ashfall"),
        ("folk_metal", "brim"), ("folk_metal", "unknown"), ("noise", "unknown"),
    ]
    assert sorted(r.artist_id for r in read("artists").collect()) == ["a1", "a2", "a3"]
    assert read("genre_features").count() == 6
    assert read("energy_extremes").count() == 2


def test_a_stop_half_way_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    folder = landed(spark, str(tmp_path / "in"))
    jobs.full_rebuild(spark, folder)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "report_refresh", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.full_rebuild(spark, folder)
    assert sorted(map(tuple, jobs.saved_table(spark, "full_rebuild", "genre_yield").collect())) == WANT


def test_rebuild_without_any_page(spark, tmp_path):
    pages = spark.createDataFrame([], schemas.STORED_TABLES["wiki_pages"])
    responses = spark.createDataFrame([], schemas.STORED_TABLES["api_responses"])
    assert refresh.full_rebuild(pages, responses, str(tmp_path / "out")).count() == 0
