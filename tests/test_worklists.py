"""The requests of each worklist, worked out by hand. All names and ids are made up for the tests."""

from riffbase import schemas
from riffbase.plans import ingest


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_one_search_per_name_in_listing_order(spark):
    listed = [("doom", "cinder", 1), ("doom", None, 2), ("grindcore", "ashfall", 3), ("grindcore", "cinder", 4)]
    asked = ingest.search_worklist(spark.createDataFrame(listed, schemas.BAND_LISTINGS))
    assert rows(asked, "ord") == [
        ("search", "cinder", "v1/search", {"q": "cinder", "type": "artist", "limit": "10"}, 1),
        ("search", "ashfall", "v1/search", {"q": "ashfall", "type": "artist", "limit": "10"}, 3),
    ]


def test_album_requests_name_the_artist_in_the_path(spark):
    artists = spark.createDataFrame([("a7", "cinder", 2), ("a9", "ashfall", 1)], "artist_id string, artist_name string, ord long")
    params = {"market": "SE", "limit": "10", "include_groups": "album,single"}
    assert rows(ingest.album_request_worklist(artists), "ord") == [
        ("artist_albums", "a9", "v1/artists/a9/albums", params, 1),
        ("artist_albums", "a7", "v1/artists/a7/albums", params, 2),
    ]


def test_track_requests_take_twenty_albums_each(spark):
    # Saved order is the reverse of the order by id.
    albums = spark.createDataFrame([(f"b{i:02d}", 23 - i) for i in range(1, 23)], "album_id string, ord long")
    first, last = (",".join(f"b{i:02d}" for i in ids) for ids in (range(22, 2, -1), (2, 1)))
    assert rows(ingest.track_batch_worklist(albums), "batch_no") == [
        (1, "album_tracks", first, 20, "v1/albums", {"ids": first, "limit": "20", "market": "SE"}),
        (2, "album_tracks", last, 2, "v1/albums", {"ids": last, "limit": "20", "market": "SE"}),
    ]


def test_feature_requests_take_a_hundred_tracks_in_album_order(spark):
    tracks = [(f"t{i:03d}", 2 if i < 51 else 1, i) for i in range(101)]
    asked = ingest.feature_batch_worklist(spark.createDataFrame(tracks, "track_id string, album_ord long, track_pos int"))
    first = ",".join(f"t{i:03d}" for i in [*range(51, 101), *range(50)])
    assert rows(asked, "batch_no") == [
        (1, "features", first, 100, "v1/audio-features", {"ids": first}),
        (2, "features", "t050", 1, "v1/audio-features", {"ids": "t050"}),
    ]


def test_analysis_requests_have_no_parameters(spark):
    tracks = spark.createDataFrame([("t2",), ("t1",)], "track_id string")
    assert rows(ingest.analysis_request_worklist(tracks), "request_key") == [
        ("analysis", "t1", "v1/audio-analysis/t1", {}),
        ("analysis", "t2", "v1/audio-analysis/t2", {}),
    ]
