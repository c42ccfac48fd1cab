"""Album coverage and repeated feature rows on small hand-built tables.

Ids, names and values are made up for the tests.
"""

import datetime as dt

from riffbase import schemas
from riffbase.plans import catalog
from riffbase.sources.tables import Catalog


def _feature(track_id, energy, key="C", tempo=100.0):
    return (track_id, energy, key, 1, 0.5, tempo, 0.5, -7.0, 0.1, 0.1, 0.0, 0.1, 200000, 4)


def _catalogue(spark, albums, tracks, features):
    def with_ord(rows):
        return [(*r, i) for i, r in enumerate(rows)]

    artists = [("a1", "ashfall"), ("a2", "brønn"), ("a3", "cinder")]
    return Catalog(
        listings=spark.createDataFrame(with_ord([("doom_metal", "ashfall")]), schemas.BAND_LISTINGS),
        artists=spark.createDataFrame(with_ord(artists), schemas.ARTIST_CATALOG),
        albums=spark.createDataFrame(with_ord(albums), schemas.ALBUM_CATALOG),
        tracks=spark.createDataFrame(with_ord(tracks), schemas.TRACK_CATALOG),
        features=spark.createDataFrame(features, schemas.TRACK_FEATURES),
    )


ALBUMS = [
    ("b1", "First", dt.date(1999, 1, 1), "a1"),
    ("b2", "Empty", dt.date(2001, 1, 1), "a1"),
    ("b3", "Nord", dt.date(2005, 3, 14), "a2"),
    ("b4", "Unowned", dt.date(2007, 1, 1), "a9"),
]
TRACKS = [
    ("t1", "Ember", 1, False, "b1"),
    ("t2", "Smoke", 2, True, "b1"),
    ("t3", "Frost", 1, False, "b3"),
    ("t4", "Stray", 1, False, "b4"),
    ("t5", "Lost", 1, False, None),
]


def test_album_track_coverage(spark):
    cat = _catalogue(spark, ALBUMS, TRACKS, [_feature("t1", 0.5)])
    got = {r["artist_id"]: tuple(r)[2:] for r in catalog.album_track_coverage(cat).collect()}
    # a1: b1 has two tracks, b2 none; a2: b3 has one; a3 owns nothing; the
    # album of the unknown artist a9 belongs to no reported row.
    assert got == {"a1": (2, 1, 1, 2, 0.5), "a2": (1, 1, 0, 1, 1.0), "a3": (0, 0, 0, 0, None)}


def test_feature_repeat_report(spark):
    features = [
        _feature("t1", 0.5),
        _feature("t1", 0.5),
        _feature("t2", 0.5),
        _feature("t2", 0.75),
        _feature("t2", 0.5),
        _feature("t3", None, key=None),
        _feature("t3", None, key=None),
        _feature("t4", float("nan")),
        _feature("t4", float("nan")),
        _feature("t5", 0.25),
        _feature(None, 0.1),
        _feature(None, 0.1),
    ]
    cat = _catalogue(spark, ALBUMS, TRACKS, features)
    got = {r["track_id"]: (r["copies"], r["variants"], r["agree"]) for r in catalog.feature_repeat_report(cat).collect()}
    # Null fields and NaN compare equal between copies; a single copy and a
    # missing track id give no row.
    assert got == {"t1": (2, 1, True), "t2": (3, 2, False), "t3": (2, 1, True), "t4": (2, 1, True)}
