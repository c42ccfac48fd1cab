"""A small hand-built catalogue with answers worked out by hand.

Names, ids and values are made up for the tests. A name listed twice under
one genre, a name without catalogue artist, two artists sharing a name, an
artist without albums and a track without features are all present.
"""

import datetime as dt

import pytest

from riffbase import schemas
from riffbase.plans import catalog, listings, report
from riffbase.sources.tables import Catalog

LISTINGS = [
    ("doom_metal", "ashfall"),
    ("post-metal", "ashfall"),
    ("doom_metal", "brønn"),
    ("doom_metal", "brønn"),
    ("grindcore", "cinder"),
    ("grindcore", "unmatched"),
]
ARTISTS = [("a1", "ashfall"), ("a2", "brønn"), ("a3", "cinder"), ("a4", "cinder")]
ALBUMS = [
    ("b1", "First", dt.date(1999, 1, 1), "a1"),
    ("b2", "Live", dt.date(2005, 6, 1), "a1"),
    ("b3", "Nord", dt.date(2005, 3, 14), "a2"),
    ("b4", "Short", dt.date(2010, 1, 1), "a3"),
]
TRACKS = [
    ("t1", "Ember", 1, False, "b1"),
    ("t2", "Smoke", 2, True, "b1"),
    ("t3", "Ember", 1, False, "b2"),
    ("t4", "Frost", 1, True, "b3"),
    ("t5", "Blast", 1, False, "b4"),
    ("t6", "Gap", 2, False, "b4"),
]
# track_id, energy, danceability, key, mode, tempo, loudness, duration_ms
FEATURES = [
    ("t1", 0.25, 0.25, "C", 1, 80.0, -8.0, 300000),
    ("t2", 0.5, 0.5, "Db", 0, 100.0, -7.0, 240000),
    ("t3", 0.75, 0.75, "C", 1, 90.0, -6.0, 360000),
    ("t4", 0.5, 0.25, "G", 0, 120.0, -6.5, 180000),
    ("t5", 1.0, 0.125, "Db", 1, 200.0, -5.0, 60000),
]


@pytest.fixture(scope="module")
def cat(spark):
    def with_ord(rows):
        return [(*r, i) for i, r in enumerate(rows)]

    feats = [
        (t, e, k, m, 0.5, tempo, d, loud, 0.5, 0.5, 0.5, 0.5, dur, 4)
        for t, e, d, k, m, tempo, loud, dur in FEATURES
    ]
    return Catalog(
        listings=spark.createDataFrame(with_ord(LISTINGS), schemas.BAND_LISTINGS),
        artists=spark.createDataFrame(with_ord(ARTISTS), schemas.ARTIST_CATALOG),
        albums=spark.createDataFrame(with_ord(ALBUMS), schemas.ALBUM_CATALOG),
        tracks=spark.createDataFrame(with_ord(TRACKS), schemas.TRACK_CATALOG),
        features=spark.createDataFrame(feats, schemas.TRACK_FEATURES),
    )


@pytest.fixture(scope="module", params=["expanded", "weighted"])
def gf(request, cat):
    return report.genre_features(cat) if request.param == "expanded" else report.genre_feature_weights(cat)


def test_fact_table_keeps_fan_out(cat):
    rows = report.genre_features(cat).groupBy("genre").count().collect()
    assert {r["genre"]: r["count"] for r in rows} == {"Doom Metal": 5, "Post-Metal": 3, "Grindcore": 1}


def test_explicit_share(gf):
    got = {r["genre"]: r["prop"] for r in report.explicit_share_by_genre(gf, ["Doom Metal", "Post-Metal", "Grindcore"]).collect()}
    assert got == {"Doom Metal": 60.0, "Post-Metal": 33.3}


def test_energy_extremes_keep_ties(gf):
    got = sorted((r["side"], r["genre"], r["en"]) for r in report.energy_extremes(gf).collect())
    assert got == [("least", "Doom Metal", 0.5), ("least", "Post-Metal", 0.5), ("most", "Grindcore", 1.0)]


def test_means_keep_nan_and_all_digits(spark):
    third = 1 / 3
    rows = [("A", 0.5), ("A", float("nan")), ("B", third), ("B", third), ("C", 1e300), ("C", 1.0), ("D", 0.25)]
    means = {r.genre: r.m for r in report._genre_means(spark.createDataFrame(rows, "genre string, energy double"), "energy").collect()}
    assert means["A"] != means["A"]
    assert means["B"] == third and means["C"] == 5e299 and means["D"] == 0.25


def test_danceability_extremes(gf):
    got = sorted((r["side"], r["rank"], r["genre"]) for r in report.danceability_extremes(gf).collect())
    assert got == [
        ("least", 1, "Grindcore"), ("least", 2, "Doom Metal"), ("least", 3, "Post-Metal"),
        ("most", 1, "Post-Metal"), ("most", 2, "Doom Metal"), ("most", 3, "Grindcore"),
    ]


def test_key_shares(gf):
    rows = report.genre_key_shares(gf).where("genre = 'Doom Metal'").collect()
    got = {(r["key"], r["mode"]): (r["num_keys"], r["num_genre"], r["prop"]) for r in rows}
    assert got == {("C", "major"): (2, 5, 0.4), ("G", "minor"): (2, 5, -0.4), ("Db", "minor"): (1, 5, -0.2)}


def test_feature_means_weight_listings(gf):
    got = {r["genre"]: (r["n"], r["energy"], r["danceability"]) for r in report.genre_feature_means(gf).collect()}
    assert got["Doom Metal"] == (5, 0.5, 0.4)
    assert got["Post-Metal"] == (3, 0.5, 0.5)


def test_catalogue_statistics(cat):
    assert catalog.mean_loudness(cat).collect()[0]["loudness"] == -6.0
    s = catalog.catalog_summary(cat).collect()[0]
    assert (s["bands"], s["genres"], s["albums"], s["tracks"], s["years"]) == (4, 3, 4, 6, 0.0)
    assert tuple(catalog.table_counts(cat).collect()[0]) == (4, 4, 6)
    years = {r["year"]: (r["n"], round(r["prop"], 6)) for r in catalog.songs_per_year(cat).collect()}
    assert years == {1999: (2, 0.333333), 2005: (2, 0.333333), 2010: (2, 0.333333)}
    per = {(r["year"], r["explicit"]): r["prop"] for r in catalog.explicit_per_year(cat).collect()}
    assert per == {(1999, False): 0.5, (1999, True): 0.5, (2005, False): 0.5, (2005, True): 0.5, (2010, False): 1.0}
    keys = {(r["year"], r["key"]): r["n"] for r in catalog.keys_per_year(cat).collect()}
    assert keys == {(1999, "C"): 1, (1999, "Db"): -1, (2005, "C"): 1, (2005, "G"): -1, (2010, "Db"): 1}
    pos = {r["track_number"]: (r["energy"], r["key"]) for r in catalog.track_position_profile(cat).collect()}
    assert pos == {1: (0.625, None), 2: (0.5, None)}


def test_first_copies_and_originals(cat):
    songs = sorted((r["track_name"], r["year"]) for r in catalog.unique_song_features(cat).collect())
    assert songs == [("Blast", 2010), ("Ember", 1999), ("Frost", 2005), ("Smoke", 1999)]
    originals = sorted(r["track_id"] for r in catalog.original_releases(cat).collect())
    assert originals == ["t1", "t2", "t4", "t5", "t6"]


def test_listing_counts(cat):
    row = listings.multi_listed_artists(cat.listings).collect()[0]
    assert (row["n"], row["pct"]) == (2, 50.0)
    row = listings.multi_listed_artists(cat.listings, distinct_genres=True).collect()[0]
    assert (row["n"], row["pct"]) == (1, 25.0)
    assert listings.artist_listing_count(cat.listings, "brønn").collect()[0]["n"] == 2
    assert listings.artist_listing_count(cat.listings, "BRØNN").collect()[0]["n"] == 0


def test_density_integrates_to_one(gf):
    rows = report.group_density(gf, "genre", "tempo", rel_min=None, weight="w" if "w" in gf.columns else None).collect()
    by = {}
    for r in rows:
        by.setdefault(r["genre"], []).append((r["i"], r["x"], r["density"]))
    assert set(by) == {"Doom Metal", "Post-Metal"}  # Grindcore has one value: no curve
    for pts in by.values():
        pts.sort()
        dx = pts[1][1] - pts[0][1]
        assert len(pts) == 512
        assert abs(sum(d for _, _, d in pts) * dx - 1.0) < 0.02


def test_extreme_songs(spark, cat):
    extra = cat.features.where("track_id = 't1'")
    extra = extra.replace(80.0, 300.0, ["tempo"]).union(extra.withColumn("energy", extra.energy * float("nan")))
    wider = type(cat)(cat.listings, cat.artists, cat.albums, cat.tracks, cat.features.union(extra))
    rows = report.genre_extreme_songs(wider, ["tempo", "energy"], k=2).where("genre = 'Doom Metal'").collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.rank):
        got.setdefault((r.measure, r.side), []).append((r.track_id, r.value))
    assert got == {
        ("tempo", "low"): [("t1", 80.0), ("t3", 90.0)],
        ("tempo", "high"): [("t1", 300.0), ("t4", 120.0)],
        ("energy", "low"): [("t1", 0.25), ("t2", 0.5)],
        ("energy", "high"): [("t3", 0.75), ("t2", 0.5)],
    }
    with pytest.raises(ValueError, match="unknown measures"):
        report.genre_extreme_songs(cat, ["loud"])


def test_only_leading_songs_are_sorted_for_the_extremes(spark):
    songs = [(f"t{i:03}", "song", "band", ["Doom Metal", "Grindcore"], float(i // 2), float(i // 2)) for i in range(400)]
    table = spark.createDataFrame(songs, "track_id string, track_name string, artist_name string, genres array<string>, low_tempo double, high_tempo double").coalesce(1)
    rows = report._leading_songs(table, [("tempo", "low"), ("tempo", "high")], 3).collect()
    found = {}
    for r in rows:
        found.setdefault((r.genre, r.side), []).append((r.track_id, r.value))
    low, high = [("t000", 0.0), ("t001", 0.0), ("t002", 1.0)], [("t398", 199.0), ("t399", 199.0), ("t396", 198.0)]
    assert found == {(g, side): want for g in ("Doom Metal", "Grindcore") for side, want in (("low", low), ("high", high))}
