"""Listing queries against plain-Python versions over rows built here.

Band names are made up for the tests.
"""

from collections import defaultdict

from riffbase import jobs, schemas
from riffbase.plans import listings

ROWS = [
    ("black_metal", "cinder"),
    ("black_metal", "Cinder"),
    ("doom_metal", "cinder "),
    ("doom_metal", " cinder"),
    ("doom_metal", "ashfall"),
    ("post-metal", "ashfall"),
    ("post-metal", None),
    ("post-metal", ""),
    ("grindcore", "brønn"),
    ("grindcore", "BRØNN"),
]


def frame(spark):
    return spark.createDataFrame([(g, n, i) for i, (g, n) in enumerate(ROWS)], schemas.BAND_LISTINGS)


def test_name_variants_match_brute_force(spark):
    got = {r["name_key"]: (r["variants"], r["listings"], r["first_name"]) for r in listings.listing_name_variants(frame(spark)).collect()}
    groups = defaultdict(list)
    for i, (_, n) in enumerate(ROWS):
        if n is not None:
            groups[n.strip().lower()].append((i, n))
    want = {k: (len({n for _, n in v}), len(v), min(v)[1]) for k, v in groups.items() if len({n for _, n in v}) >= 2}
    assert got == want
    assert got["cinder"] == (4, 4, "cinder")


def test_suspect_names(spark):
    got = sorted((r["ord"], r["reason"]) for r in listings.suspect_listing_names(frame(spark)).collect())
    assert got == [(2, "untrimmed"), (3, "untrimmed"), (6, "null"), (7, "empty")]


def test_multi_listed_counts_null_and_empty_as_names(spark):
    row = listings.multi_listed_artists(frame(spark)).collect()[0]
    # Names: cinder, Cinder, 'cinder ', nbsp+cinder, ashfall, null, '', brønn, BRØNN -> 9; ashfall twice.
    assert (row["n"], row["pct"]) == (1, 11.0)
    row = listings.multi_listed_artists(frame(spark), distinct_genres=True).collect()[0]
    assert (row["n"], row["pct"]) == (1, 11.0)


def test_crawl_progress_adds_up(spark, sf001):
    progress = {r["endpoint"]: r for r in jobs.crawl_progress(spark, sf001).collect()}
    open_units = defaultdict(int)
    for r in jobs.resume_worklist(spark, sf001).collect():
        open_units[r["endpoint"]] += 1
    for endpoint, r in progress.items():
        assert r["done"] + r["retry"] + r["exhausted"] == r["units"]
        assert r["retry"] + r["exhausted"] == open_units[endpoint]
