"""Each query against the DuckDB SQL that states its result, on the sf0.01 tables."""

import os

import pytest

from riffbase import jobs
from riffbase.operators import payloads
from riffbase.plans import catalog, listings, quality, report
from tests.compare import duckdb_rows, same_rows

CASES = {
    "dated_tracks": (jobs.dated_tracks, catalog.DATED_TRACKS_SQL),
    "unique_song_features": (jobs.unique_song_features, catalog.UNIQUE_SONG_FEATURES_SQL),
    "original_releases": (jobs.original_releases, catalog.ORIGINAL_RELEASES_SQL),
    "catalog_summary": (jobs.catalog_summary, catalog.CATALOG_SUMMARY_SQL),
    "table_counts": (jobs.table_counts, catalog.TABLE_COUNTS_SQL),
    "mean_loudness": (jobs.mean_loudness, catalog.MEAN_LOUDNESS_SQL),
    "songs_per_year": (jobs.songs_per_year, catalog.SONGS_PER_YEAR_SQL),
    "explicit_per_year": (jobs.explicit_per_year, catalog.EXPLICIT_PER_YEAR_SQL),
    "keys_per_year": (jobs.keys_per_year, catalog.KEYS_PER_YEAR_SQL),
    "track_position_profile": (jobs.track_position_profile, catalog.TRACK_POSITION_PROFILE_SQL),
    "feature_means_per_year": (jobs.feature_means_per_year, catalog.FEATURE_MEANS_PER_YEAR_SQL),
    "key_mode_counts": (jobs.key_mode_counts, catalog.KEY_MODE_COUNTS_SQL),
    "artist_catalog_depth": (jobs.artist_catalog_depth, catalog.ARTIST_CATALOG_DEPTH_SQL),
    "artist_namesakes": (jobs.artist_namesakes, catalog.ARTIST_NAMESAKES_SQL),
    "album_track_coverage": (jobs.album_track_coverage, catalog.ALBUM_TRACK_COVERAGE_SQL),
    "feature_repeat_report": (jobs.feature_repeat_report, catalog.FEATURE_REPEAT_REPORT_SQL),
    "catalog_integrity_check": (jobs.catalog_integrity_check, quality.CATALOG_INTEGRITY_CHECK_SQL),
    "listings_per_genre": (jobs.listings_per_genre, listings.LISTINGS_PER_GENRE_SQL),
    "distinct_listings": (jobs.distinct_listings, listings.DISTINCT_LISTINGS_SQL),
    "first_listing_per_name": (jobs.first_listing_per_name, listings.FIRST_LISTING_PER_NAME_SQL),
    "multi_listed_artists": (jobs.multi_listed_artists, listings.MULTI_LISTED_ARTISTS_SQL),
    "artist_listing_count": (jobs.artist_listing_count, listings.ARTIST_LISTING_COUNT_SQL),
    "listing_match_rate": (jobs.listing_match_rate, listings.LISTING_MATCH_RATE_SQL),
    "suspect_listing_names": (jobs.suspect_listing_names, listings.SUSPECT_LISTING_NAMES_SQL),
    "genre_overlap": (jobs.genre_overlap, listings.GENRE_OVERLAP_SQL),
    "genre_display_names": (jobs.genre_display_names, listings.GENRE_DISPLAY_NAMES_SQL),
    "genre_features": (jobs.genre_features, report.GENRE_FEATURES_SQL),
    "explicit_share_by_genre": (jobs.explicit_share_by_genre, report.EXPLICIT_SHARE_BY_GENRE_SQL),
    "energy_extremes": (jobs.energy_extremes, report.ENERGY_EXTREMES_SQL),
    "danceability_extremes": (jobs.danceability_extremes, report.DANCEABILITY_EXTREMES_SQL),
    "genre_extreme_songs": (jobs.genre_extreme_songs, report.GENRE_EXTREME_SONGS_SQL),
    "genre_key_shares": (jobs.genre_key_shares, report.GENRE_KEY_SHARES_SQL),
    "genre_key_profile": (jobs.genre_key_profile, report.GENRE_KEY_PROFILE_SQL),
    "genre_feature_means": (jobs.genre_feature_means, report.GENRE_FEATURE_MEANS_SQL),
    "genre_year_means": (jobs.genre_year_means, report.GENRE_YEAR_MEANS_SQL),
    "accepted_responses": (jobs.accepted_responses, payloads.ACCEPTED_RESPONSES_SQL),
    "response_status_summary": (jobs.response_status_summary, payloads.RESPONSE_STATUS_SUMMARY_SQL),
    "search_hits": (jobs.search_hits, payloads.SEARCH_HITS_SQL),
    "timbre_matrix": (jobs.timbre_matrix, payloads.TIMBRE_MATRIX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, sf001).collect()]
    want = duckdb_rows(sf001, sql)
    problem = same_rows(got, want)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    """The same on the small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duckdb_rows(folder, sql)
    problem = same_rows(got, want)
    assert problem is None, f"{name}: {problem}"


def test_density_matches_reference_sql(spark, sf001):
    got = [tuple(r) for r in jobs.feature_density_by_genre(spark, sf001).collect()]
    want = duckdb_rows(sf001, report.FEATURE_DENSITY_BY_GENRE_SQL)
    assert {(g, i) for g, i, _, _ in got} == {(g, i) for g, i, _, _ in want}
    peak = max(d for *_, d in want)
    w = {(g, i): (x, d) for g, i, x, d in want}
    for g, i, x, d in got:
        wx, wd = w[(g, i)]
        assert abs(x - wx) <= 1e-9 * max(1.0, abs(wx))
        assert abs(d - wd) <= max(0.01 * abs(wd), 1e-4 * peak)


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = {r["genre"]: r for r in jobs.approx_genre_quartiles(spark, sf001).collect()}
    values = duckdb_rows(
        sf001, f"with gf as ({report.GENRE_FEATURES_SQL}) select genre, list(tempo order by tempo) from gf group by genre"
    )
    for genre, sorted_values in values:
        n = len(sorted_values)
        row = got[genre]
        assert row["n"] == n
        for q, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            ranks = [k + 1 for k, v in enumerate(sorted_values) if v == row[q]]
            assert ranks, f"{genre} {q} is not one of its values"
            assert min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_summary_within_two_percent(spark, data_root, scale):
    """The sketched counts stay within 2% of the exact distinct counts; years is exact."""
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = jobs.approx_catalog_summary(spark, folder).collect()
    (want,) = duckdb_rows(folder, catalog.CATALOG_SUMMARY_SQL)
    assert len(got) == 1
    row = tuple(got[0])
    for name, g, w in zip(["bands", "genres", "albums", "tracks"], row[:4], want[:4]):
        assert abs(g - w) <= 0.02 * w, f"{name}: {g} vs exact {w}"
    assert same_rows([row[4:]], [want[4:]]) is None
