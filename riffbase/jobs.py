"""Every job as a function of ``(spark, folder)``.

``folder`` holds the landed and stored tables as ``<name>.parquet``. Jobs that
save tables write them to a fresh folder, publish it when all are complete (see
:mod:`riffbase.session`) and return the saved copy, so what a caller reads is
exactly what was written. :func:`saved_table` reads what a job published last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from riffbase.operators import payloads
from riffbase.plans import catalog, changes, ingest, listings, quality, refresh, report, scrape, sound
from riffbase.session import current_folder, materialise, output_root, publish
from riffbase.sources.tables import Catalog, load_catalog, load_table, read_saved, save_table
from riffbase.streaming import jobs as streams


def _published(spark: SparkSession, job: str, save: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``save`` on a fresh folder and publish the tables it wrote there."""
    out = f"{output_root(spark, job)}/{uuid.uuid4().hex}"
    result = save(out)
    publish(spark, job, out)
    return result


def _saved(spark: SparkSession, job: str, df: DataFrame, name: str) -> DataFrame:
    def save(out: str) -> DataFrame:
        save_table(df, out, name)
        return read_saved(spark, out, name)

    return _published(spark, job, save)


def saved_table(spark: SparkSession, job: str, name: str) -> DataFrame:
    """A table as the last complete run of ``job`` saved it."""
    return read_saved(spark, current_folder(spark, job), name)


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise an ingest stage in the checkpoint folder, so later stages
    do not recompute it."""
    return materialise(df)


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "band_listings")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.accepted_responses(load_table(spark, folder, "api_responses"))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "wiki_pages")


# Report -----------------------------------------------------------------


def genre_features(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "genre_features", report.genre_features(load_catalog(spark, folder)), "genre_features")


def _gf(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table in its weighted form, for the report statistics."""
    return report.genre_feature_weights(load_catalog(spark, folder))


def explicit_share_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return report.explicit_share_by_genre(_gf(spark, folder))


def energy_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return report.energy_extremes(_gf(spark, folder))


def danceability_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return report.danceability_extremes(_gf(spark, folder))


def genre_extreme_songs(spark: SparkSession, folder: str) -> DataFrame:
    return report.genre_extreme_songs(load_catalog(spark, folder))


def genre_key_shares(spark: SparkSession, folder: str) -> DataFrame:
    return report.genre_key_shares(_gf(spark, folder))


def genre_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return report.genre_key_profile(_gf(spark, folder))


def genre_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    return report.genre_feature_means(_gf(spark, folder))


def genre_year_means(spark: SparkSession, folder: str) -> DataFrame:
    return report.genre_year_means(_gf(spark, folder))


def tempo_density_by_album(spark: SparkSession, folder: str) -> DataFrame:
    """Album tempo curves for the most listed catalogued artist name."""
    cat = load_catalog(spark, folder)
    artist = report.most_listed_artist(cat)
    return report.tempo_density_by_album(report.genre_feature_weights(cat), artist or "")


def danceability_density(spark: SparkSession, folder: str) -> DataFrame:
    return report.danceability_density(_gf(spark, folder))


def feature_density_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return report.feature_density_by_genre(_gf(spark, folder), "tempo")


def approx_genre_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return report.approx_genre_quartiles(_gf(spark, folder))


def related_artists(spark: SparkSession, folder: str) -> DataFrame:
    return sound.related_artists(load_catalog(spark, folder))


def genre_by_sound(spark: SparkSession, folder: str) -> DataFrame:
    return sound.genre_by_sound(load_catalog(spark, folder))


def sound_groups(spark: SparkSession, folder: str) -> DataFrame:
    """As many groups of tracks as there are listed genres."""
    genres = _listings(spark, folder).select("genre").distinct().count()
    return sound.sound_groups(load_table(spark, folder, "track_features"), genres)


def genre_samplers(spark: SparkSession, folder: str) -> DataFrame:
    return sound.genre_samplers(load_catalog(spark, folder))


def sound_variance_levels(spark: SparkSession, folder: str) -> DataFrame:
    return sound.sound_variance_levels(load_catalog(spark, folder))


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "report_refresh", lambda out: refresh.report_refresh(load_catalog(spark, folder), out))


# Catalogue ----------------------------------------------------------------


def dated_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.dated_tracks(load_catalog(spark, folder))


def unique_song_features(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.unique_song_features(load_catalog(spark, folder))


def original_releases(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.original_releases(load_catalog(spark, folder))


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_summary(load_catalog(spark, folder))


def approx_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.approx_catalog_summary(load_catalog(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.table_counts(load_catalog(spark, folder))


def mean_loudness(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.mean_loudness(load_catalog(spark, folder))


def songs_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.songs_per_year(load_catalog(spark, folder))


def explicit_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.explicit_per_year(load_catalog(spark, folder))


def keys_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.keys_per_year(load_catalog(spark, folder))


def track_position_profile(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.track_position_profile(load_catalog(spark, folder))


def feature_means_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.feature_means_per_year(load_catalog(spark, folder))


def key_mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.key_mode_counts(load_catalog(spark, folder))


def artist_catalog_depth(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.artist_catalog_depth(load_catalog(spark, folder))


def artist_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.artist_namesakes(load_catalog(spark, folder))


def album_track_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.album_track_coverage(load_catalog(spark, folder))


def feature_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.feature_repeat_report(load_catalog(spark, folder))


def catalog_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalog_integrity_check(load_catalog(spark, folder, strict=True))


# Listings -----------------------------------------------------------------


def listings_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listings_per_genre(_listings(spark, folder))


def genre_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return listings.genre_overlap(_listings(spark, folder))


def distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    return listings.distinct_listings(_listings(spark, folder))


def first_listing_per_name(spark: SparkSession, folder: str) -> DataFrame:
    return listings.first_listing_per_name(_listings(spark, folder))


def multi_listed_artists(spark: SparkSession, folder: str) -> DataFrame:
    return listings.multi_listed_artists(_listings(spark, folder))


def artist_listing_count(spark: SparkSession, folder: str) -> DataFrame:
    return listings.artist_listing_count(_listings(spark, folder))


def listing_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_name_variants(_listings(spark, folder))


def genre_display_names(spark: SparkSession, folder: str) -> DataFrame:
    return listings.genre_display_names(_listings(spark, folder))


def listing_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_match_rate(_listings(spark, folder), load_table(spark, folder, "artist_catalog"))


def suspect_listing_names(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "suspect_listing_names", listings.suspect_listing_names(_listings(spark, folder)), "suspect_listings")


def _stream_root(spark: SparkSession, job: str, folder: str) -> str:
    """The fixed place of a stream's table and checkpoint, one for each source folder."""
    return f"{output_root(spark, job)}/{sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def stream_genre_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Take in what has landed since the last call and return the table as it is now."""
    root = _stream_root(spark, "stream_genre_listing_counts", folder)
    streams.genre_listing_counts_stream(spark, folder, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streams.genre_listing_counts(spark, f"{root}/table")


# Ingest -------------------------------------------------------------------


def accepted_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _accepted(spark, folder)


def response_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.response_bodies(_accepted(spark, folder))


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.search_hits(_accepted(spark, folder))


def album_items(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.album_items(_accepted(spark, folder))


def album_track_items(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.album_track_items(_accepted(spark, folder))


def feature_items(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.feature_items(_accepted(spark, folder))


def timbre_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.timbre_matrix(_accepted(spark, folder))


def release_date_completion(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.release_date_completion(payloads.album_items(_accepted(spark, folder)))


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.response_status_summary(load_table(spark, folder, "api_responses"))


def search_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.search_worklist(_listings(spark, folder))


def _artists(spark: SparkSession, folder: str) -> DataFrame:
    return _cut(spark, ingest.artist_resolution(_listings(spark, folder), _accepted(spark, folder)))


def artist_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "artist_resolution", _artists(spark, folder), "artists")


def artist_disambiguation(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.artist_disambiguation(_listings(spark, folder), _accepted(spark, folder))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The landed answers against the saved artists and albums."""
    artists, cat = _artists(spark, folder), load_catalog(spark, folder)
    return changes.catalog_changes(artists, ingest.album_ingest(artists, _accepted(spark, folder)), cat.artists, cat.albums)


def missed_artists(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.missed_artists(_listings(spark, folder), _artists(spark, folder), _accepted(spark, folder))


def catalog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge what the landed answers hold with the saved catalogue; the merged tables become
    current together when all are written."""
    accepted, artists = _accepted(spark, folder), _artists(spark, folder)
    albums = _cut(spark, ingest.album_ingest(artists, accepted))
    tracks = _cut(spark, ingest.track_ingest(albums, accepted))
    features = _cut(spark, ingest.audio_feature_ingest(tracks, accepted))
    new = Catalog(_listings(spark, folder), artists, albums, tracks, features)
    return _published(spark, "catalog_merge", lambda out: changes.catalog_merge(new, load_catalog(spark, folder), out))


def album_request_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.album_request_worklist(_artists(spark, folder))


def _albums(spark: SparkSession, folder: str) -> DataFrame:
    return _cut(spark, ingest.album_ingest(_artists(spark, folder), _accepted(spark, folder)))


def album_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "album_ingest", _albums(spark, folder), "albums")


def track_batch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.track_batch_worklist(_albums(spark, folder))


def _tracks_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.track_ingest_ordered(_albums(spark, folder), _accepted(spark, folder))


def track_ingest(spark: SparkSession, folder: str) -> DataFrame:
    tracks = ingest.track_ingest(_albums(spark, folder), _accepted(spark, folder))
    return _saved(spark, "track_ingest", tracks, "tracks")


def feature_batch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.feature_batch_worklist(_tracks_ordered(spark, folder))


def audio_feature_ingest(spark: SparkSession, folder: str) -> DataFrame:
    accepted = _accepted(spark, folder)
    tracks = ingest.track_ingest(_albums(spark, folder), accepted)
    return _saved(spark, "audio_feature_ingest", ingest.audio_feature_ingest(tracks, accepted), "audio_features")


def analysis_request_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.analysis_request_worklist(ingest.track_ingest(_albums(spark, folder), _accepted(spark, folder)))


def _crawl_stages(spark: SparkSession, folder: str):
    lst = _listings(spark, folder)
    responses = load_table(spark, folder, "api_responses")
    accepted = payloads.accepted_responses(responses)
    artists = _cut(spark, ingest.artist_resolution(lst, accepted))
    albums = _cut(spark, ingest.album_ingest(artists, accepted))
    tracks = _cut(spark, ingest.track_ingest(albums, accepted))
    return responses, ingest.search_worklist(lst), artists, albums, tracks


def resume_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resume_worklist(*_crawl_stages(spark, folder))


def crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    responses, names, artists, albums, tracks = _crawl_stages(spark, folder)
    open_units = ingest.resume_worklist(responses, names, artists, albums, tracks)
    return ingest.crawl_progress(open_units, names, artists, albums, tracks)


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    responses = load_table(spark, folder, "api_responses")
    return _published(spark, "catalog_refresh", lambda out: refresh.catalog_refresh(_listings(spark, folder), responses, out))


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all saved tables and the report from landed data alone. They become current
    together, under ``saved_table(spark, "full_rebuild", <name>)``, when the last one is written."""
    responses = load_table(spark, folder, "api_responses")
    return _published(spark, "full_rebuild", lambda out: refresh.full_rebuild(_pages(spark, folder), responses, out))


def stream_accepted_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Take in what has landed since the last call and return the table as it is now."""
    root = _stream_root(spark, "stream_accepted_responses", folder)
    streams.accepted_responses_stream(spark, folder, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streams.accepted_table(spark, f"{root}/table")


# Scrape -------------------------------------------------------------------


def list_item_links(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.list_item_links(_pages(spark, folder))


def page_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.page_layouts(_pages(spark, folder))


def page_layout_choice(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.page_layout_choice(_pages(spark, folder))


def wikitable_cells(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.wikitable_cells(_pages(spark, folder))


def wikitable_names(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.wikitable_names(_pages(spark, folder))


def multicol_link_titles(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.multicol_link_titles(_pages(spark, folder))


def div_col_link_titles(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.div_col_link_titles(_pages(spark, folder))


def genre_list_urls(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.genre_list_urls(_pages(spark, folder))


def genre_labels(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.genre_labels(scrape.genre_list_urls(_pages(spark, folder)))


def band_name_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape all list pages, write the listing and genre label tables, and
    return the listings as written (without their ord)."""
    pages = _pages(spark, folder)
    urls = scrape.genre_list_urls(pages)

    def save(out: str) -> DataFrame:
        save_table(scrape.band_name_scrape(pages, urls), out, "band_names")
        save_table(scrape.genre_labels(urls), out, "genres")
        return read_saved(spark, out, "band_names").select("genre", "artist_name")

    return _published(spark, "band_name_scrape", save)


def plain_list_names(spark: SparkSession, folder: str) -> DataFrame:
    pages = _pages(spark, folder)
    return scrape.plain_list_names(pages, scrape.genre_list_urls(pages))
