"""Broken answers, untidy markup and tables saved as folders. All input is made up."""

import pytest
from pyspark.errors import PySparkException

from riffbase import schemas
from riffbase.operators.html import parse_page
from riffbase.operators.payloads import accepted_responses, response_bodies, search_hits
from riffbase.plans.listings import listings_per_genre, multi_listed_artists
from riffbase.sources.tables import load_table, save_table
from riffbase.streaming import jobs as streams


def test_a_broken_answer_fails_by_name(spark):
    rows = [("search", "good", 1, 200, '{"artists":{"items":[]}}'), ("search", "bad", 1, 200, '{"artists":'), ("search", "none", 1, 200, None)]
    landed = spark.createDataFrame(rows, "endpoint string, request_key string, attempt int, status int, body string").selectExpr("*", "timestamp'2023-02-01' as received_at")
    for job in (response_bodies, search_hits):
        with pytest.raises(PySparkException, match="endpoint=search request_key=bad"):
            job(accepted_responses(landed)).count()
    assert response_bodies(accepted_responses(landed.where("request_key <> 'bad'"))).count() == 2


@pytest.mark.parametrize(
    "body, items",
    [
        ('{"artists":{"items":[{"id":"1"},{"id":"2"}]}}', 2),
        (' {"a":1,"a":2,"artists":{"items":[{"id":"1","id":"2"}]}} \n', 1),
        ('{"artists":{"items":[{"id":"1","name":"a \\"] } b"}]}}', 1),
        ('{"artists":{"items":[]}}', 0),
        ('{"artists":{}}', None),
        ("[]", None),
        ('{"artists":{"items":[1]}} trailing', "broken"),
        ('{"artists":{"items":[1]}}]', "broken"),
        ('{"artists":{"items":[1]}}}', "broken"),
        ('{"artists":{"items":[1]}},{}', "broken"),
        ("{'artists':1}", "broken"),
        ("<html></html>", "broken"),
        ("", "broken"),
    ],
)
def test_an_answer_is_one_whole_document(spark, body, items):
    landed = spark.createDataFrame([("search", "k", 1, 200, body)], "endpoint string, request_key string, attempt int, status int, body string")
    accepted = accepted_responses(landed.selectExpr("*", "timestamp'2023-02-01' as received_at"))
    if items == "broken":
        for job in (response_bodies, search_hits):
            with pytest.raises(PySparkException, match="request_key=k"):
                job(accepted).collect()
    else:
        assert response_bodies(accepted).first()["items"] == items
        assert search_hits(accepted).count() == (items or 0)


def test_stray_end_tags_and_spans_keep_the_table():
    html = """<div><table class="wikitable"><tr><th>Band</th><th>From</th></tr>
    <tr><td>One</div></td><td rowspan="2">Here</td></tr><tr><td>Two</td></tr><tr><td colspan="2">Three</td></tr></table></div>"""
    cells = [(c["row_no"], c["col_no"], c["text"]) for c in parse_page(html, ["cell"])]
    assert cells == [(1, 1, "One"), (1, 2, "Here"), (2, 1, "Two"), (2, 2, "Here"), (3, 1, "Three"), (3, 2, "Three")]


def test_streams_read_saved_tables_and_refuse_none(spark, sf001, tmp_path):
    listings = load_table(spark, sf001, "band_listings")
    source, root = str(tmp_path / "in"), str(tmp_path / "table")
    with pytest.raises(PySparkException):
        streams.genre_listing_counts_stream(spark, source, root, str(tmp_path / "checkpoint"))
    save_table(listings.repartition(3), source, "band_listings")
    for _ in range(2):  # a restart changes nothing
        streams.genre_listing_counts_stream(spark, source, root, str(tmp_path / "checkpoint")).awaitTermination()
    got = {tuple(r) for r in streams.genre_listing_counts(spark, root).collect()}
    assert got == {tuple(r) for r in listings_per_genre(listings).select("genre", "n", "names").collect()}


def test_an_empty_listing_table_has_a_row(spark):
    none = spark.createDataFrame([], schemas.STORED_TABLES["band_listings"])
    assert [tuple(r) for r in multi_listed_artists(none).collect()] == [(0, None)]
