"""Accepting and flattening landed catalogue API answers.

The landed table has one row per attempt of a request. ``accepted_responses``
keeps, per (endpoint, request_key), the 2xx row with the lowest attempt, then
earliest arrival, then smallest body; this is a ``min`` over a struct, so it is
combined map-side and a request retried many times costs no more than one row
per partition.

Bodies are decoded with ``from_json`` and a declared schema naming only the
fields that are read; the arrays are flattened with ``posexplode`` so each
element keeps its 1-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffbase import schemas
from riffbase.functions.expressions import complete_release_date

BODY_SCHEMAS = {
    "search": schemas.SEARCH_BODY,
    "artist_albums": schemas.ALBUMS_BODY,
    "album_tracks": schemas.ALBUM_TRACKS_BODY,
    "features": schemas.FEATURES_BODY,
    "analysis": schemas.ANALYSIS_BODY,
}

# The main array of each endpoint's answer, as a JSON path.
MAIN_ARRAY = {
    "search": "$.artists.items",
    "artist_albums": "$.items",
    "album_tracks": "$.albums",
    "features": "$.audio_features",
    "analysis": "$.segments",
}


def accepted_responses(responses: DataFrame) -> DataFrame:
    """One accepted answer per (endpoint, request_key) that has a 2xx row."""
    ok = responses.where(F.col("status").between(200, 299))
    best = ok.groupBy("endpoint", "request_key").agg(
        F.min(F.struct("attempt", "received_at", "body")).alias("_b")
    )
    return best.select("endpoint", "request_key", "_b.attempt", "_b.received_at", "_b.body")


def whole_json(body: str) -> Column:
    """Whether a text is one valid JSON document from end to end.

    A JSON reader stops after the first document, so text behind it would pass. Here the
    text becomes a field of an outer object, and a field after it must still be found.
    A field that an object repeats is valid JSON.
    """
    outer = F.concat(F.lit('{"answer":'), F.col(body), F.lit(',"answer_ended":true}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.from_json(outer, "answer_ended boolean", strict)["answer_ended"], F.lit(False))


def valid_bodies(accepted: DataFrame) -> DataFrame:
    """``accepted`` as it is; the job fails, naming the endpoint and request key,
    on a body that is not valid JSON. The check is a filter, so that no query can
    leave it out with an unused column. A null body has no document to check."""
    message = F.concat(
        F.lit("accepted answer is not valid JSON: endpoint="), F.col("endpoint"), F.lit(" request_key="), F.col("request_key")
    )
    broken = F.col("body").isNotNull() & ~whole_json("body")
    return accepted.where(F.when(broken, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def accepted_of(accepted: DataFrame, endpoint: str) -> DataFrame:
    """Accepted answers of one endpoint, decoded with that endpoint's schema."""
    rows = valid_bodies(accepted.where(F.col("endpoint") == endpoint))
    return rows.select("request_key", F.from_json("body", BODY_SCHEMAS[endpoint]).alias("j"))


def response_bodies(accepted: DataFrame) -> DataFrame:
    """Length of each accepted answer's main array; the job fails, naming the
    endpoint and request key, on a body that is not valid JSON. A missing
    (null) body has no document to parse and gives a null length."""
    length = None
    for endpoint, path in MAIN_ARRAY.items():
        size = F.json_array_length(F.get_json_object("body", path))
        is_endpoint = F.col("endpoint") == endpoint
        length = F.when(is_endpoint, size) if length is None else length.when(is_endpoint, size)
    return valid_bodies(accepted).select("endpoint", "request_key", length.cast("int").alias("items"))


def search_candidates(accepted: DataFrame) -> DataFrame:
    """Hits of the accepted search answers in rank order, with the genres of each."""
    rows = accepted_of(accepted, "search")
    hits = rows.select("request_key", F.posexplode("j.artists.items").alias("p", "h"))
    return hits.select(
        "request_key",
        (F.col("p") + 1).cast("int").alias("rank"),
        F.col("h.id").alias("artist_id"),
        F.col("h.name").alias("name"),
        F.col("h.genres").alias("genres"),
    )


def search_hits(accepted: DataFrame) -> DataFrame:
    return search_candidates(accepted).drop("genres")


def album_items(accepted: DataFrame) -> DataFrame:
    """Album items tagged with the requested artist id; an answer without
    items gives one row that is null except for the artist id."""
    rows = accepted_of(accepted, "artist_albums")
    items = rows.select("request_key", F.posexplode_outer("j.items").alias("p", "a"))
    return items.select(
        F.col("request_key").alias("artist_id"),
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("a.id").alias("album_id"),
        F.col("a.name").alias("album_name"),
        F.col("a.release_date").alias("release_date"),
        F.col("a.release_date_precision").alias("release_date_precision"),
    )


def album_track_items(accepted: DataFrame) -> DataFrame:
    rows = accepted_of(accepted, "album_tracks")
    albums = rows.select("request_key", F.posexplode("j.albums").alias("ap", "al")).where(F.col("al").isNotNull())
    tracks = albums.select(
        "request_key", "ap", F.col("al.id").alias("album_id"), F.posexplode("al.tracks.items").alias("tp", "t")
    )
    return tracks.select(
        "request_key",
        (F.col("ap") + 1).cast("int").alias("album_pos"),
        "album_id",
        (F.col("tp") + 1).cast("int").alias("track_pos"),
        F.col("t.id").alias("track_id"),
        F.col("t.name").alias("track_name"),
        F.col("t.track_number").alias("track_number"),
        F.col("t.explicit").alias("explicit"),
    )


def feature_items(accepted: DataFrame) -> DataFrame:
    """Feature array elements as fourteen columns; a null element gives a row
    of nulls, to be dropped by cleaning."""
    rows = accepted_of(accepted, "features")
    items = rows.select("request_key", F.posexplode("j.audio_features").alias("p", "f"))
    return items.select(
        "request_key",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("f.id").alias("track_id"),
        *[F.col(f"f.{c}").alias(c) for c in schemas.FEATURE_COLUMNS],
    )


def timbre_matrix(accepted: DataFrame, width: int = 12) -> DataFrame:
    """One row per audio segment with its first ``width`` timbre numbers."""
    rows = accepted_of(accepted, "analysis")
    segs = rows.select("request_key", F.posexplode("j.segments").alias("p", "s"))
    return segs.select(
        F.col("request_key").alias("track_id"),
        (F.col("p") + 1).cast("int").alias("segment"),
        *[F.try_element_at(F.col("s.timbre"), F.lit(i + 1)).alias(f"v{i + 1}") for i in range(width)],
    )


def release_date_completion(items: DataFrame) -> DataFrame:
    rows = items.where(F.col("album_id").isNotNull())
    return rows.select(
        "artist_id",
        "pos",
        "album_id",
        "release_date",
        "release_date_precision",
        complete_release_date("release_date", "release_date_precision").alias("date"),
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    return responses.groupBy("endpoint", "status", "attempt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("request_key").alias("n_requests"),
        F.count_if(F.col("body").isNull()).alias("n_null_body"),
    )


# Reference SQL (DuckDB) stating what the answer queries return, over a view
# named api_responses; tests compare the jobs with these.

ACCEPTED_RESPONSES_SQL = """
select endpoint, request_key, s.attempt, s.received_at, s.body
from (select endpoint, request_key, min(struct_pack(attempt := attempt, received_at := received_at, body := body)) as s
      from api_responses where status between 200 and 299 group by endpoint, request_key)
"""

RESPONSE_STATUS_SUMMARY_SQL = """
select endpoint, status, attempt, count(*) as n_rows, count(distinct request_key) as n_requests,
       count(*) filter (where body is null) as n_null_body
from api_responses group by endpoint, status, attempt
"""

SEARCH_HITS_SQL = f"""
with a as ({ACCEPTED_RESPONSES_SQL}),
s as (select request_key,
             from_json(json_extract(body, '$.artists.items'), '[{{"id": "VARCHAR", "name": "VARCHAR"}}]') as items
      from a where endpoint = 'search'),
e as (select request_key, items, unnest(generate_series(1, len(items))) as rank from s where items is not null)
select request_key, cast(rank as int) as rank, items[rank].id as artist_id, items[rank].name as name from e
"""

TIMBRE_MATRIX_SQL = f"""
with a as ({ACCEPTED_RESPONSES_SQL}),
s as (select request_key, from_json(json_extract(body, '$.segments'), '[{{"timbre": "DOUBLE[]"}}]') as segs
      from a where endpoint = 'analysis'),
e as (select request_key, segs, unnest(generate_series(1, len(segs))) as seg from s where segs is not null)
select request_key as track_id, cast(seg as int) as segment,
       segs[seg].timbre[1] as v1, segs[seg].timbre[2] as v2, segs[seg].timbre[3] as v3,
       segs[seg].timbre[4] as v4, segs[seg].timbre[5] as v5, segs[seg].timbre[6] as v6,
       segs[seg].timbre[7] as v7, segs[seg].timbre[8] as v8, segs[seg].timbre[9] as v9,
       segs[seg].timbre[10] as v10, segs[seg].timbre[11] as v11, segs[seg].timbre[12] as v12
from e
"""
