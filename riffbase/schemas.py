"""Fixed schemas of the landed, stored and decoded tables.

Every table is read with its declared schema instead of an inferred one, so a
changed upstream file shows up as an error rather than as silently retyped
columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed list pages, one row per fetch.
WIKI_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Landed catalogue API answers, one row per attempt.
API_RESPONSES = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BAND_LISTINGS = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("ord", T.LongType()),
    ]
)

ARTIST_CATALOG = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("ord", T.LongType()),
    ]
)

ALBUM_CATALOG = T.StructType(
    [
        T.StructField("album_id", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("ord", T.LongType()),
    ]
)

TRACK_CATALOG = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_number", T.IntegerType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("ord", T.LongType()),
    ]
)

# The numeric audio measures, in the order the feature tables carry them.
FEATURE_MEASURES = [
    "energy",
    "valence",
    "tempo",
    "danceability",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
]

# The thirteen feature columns after track_id, in stored order.
FEATURE_COLUMNS = [
    "energy",
    "key",
    "mode",
    "valence",
    "tempo",
    "danceability",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "duration_ms",
    "time_signature",
]

_FEATURE_TYPES = {
    "key": T.StringType(),
    "mode": T.IntegerType(),
    "duration_ms": T.LongType(),
    "time_signature": T.IntegerType(),
}

TRACK_FEATURES = T.StructType(
    [T.StructField("track_id", T.StringType())]
    + [T.StructField(c, _FEATURE_TYPES.get(c, T.DoubleType())) for c in FEATURE_COLUMNS]
)

STORED_TABLES = {
    "wiki_pages": WIKI_PAGES,
    "api_responses": API_RESPONSES,
    "band_listings": BAND_LISTINGS,
    "artist_catalog": ARTIST_CATALOG,
    "album_catalog": ALBUM_CATALOG,
    "track_catalog": TRACK_CATALOG,
    "track_features": TRACK_FEATURES,
}

# Decoded answer bodies. Only the fields the jobs read are declared, so the
# JSON reader skips the rest of each document.
SEARCH_BODY = T.StructType(
    [
        T.StructField(
            "artists",
            T.StructType(
                [
                    T.StructField(
                        "items",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                    T.StructField("genres", T.ArrayType(T.StringType())),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

ALBUMS_BODY = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("release_date", T.StringType()),
                        T.StructField("release_date_precision", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

ALBUM_TRACKS_BODY = T.StructType(
    [
        T.StructField(
            "albums",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField(
                            "tracks",
                            T.StructType(
                                [
                                    T.StructField(
                                        "items",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("id", T.StringType()),
                                                    T.StructField("name", T.StringType()),
                                                    T.StructField("track_number", T.IntegerType()),
                                                    T.StructField("explicit", T.BooleanType()),
                                                ]
                                            )
                                        ),
                                    )
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

_LANDED_FEATURE_TYPES = dict(_FEATURE_TYPES, key=T.IntegerType())

FEATURES_BODY = T.StructType(
    [
        T.StructField(
            "audio_features",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.StringType())]
                    + [
                        T.StructField(c, _LANDED_FEATURE_TYPES.get(c, T.DoubleType()))
                        for c in FEATURE_COLUMNS
                    ]
                )
            ),
        )
    ]
)

ANALYSIS_BODY = T.StructType(
    [
        T.StructField(
            "segments",
            T.ArrayType(
                T.StructType([T.StructField("timbre", T.ArrayType(T.DoubleType()))])
            ),
        )
    ]
)

REQUEST = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)
