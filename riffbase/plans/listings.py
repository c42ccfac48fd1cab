"""Questions about the scraped genre listings (``band_listings``).

Names are compared exactly: case, accents and trailing spaces matter, and a
null name is one value wherever names are counted as values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffbase.functions.expressions import display_genre
from riffbase.operators.relational import keep_first, share_within
from riffbase.session import materialise


def listings_per_genre(listings: DataFrame) -> DataFrame:
    """Listing rows, distinct non-null names and share of all listings per genre."""
    per = listings.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("artist_name").alias("names")
    )
    return share_within(per, "n", [])


def distinct_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("genre", "artist_name").agg(F.count(F.lit(1)).alias("copies"))


def first_listing_per_name(listings: DataFrame) -> DataFrame:
    first = keep_first(listings.select("artist_name", "genre", "ord"), ["artist_name"], ["ord"])
    return first.select("artist_name", "genre", "ord")


def multi_listed_artists(listings: DataFrame, distinct_genres: bool = False) -> DataFrame:
    """Names listed at least twice (or under two genres), and their whole
    percent of all distinct names (half-even)."""
    measure = F.count_distinct("genre") if distinct_genres else F.count(F.lit(1))
    per_name = listings.groupBy("artist_name").agg(measure.alias("c"))
    return per_name.agg(
        F.count_if(F.col("c") >= 2).alias("n"), F.count(F.lit(1)).alias("names")
    ).select("n", F.bround(F.try_divide(100 * F.col("n"), "names"), 0).alias("pct"))


def artist_listing_count(listings: DataFrame, name: str = "vardøger") -> DataFrame:
    """Listing rows of exactly ``name`` (no case folding or normalisation);
    0 when the name is absent."""
    return listings.where(F.col("artist_name") == F.lit(name)).agg(F.count(F.lit(1)).alias("n"))


def genre_display_names(listings: DataFrame) -> DataFrame:
    return listings.select("genre").distinct().select("genre", display_genre("genre").alias("label"))


def listing_match_rate(listings: DataFrame, artists: DataFrame) -> DataFrame:
    """Per genre, distinct non-null names and how many equal a catalogue name."""
    names = listings.where(F.col("artist_name").isNotNull()).select("genre", "artist_name").distinct()
    known = artists.select(F.col("artist_name").alias("_known")).distinct()
    marked = names.join(known, names["artist_name"] == known["_known"], "left")
    per = marked.groupBy("genre").agg(
        F.count(F.lit(1)).alias("names"), F.count("_known").alias("matched")
    )
    return per.withColumn("share", F.col("matched") / F.col("names"))


def suspect_listing_names(listings: DataFrame) -> DataFrame:
    """Listing rows whose name cannot serve as a search key: null, empty, or
    with leading or trailing Unicode whitespace."""
    name = F.col("artist_name")
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    reason = (
        F.when(name.isNull(), F.lit("null"))
        .when(name == "", F.lit("empty"))
        .when(trimmed != name, F.lit("untrimmed"))
    )
    return listings.select("ord", "genre", "artist_name", reason.alias("reason")).where(F.col("reason").isNotNull())


# Genres of one name that are paired in one step; longer lists are cut into blocks.
OVERLAP_BLOCK = 64


def genre_overlap(listings: DataFrame, block: int = OVERLAP_BLOCK) -> DataFrame:
    """Pairs of genres that list common names: ``genre_a`` before ``genre_b``, the number of
    ``shared`` names and their ``share`` of all names listed under either.

    Each name is turned into its list of genres. Names with the same list are counted and
    paired once, so the work depends on how many different lists there are and hardly on
    the number of names. A very long list is paired block by block in many tasks.
    """
    known = listings.where(F.col("artist_name").isNotNull() & F.col("genre").isNotNull())
    lists = known.groupBy("artist_name").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    lists = materialise(lists.groupBy("genres").agg(F.count(F.lit(1)).alias("n")))
    sizes = lists.select(F.explode("genres").alias("genre"), "n").groupBy("genre").agg(F.sum("n").alias("names"))

    last = F.floor((F.size("genres") - 1) / F.lit(block)).cast("int")
    rows = lists.where(F.size("genres") > 1).select("genres", "n", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("i"))
    blocks = rows.select("genres", "n", "i", F.explode(F.sequence("i", "last")).alias("j")).select(
        "n", *[F.slice("genres", F.col(c) * block + 1, F.lit(block)).alias(c) for c in ("i", "j")]
    )
    pairs = blocks.repartition("i", "j").select("n", "j", F.explode("i").alias("genre_a")).select("n", "genre_a", F.explode("j").alias("genre_b"))
    shared = pairs.where(F.col("genre_a") < F.col("genre_b")).groupBy("genre_a", "genre_b").agg(F.sum("n").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("genre").alias(f"genre_{side}"), F.col("names").alias(side)), f"genre_{side}")
    return shared.select("genre_a", "genre_b", "shared", (F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).alias("share"))


# Reference SQL (DuckDB) stating what each query returns, over views named
# like the stored tables; tests compare the jobs with these.

LISTINGS_PER_GENRE_SQL = """
select genre, count(*) as n, count(distinct artist_name) as names,
       count(*) / sum(count(*)) over () as prop
from band_listings group by genre
"""

DISTINCT_LISTINGS_SQL = """
select genre, artist_name, count(*) as copies from band_listings group by genre, artist_name
"""

FIRST_LISTING_PER_NAME_SQL = """
select artist_name, arg_min(genre, ord) as genre, min(ord) as ord
from band_listings group by artist_name
"""

MULTI_LISTED_ARTISTS_SQL = """
with per as (select artist_name, count(*) as c from band_listings group by artist_name)
select count(*) filter (where c >= 2) as n,
       round_even(100.0 * count(*) filter (where c >= 2) / count(*), 0) as pct
from per
"""

ARTIST_LISTING_COUNT_SQL = "select count(*) as n from band_listings where artist_name = 'vardøger'"

LISTING_MATCH_RATE_SQL = """
with names as (
  select distinct genre, artist_name from band_listings where artist_name is not null
), known as (select distinct artist_name from artist_catalog)
select n.genre, count(*) as names, count(k.artist_name) as matched,
       count(k.artist_name) / count(*) as share
from names n left join known k on k.artist_name = n.artist_name
group by n.genre
"""

SUSPECT_LISTING_NAMES_SQL = r"""
select ord, genre, artist_name,
       case when artist_name is null then 'null'
            when artist_name = '' then 'empty'
            else 'untrimmed' end as reason
from band_listings
where artist_name is null or artist_name = ''
   or regexp_matches(artist_name, '^[\s\p{Z}\x{85}]|[\s\p{Z}\x{85}]$')
"""

GENRE_DISPLAY_NAMES_SQL = """
select genre,
       array_to_string(list_transform(string_split(replace(genre, '_', ' '), ' '),
         lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(p[1]) || lower(p[2:])), '-')), ' ')
       as label
from (select distinct genre from band_listings)
"""

STREAM_GENRE_LISTING_COUNTS_SQL = """
select genre, count(*) as n, count(distinct artist_name) as names from band_listings group by genre
"""


def listing_name_variants(listings: DataFrame) -> DataFrame:
    """Listed names that differ only by case or surrounding Unicode whitespace.

    Such variants are distinct search keys and match different catalogue
    names, so they split one band's listings. One row per normalised name with
    two or more variants: ``name_key`` (trimmed, lower-cased), ``variants``,
    ``listings`` (rows over all variants) and ``first_name`` (the variant with
    the smallest ord).
    """
    key = F.lower(F.regexp_replace("artist_name", r"(?U)^\s+|\s+$", ""))
    rows = listings.where(F.col("artist_name").isNotNull()).select(key.alias("name_key"), "artist_name", "ord")
    per = rows.groupBy("name_key").agg(
        F.count_distinct("artist_name").alias("variants"),
        F.count(F.lit(1)).alias("listings"),
        F.min(F.struct("ord", "artist_name"))["artist_name"].alias("first_name"),
    )
    return per.where(F.col("variants") >= 2)

GENRE_OVERLAP_SQL = """
with n as (select distinct genre, artist_name from band_listings where artist_name is not null),
c as (select genre, count(*) as names from n group by genre),
p as (select a.genre as genre_a, b.genre as genre_b, count(*) as shared
      from n a join n b on a.artist_name = b.artist_name and a.genre < b.genre group by 1, 2)
select genre_a, genre_b, shared, shared / (x.names + y.names - shared) as share
from p join c x on x.genre = genre_a join c y on y.genre = genre_b
"""
