"""From landed list pages to the saved genre listings.

``genre_list_urls`` reads the index page copies and labels each linked genre
list; ``band_name_scrape`` extracts names from every copy of every list page
with the one layout that page uses. The HTML pass is
:func:`riffbase.operators.html.page_elements`; all cleaning and choosing below
is DataFrame code over its long element table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffbase.functions.expressions import genre_from_path, not_junk, strip_footnote, strip_qualifier
from riffbase.operators.html import page_elements
from riffbase.operators.relational import keep_first, number_rows
from riffbase.session import materialise

HOST = "https://wiki.example.org"
INDEX_PATH = "/wiki/Lists_of_metal_bands"
LAYOUT_PRIORITY = ["div_col", "wikitable", "multicol"]
NAME_HEADER = r"(?i)band|name"


def list_item_links(pages: DataFrame) -> DataFrame:
    """Every ``ul li a`` link of every page, in document order."""
    links = page_elements(pages, ["ul_link"])
    return links.select("page_id", "pos", "href")


def page_layouts(pages: DataFrame) -> DataFrame:
    return page_elements(pages, ["layout"]).select("page_id", "layout", "n")


def _layout_choice(elements: DataFrame) -> DataFrame:
    layouts = elements.where(F.col("kind") == "layout")
    rank = F.array_position(F.array(*[F.lit(x) for x in LAYOUT_PRIORITY]), F.col("layout"))
    return layouts.groupBy("page_id").agg(F.min(F.struct(rank.alias("r"), F.col("layout")))["layout"].alias("layout"))


def page_layout_choice(pages: DataFrame) -> DataFrame:
    """The first present layout of each page in the order div_col, wikitable,
    multicol. Pages with none give no row."""
    return _layout_choice(page_elements(pages, ["layout"]))


def _cells(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("kind") == "cell").select("page_id", "table_no", "row_no", "col_no", "header", "text")


def wikitable_cells(pages: DataFrame) -> DataFrame:
    return _cells(page_elements(pages, ["cell"]))


def _wikitable_names(elements: DataFrame) -> DataFrame:
    """The name column of a table is its leftmost column with a band/name
    header: a window over one table's cells (bounded by a page's size), so
    the page pass feeding ``elements`` runs once instead of once more for a
    join back."""
    cells = _cells(elements)
    name_header = F.when(F.col("header").rlike(NAME_HEADER), F.col("col_no"))
    marked = cells.withColumn("name_col", F.min(name_header).over(Window.partitionBy("page_id", "table_no")))
    picked = marked.where(F.col("col_no") == F.col("name_col"))
    return picked.select("page_id", "table_no", "row_no", strip_footnote("text").alias("name"))


def wikitable_names(pages: DataFrame) -> DataFrame:
    """Names from the leftmost band/name column of each wikitable."""
    return _wikitable_names(page_elements(pages, ["cell"]))


def _link_titles(elements: DataFrame, kind: str) -> DataFrame:
    links = elements.where((F.col("kind") == kind) & F.col("title").isNotNull())
    return links.select("page_id", "pos", strip_qualifier("title").alias("name"))


def multicol_link_titles(pages: DataFrame) -> DataFrame:
    return _link_titles(page_elements(pages, ["multicol_link"]), "multicol_link")


def div_col_link_titles(pages: DataFrame) -> DataFrame:
    return _link_titles(page_elements(pages, ["div_col_link"]), "div_col_link")


def genre_list_urls(
    pages: DataFrame,
    index_path: str = INDEX_PATH,
    extra_paths: Sequence[str] = (),
    drop_position: int | None = 30,
    host: str = HOST,
) -> DataFrame:
    """Genre list paths linked from all copies of the index page.

    In each copy the ``/wiki/List_of_`` links are numbered from 1 and number
    ``drop_position`` is removed; copies are stacked by fetch time (then page
    id), the extra paths appended, and the first occurrence of each path kept.
    ``ord`` is the position of that occurrence in the stacked order.
    """
    index = pages.where(F.col("url") == F.lit(host + index_path)).select("page_id", "fetched_at", "html")
    links = page_elements(index.select("page_id", "html"), ["ul_link"]).where(F.col("href").startswith("/wiki/List_of_"))
    links = links.select("page_id", "pos", F.col("href").alias("path"))
    numbered = links.join(index.select("page_id", "fetched_at"), "page_id").withColumn(
        "n_in_copy", F.row_number().over(Window.partitionBy("page_id").orderBy("pos"))
    )
    if drop_position is not None:
        numbered = numbered.where(F.col("n_in_copy") != drop_position)
    stacked = numbered.select(
        F.lit(0).alias("block"), "fetched_at", "page_id", "pos", "path"
    )
    if extra_paths:
        spark = pages.sparkSession
        extra = spark.createDataFrame(
            [(i + 1, p) for i, p in enumerate(extra_paths)], "pos int, path string"
        ).select(F.lit(1).alias("block"), F.lit(None).cast("timestamp").alias("fetched_at"),
                 F.lit(None).cast("long").alias("page_id"), "pos", "path")
        stacked = stacked.unionByName(extra)
    positioned = number_rows(stacked, ["block", "fetched_at", "page_id", "pos"], "ord")
    first = keep_first(positioned.select("path", "ord"), ["path"], ["ord"])
    return first.select("path", genre_from_path("path").alias("genre"), "ord")


def genre_labels(urls: DataFrame) -> DataFrame:
    """Distinct genre labels of all list paths (null once if a path had none)."""
    return urls.select("genre").distinct()


def band_name_scrape(
    pages: DataFrame, urls: DataFrame, host: str = HOST, junk: Sequence[str] | None = None
) -> DataFrame:
    """Names from every landed copy of every genre list page.

    Each page uses only its first present layout (div_col, wikitable,
    multicol). Link titles lose their qualifier, wikitable cells their
    footnote; junk names are dropped before lower-casing. Repeats are kept.
    ``ord`` numbers the rows by list path, fetch time, page, then position on
    the page.

    The page pass runs once. Layout choice, the name column of each table and
    the position within a page are windows over one page's elements (bounded
    by the page's size) after a single shuffle on ``page_id``.
    """
    targets = urls.select(F.concat(F.lit(host), F.col("path")).alias("url"), "genre", F.col("ord").alias("path_ord"))
    listed = pages.join(targets, "url").select("page_id", "fetched_at", "genre", "path_ord", "html")
    elements = page_elements(listed.select("page_id", "html"), ["div_col_link", "multicol_link", "layout", "cell"])
    kind = F.col("kind")
    priority = F.array(*[F.lit(x) for x in LAYOUT_PRIORITY])
    layout_rank = F.when(kind == "layout", F.array_position(priority, F.col("layout")))
    name_header = F.when((kind == "cell") & F.col("header").rlike(NAME_HEADER), F.col("col_no"))
    marked = (
        elements.repartition("page_id")
        .withColumn("chosen", F.min(layout_rank).over(Window.partitionBy("page_id")))
        .withColumn("name_col", F.min(name_header).over(Window.partitionBy("page_id", "table_no")))
    )
    picked = marked.where(
        ((kind == "div_col_link") & (F.col("chosen") == 1) & F.col("title").isNotNull())
        | ((kind == "cell") & (F.col("chosen") == 2) & (F.col("col_no") == F.col("name_col")))
        | ((kind == "multicol_link") & (F.col("chosen") == 3) & F.col("title").isNotNull())
    )
    named = picked.select(
        "page_id",
        F.coalesce(F.col("table_no"), F.lit(0)).alias("table_no"),
        F.coalesce(F.col("row_no"), F.col("pos")).alias("pos"),
        F.when(kind == "cell", strip_footnote("text")).otherwise(strip_qualifier("title")).alias("name"),
    ).where(not_junk("name", junk))
    in_page = named.withColumn(
        "n_in_page", F.row_number().over(Window.partitionBy("page_id").orderBy("table_no", "pos"))
    )
    # The extracted names are written once, since numbering reads them twice.
    meta = listed.select("page_id", "fetched_at", "genre", "path_ord")
    names = materialise(in_page.join(meta, "page_id").select("path_ord", "fetched_at", "page_id", "n_in_page", "genre", "name"))
    rows = number_rows(names, ["path_ord", "fetched_at", "page_id", "n_in_page"], "pos")
    return rows.select("genre", F.lower("name").alias("artist_name"), (F.col("pos") - 1).alias("ord"))


def plain_list_names(pages: DataFrame, urls: DataFrame, host: str = HOST, junk: Sequence[str] | None = None) -> DataFrame:
    """Names from genre list pages that have none of the three layouts, but plain lists.

    A name is the text of a list entry up to its first bracket, whether it is a link or not.
    Every page gives names here or in :func:`band_name_scrape`, never in both.
    """
    targets = urls.select(F.concat(F.lit(host), F.col("path")).alias("url"), "genre")
    listed = pages.join(targets, "url").select("page_id", "genre", "html")
    elements = page_elements(listed.select("page_id", "html"), ["entry", "layout"])
    by_page = Window.partitionBy("page_id")
    plain = elements.withColumn("layouts", F.count("layout").over(by_page)).where((F.col("layouts") == 0) & (F.col("kind") == "entry"))
    name = F.regexp_replace(F.regexp_replace("text", r"(?s)[(\[].*", ""), r"(?U)^\s+|\s+$", "")
    names = plain.select("page_id", "pos", name.alias("name")).where((F.col("name") != "") & not_junk("name", junk))
    numbered = names.withColumn("pos", F.row_number().over(by_page.orderBy("pos")).cast("int"))
    return numbered.join(listed.select("page_id", "genre"), "page_id").select("page_id", "pos", "genre", F.lower("name").alias("artist_name"))
