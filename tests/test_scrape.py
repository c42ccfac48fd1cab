"""Page extraction on small hand-written pages and on the landed pages.

Page markup and band names here are made up for the tests.
"""

import datetime as dt
import os
import re

import duckdb

from riffbase import schemas
from riffbase.plans import scrape
from riffbase.sources.tables import load_table

HOST = "https://wiki.example.org"
T0 = dt.datetime(2023, 1, 20)

DIV_COL = '<div class="div-col wide"><ul><li><a title="Ashfall (band)">x</a><li><a href="#n">[1]</a><li><a title="ISBN">y</a></ul></div>'
WIKITABLE = (
    '<table class="wikitable sortable"><tr><th>Country<th>Band[1]<tr><td>NO<td>Brønn&nbsp;[2]'
    "<tr><td>US<td>Cinder (US)<tr><td>SE<td>  Ämne  </table>"
)
MULTICOL = '<table class="multicol"><tr><td><ul><li><a title="Salt &amp; Iron">z</a><li><a href="/x">no title</a><li><a title="(Untitled) demo">w</a></ul></table>'
PLAIN = "<ul><li><a href='/wiki/Somebody' title='Somebody'>Somebody</a></ul>"


def pages(spark, rows):
    data = [(i + 1, HOST + path, html, T0 + dt.timedelta(days=i)) for i, (path, html) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.WIKI_PAGES)


def test_layout_titles_and_cells(spark):
    df = pages(spark, [("/a", DIV_COL), ("/b", WIKITABLE), ("/c", MULTICOL), ("/d", DIV_COL + WIKITABLE), ("/e", PLAIN)])
    layouts = sorted((r["page_id"], r["layout"], r["n"]) for r in scrape.page_layouts(df).collect())
    assert layouts == [(1, "div_col", 3), (2, "wikitable", 1), (3, "multicol", 1), (4, "div_col", 3), (4, "wikitable", 1)]
    choice = sorted((r["page_id"], r["layout"]) for r in scrape.page_layout_choice(df).collect())
    assert choice == [(1, "div_col"), (2, "wikitable"), (3, "multicol"), (4, "div_col")]
    div = sorted((r["page_id"], r["pos"], r["name"]) for r in scrape.div_col_link_titles(df).collect())
    assert div == [(1, 1, "Ashfall"), (1, 3, "ISBN"), (4, 1, "Ashfall"), (4, 3, "ISBN")]
    names = sorted((r["page_id"], r["row_no"], r["name"]) for r in scrape.wikitable_names(df).collect())
    assert names == [(2, 1, "Brønn"), (2, 2, "Cinder (US)"), (2, 3, "Ämne"), (4, 1, "Brønn"), (4, 2, "Cinder (US)"), (4, 3, "Ämne")]
    multi = sorted((r["pos"], r["name"]) for r in scrape.multicol_link_titles(df).collect())
    assert multi == [(1, "Salt & Iron"), (3, "")]


def test_band_name_scrape_uses_one_layout_and_drops_junk(spark):
    index = "<ul>" + "".join(f'<li><a href="/wiki/List_of_{g}_bands,_A">{g}</a>' for g in ["doom_metal", "grindcore", "post-metal", "folk_metal"]) + "</ul>"
    df = pages(
        spark,
        [
            ("/wiki/Lists_of_metal_bands", index),
            ("/wiki/List_of_doom_metal_bands,_A", DIV_COL + WIKITABLE),
            ("/wiki/List_of_grindcore_bands,_A", WIKITABLE),
            ("/wiki/List_of_post-metal_bands,_A", MULTICOL),
            ("/wiki/List_of_post-metal_bands,_A", PLAIN),
        ],
    )
    urls = scrape.genre_list_urls(df)
    assert sorted((r["path"], r["genre"], r["ord"]) for r in urls.collect()) == [
        ("/wiki/List_of_doom_metal_bands,_A", "doom_metal", 1),
        ("/wiki/List_of_folk_metal_bands,_A", "folk_metal", 4),
        ("/wiki/List_of_grindcore_bands,_A", "grindcore", 2),
        ("/wiki/List_of_post-metal_bands,_A", "post-metal", 3),
    ]
    got = sorted((r["genre"], r["artist_name"]) for r in scrape.band_name_scrape(df, urls).collect())
    assert got == sorted(
        [
            ("doom_metal", "ashfall"),
            ("grindcore", "brønn"),
            ("grindcore", "cinder (us)"),
            ("grindcore", "ämne"),
            ("post-metal", "salt & iron"),
            ("post-metal", ""),
        ]
    )
    labels = sorted(r["genre"] for r in scrape.genre_labels(urls).collect())
    assert labels == ["doom_metal", "folk_metal", "grindcore", "post-metal"]


def test_genre_list_urls_drops_thirtieth_link_and_keeps_first_copy(spark):
    links = "".join(f'<li><a href="/wiki/List_of_g{i:02d}_bands">x</a>' for i in range(1, 33))
    other = '<li><a href="/wiki/Other">o</a><li><a href="/wiki/List_of_labels">l</a>'
    first = f"<ul>{other}{links}</ul>"
    second = '<ul><li><a href="/wiki/List_of_g30_bands">x<li><a href="/wiki/List_of_new_bands">y</ul>'
    df = pages(spark, [("/wiki/Lists_of_metal_bands", first), ("/wiki/Lists_of_metal_bands", second)])
    rows = {r["path"]: (r["genre"], r["ord"]) for r in scrape.genre_list_urls(df).collect()}
    # The 30th List_of_ link of the first copy is g29 (List_of_labels is the 1st).
    assert "/wiki/List_of_g29_bands" not in rows
    assert rows["/wiki/List_of_labels"] == (None, 1)
    assert rows["/wiki/List_of_g30_bands"] == ("g30", 30)
    assert rows["/wiki/List_of_new_bands"] == ("new", 34)
    assert len(rows) == 33


def test_list_item_links_match_simple_markup(spark, sf001):
    """On the sf0.01 pages every list link is written ``<li><a href=...``, so
    a regular expression over the raw HTML finds exactly the same links."""
    path = os.path.join(sf001, "wiki_pages.parquet")
    landed = duckdb.sql(f"select page_id, html from read_parquet('{path}')").fetchall()
    want = []
    for page_id, html in landed:
        for pos, href in enumerate(re.findall(r'<li><a href="([^"]*)"', html), start=1):
            want.append((page_id, pos, href.replace("&amp;", "&")))
    got = [(r["page_id"], r["pos"], r["href"]) for r in scrape.list_item_links(load_table(spark, sf001, "wiki_pages")).collect()]
    assert sorted(got) == sorted(want)


def test_footnote_links_inside_list_items_count(spark):
    html = '<ul><li><a href="/wiki/A" title="A">A</a><sup class="reference"><a href="#cite_note-1">[1]</a></sup><li><a href="/wiki/B">B</a></ul>'
    got = [(r["pos"], r["href"]) for r in scrape.list_item_links(pages(spark, [("/p", html)])).orderBy("pos").collect()]
    assert got == [(1, "/wiki/A"), (2, "#cite_note-1"), (3, "/wiki/B")]


def test_names_of_plain_lists(spark):
    html = """<ul id="toc"><li>Contents</ul><div id="footer"><ul><li>Privacy</ul></div>
    <ul><li><a href="/x" title="T">Ash &amp; Fall</a> (band) more<li>&nbsp;CINDER[1]&nbsp;
    <li>ISBN<li>(nothing)<li>Parent <ul><li>Child<ol><li>Deep</ol></ul> Band<li><b>Br<i>im</i></b></li></ul>
    <ol><li>Numbered</ol><h2 id="See_also">See also</h2><ul><li>Later</ul>"""
    df = pages(
        spark,
        [
            ("/wiki/Lists_of_metal_bands", '<ul><li><a href="/wiki/List_of_doom_metal_bands">d</a><li><a href="/wiki/List_of_labels">l</a><li><a href="/wiki/List_of_x_bands">x</a></ul>'),
            ("/wiki/List_of_doom_metal_bands", html),
            ("/wiki/List_of_doom_metal_bands", "<ul><li>Copy</ul>"),
            ("/wiki/List_of_labels", "<ul><li>Label"),
            ("/wiki/List_of_x_bands", DIV_COL + "<ul><li>Not plain</ul>"),
            ("/wiki/Unlinked", "<ul><li>Nobody</ul>"),
        ],
    )
    urls = scrape.genre_list_urls(df)
    rows = scrape.plain_list_names(df, urls).orderBy("page_id", "pos").collect()
    assert [(r.genre, r.pos, r.artist_name) for r in rows] == [
        ("doom_metal", 1, "ash & fall"), ("doom_metal", 2, "cinder"), ("doom_metal", 3, "parent  band"),
        ("doom_metal", 4, "child"), ("doom_metal", 5, "deep"), ("doom_metal", 6, "brim"),
        ("doom_metal", 1, "copy"), (None, 1, "label"),
    ]
    assert not {r.artist_name for r in rows} & {r.artist_name for r in scrape.band_name_scrape(df, urls).collect()}
