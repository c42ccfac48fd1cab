"""One distributed pass over landed HTML pages that emits their list links,
name-layout markers and wikitable cells as a long table.

Spark has no HTML reader (``xpath`` needs well-formed XML), so each page is
parsed inside ``mapInPandas`` with the standard library's ``html.parser``; the
pages stay partitioned as they were scanned, Arrow carries them to the Python
worker in byte-capped batches, and everything after this pass is ordinary
DataFrame code.

The tree builder follows the parts of the browser rules that list pages need:
an ``li`` closes an open ``li`` of the same list, ``td``/``th``/``tr`` close the
open cell or row of their table, a new ``a`` closes an open ``a``, void tags are
never pushed, and an end tag pops up to its open element (or is ignored).
Classes match by whole token, case-sensitive. Table cells spanning rows or
columns fill every covered position.

Output columns (``ELEMENT_SCHEMA``), one row per element of a ``kind``:

* ``ul_link``: an ``a`` inside an ``li`` inside a ``ul``: ``pos``, ``href``, ``title``
* ``div_col_link``: an ``a`` inside an ``li`` inside a ``div`` of class ``div-col``
* ``multicol_link``: an ``a`` inside an ``li`` inside a ``table`` of class ``multicol``
* ``layout``: ``layout`` (``div_col``, ``wikitable``, ``multicol``) and its count ``n``
* ``cell``: a data cell of a ``wikitable``: ``table_no``, ``row_no``, ``col_no``,
  ``header``, ``text``
* ``entry``: an ``li`` inside a ``ul``: ``pos`` and ``text`` without that of lists nested in it. Contents
  and footer (ids ``toc`` and ``footer``) and what comes after the id ``See_also`` are left out
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

ELEMENT_SCHEMA = (
    "page_id bigint, kind string, pos int, href string, title string, layout string, n bigint, "
    "table_no int, row_no int, col_no int, header string, text string"
)

KINDS = ("ul_link", "div_col_link", "multicol_link", "layout", "cell", "entry")

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements that stop the search for an open li, except the transparent ones.
LIST_SCOPE = frozenset(
    "ul ol table td th tr tbody thead tfoot caption body html dl dd dt menu "
    "h1 h2 h3 h4 h5 h6 section nav article aside header footer main figure".split()
)
TABLE_SCOPE = frozenset(["table", "html", "body"])
LISTS = frozenset("ul ol dl menu dir".split())
# Parts of a page whose lists hold no entries, and the heading after which none follow.
NO_ENTRY_IDS = frozenset(["toc", "footer"])
LAST_HEADING_ID = "See_also"
MAX_COLSPAN = 1000
MAX_ROWSPAN = 65534


class _Element:
    __slots__ = ("tag", "id", "classes", "cell", "table", "row", "entry")

    def __init__(self, tag: str, name: str | None, classes: frozenset[str]):
        self.tag = tag
        self.id = name
        self.classes = classes
        self.entry: list[str] | None = None
        self.cell = None
        self.table = None
        self.row = None


TABLE_TAGS = frozenset(["table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"])


class _Table:
    __slots__ = ("wikitable", "rows", "number")

    def __init__(self, wikitable: bool, number: int):
        self.wikitable = wikitable
        self.rows: list[list[tuple[str, int, int]]] = []
        self.number = number


class _Cell:
    __slots__ = ("parts", "rowspan", "colspan", "row")

    def __init__(self, rowspan: int, colspan: int, row: list):
        self.parts: list[str] = []
        self.rowspan = rowspan
        self.colspan = colspan
        self.row = row


def _span(value: str | None, cap: int) -> int:
    try:
        n = int((value or "1").strip())
    except ValueError:
        return 1
    return min(max(n, 1), cap)


class PageParser(HTMLParser):
    """Collects the elements of one page; see the module docstring."""

    def __init__(self, kinds: Iterable[str] = KINDS):
        super().__init__(convert_charrefs=True)
        self.kinds = frozenset(kinds)
        self.stack: list[_Element] = []
        self.links: dict[str, list[tuple[str | None, str | None]]] = {
            "ul_link": [],
            "div_col_link": [],
            "multicol_link": [],
        }
        self.counts = {"div_col": 0, "wikitable": 0, "multicol": 0}
        self.tables: list[_Table] = []
        self.open_cells: list[_Cell] = []
        self.entries: list[list[str]] = []
        self.entries_ended = False

    # Tree maintenance -------------------------------------------------
    def _pop(self) -> None:
        el = self.stack.pop()
        if el.cell is not None:
            self.open_cells.remove(el.cell)
            cell = el.cell
            cell.row.append(("".join(cell.parts), cell.rowspan, cell.colspan))

    def _pop_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._pop()

    def _find_open(self, tags: frozenset[str] | set[str], scope: frozenset[str]) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in scope:
                return -1
        return -1

    def _current_table(self) -> _Table | None:
        for el in reversed(self.stack):
            if el.table is not None:
                return el.table
        return None

    # Parser callbacks -------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr = dict(attrs)
        if tag == "li":
            i = self._find_open({"li"}, LIST_SCOPE)
            if i >= 0:
                self._pop_through(i)
        elif tag in ("td", "th"):
            i = self._find_open({"td", "th"}, frozenset(["tr", "table"]))
            if i >= 0:
                self._pop_through(i)
        elif tag == "tr":
            i = self._find_open({"tr", "td", "th"}, frozenset(["table", "tbody", "thead", "tfoot"]))
            if i >= 0:
                self._pop_through(i)
        elif tag in ("tbody", "thead", "tfoot"):
            i = self._find_open({"tbody", "thead", "tfoot", "tr", "td", "th"}, frozenset(["table"]))
            if i >= 0:
                self._pop_through(i)
        elif tag == "a":
            i = self._find_open({"a"}, TABLE_SCOPE)
            if i >= 0:
                self._pop_through(i)
            self._link(attr)
        entry = self._entry() if tag == "li" and "entry" in self.kinds else None
        self.entries_ended |= attr.get("id") == LAST_HEADING_ID
        if tag in VOID_TAGS:
            return
        classes = frozenset((attr.get("class") or "").split())
        el = _Element(tag, attr.get("id"), classes)
        el.entry = entry
        if tag == "table":
            wikitable = "wikitable" in classes
            if wikitable:
                self.counts["wikitable"] += 1
            if "multicol" in classes:
                self.counts["multicol"] += 1
            el.table = _Table(wikitable, self.counts["wikitable"])
            if wikitable:
                self.tables.append(el.table)
        elif tag == "tr":
            table = self._current_table()
            if table is not None and table.wikitable:
                el.row = []
                table.rows.append(el.row)
        elif tag in ("td", "th"):
            row = self._open_row()
            if row is not None:
                el.cell = _Cell(
                    _span(attr.get("rowspan"), MAX_ROWSPAN), _span(attr.get("colspan"), MAX_COLSPAN), row
                )
                self.open_cells.append(el.cell)
        self.stack.append(el)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1].tag == tag:
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i].tag
            if open_tag == tag:
                self._pop_through(i)
                return
            # A stray end tag closes nothing outside its cell, nor outside its table.
            if (open_tag in ("td", "th") and tag not in TABLE_TAGS) or (open_tag == "table" and tag in TABLE_TAGS):
                return

    def handle_data(self, data: str) -> None:
        if self.open_cells:
            self.open_cells[-1].parts.append(data)
        if self.entries:
            inner = next((el for el in reversed(self.stack) if el.tag == "li" or el.tag in LISTS), None)
            if inner is not None and inner.entry is not None:
                inner.entry.append(data)

    # Helpers ----------------------------------------------------------
    def _open_row(self) -> list | None:
        for el in reversed(self.stack):
            if el.tag == "tr":
                return el.row
            if el.tag == "table":
                return None
        return None

    def _entry(self) -> list[str] | None:
        """A new entry for an ``li`` that starts here, if it is one."""
        if self.entries_ended or not any(el.tag == "ul" for el in self.stack) or any(el.id in NO_ENTRY_IDS for el in self.stack):
            return None
        self.entries.append([])
        return self.entries[-1]

    def _link(self, attr: dict[str, str | None]) -> None:
        li_at = -1
        in_ul = in_div_col = in_multicol = False
        for i in range(len(self.stack) - 1, -1, -1):
            el = self.stack[i]
            if li_at < 0:
                if el.tag == "li":
                    li_at = i
                continue
            if el.tag == "ul":
                in_ul = True
            elif el.tag == "div" and "div-col" in el.classes:
                in_div_col = True
            elif el.tag == "table" and "multicol" in el.classes:
                in_multicol = True
        if li_at < 0:
            return
        link = (attr.get("href"), attr.get("title"))
        if in_ul:
            self.links["ul_link"].append(link)
        if in_div_col:
            self.links["div_col_link"].append(link)
            self.counts["div_col"] += 1
        if in_multicol:
            self.links["multicol_link"].append(link)

    def close(self) -> None:
        super().close()
        self._pop_through(0)


def _table_cells(table: _Table) -> Iterator[tuple[int, int, str | None, str]]:
    grid: dict[tuple[int, int], str] = {}
    n_rows = len(table.rows)
    for r, row in enumerate(table.rows):
        c = 0
        for text, rowspan, colspan in row:
            while (r, c) in grid:
                c += 1
            for dr in range(min(rowspan, n_rows - r)):
                for dc in range(colspan):
                    grid.setdefault((r + dr, c + dc), text)
            c += colspan
    header = {c: t.strip() for (r, c), t in grid.items() if r == 0}
    for (r, c) in sorted(k for k in grid if k[0] > 0):
        yield r, c + 1, header.get(c), grid[(r, c)].strip()


def parse_page(html: str | None, kinds: Iterable[str] = KINDS) -> list[dict]:
    """Elements of one page as dicts of ``ELEMENT_SCHEMA`` columns (no page_id)."""
    if html is None:
        return []
    kinds = frozenset(kinds)
    parser = PageParser(kinds)
    parser.feed(html)
    parser.close()
    out: list[dict] = []
    for kind, links in parser.links.items():
        if kind in kinds:
            for pos, (href, title) in enumerate(links, start=1):
                out.append({"kind": kind, "pos": pos, "href": href, "title": title})
    for pos, parts in enumerate(parser.entries, start=1):
        out.append({"kind": "entry", "pos": pos, "text": "".join(parts)})
    if "layout" in kinds:
        for layout, n in parser.counts.items():
            if n > 0:
                out.append({"kind": "layout", "layout": layout, "n": n})
    if "cell" in kinds:
        for table in parser.tables:
            for row_no, col_no, header, text in _table_cells(table):
                out.append(
                    {
                        "kind": "cell",
                        "table_no": table.number,
                        "row_no": row_no,
                        "col_no": col_no,
                        "header": header,
                        "text": text,
                    }
                )
    return out


_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("kind", pa.string()),
        ("pos", pa.int32()),
        ("href", pa.string()),
        ("title", pa.string()),
        ("layout", pa.string()),
        ("n", pa.int64()),
        ("table_no", pa.int32()),
        ("row_no", pa.int32()),
        ("col_no", pa.int32()),
        ("header", pa.string()),
        ("text", pa.string()),
    ]
)


def page_elements(pages: DataFrame, kinds: Iterable[str] = KINDS) -> DataFrame:
    """Parse every page of ``pages`` (``page_id``, ``html``) into elements.

    Runs as ``mapInArrow``: each Arrow batch of pages becomes one Arrow batch
    of elements, so memory per task stays proportional to one input batch.
    """
    wanted = tuple(kinds)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
                for rec in parse_page(html, wanted):
                    rec["page_id"] = page_id
                    rows.append(rec)
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)

    return pages.select("page_id", "html").mapInArrow(parse_batches, ELEMENT_SCHEMA)
