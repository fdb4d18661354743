"""Walking fetched HTML pages on the executors.

Pages are rows of a table, so parsing runs inside ``mapInPandas`` on whatever
partition holds the page; the parser is the standard library's
``html.parser`` with a small tree on top. The walkers below only locate
elements and return their raw texts and attributes; trimming of whole
values, number parsing, keys and filtering happen afterwards in Spark
expressions.

Tree rules: an end tag closes the most recent open element of that name (and
everything opened inside it); an end tag with no open element of that name is
ignored; void elements never hold children; comments are not text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlark.session import ship_package

VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (not including self)."""
        stack = [iter(self.children)]
        while stack:
            nxt = next(stack[-1], None)
            if nxt is None:
                stack.pop()
                continue
            if isinstance(nxt, Element):
                yield nxt
                stack.append(iter(nxt.children))

    def find_all(self, tag: str, cls: str | None = None) -> list[Element]:
        return [e for e in self.iter() if e.tag == tag and (cls is None or e.has_class(cls))]

    def find(self, tag: str, cls: str | None = None) -> Element | None:
        for e in self.iter():
            if e.tag == tag and (cls is None or e.has_class(cls)):
                return e
        return None

    def strings(self) -> list[str]:
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            nxt = next(stack[-1], None)
            if nxt is None:
                stack.pop()
            elif isinstance(nxt, str):
                out.append(nxt)
            else:
                stack.append(iter(nxt.children))
        return out

    def text(self) -> str:
        """All text inside, as written."""
        return "".join(self.strings())

    def stripped_text(self) -> str:
        """Each text node trimmed, empty ones skipped, the rest concatenated."""
        return "".join(s.strip() for s in self.strings() if s.strip())


# A page of tables is mostly cells and rows whose tags have no attributes.
BARE_STARTS = {"<td>": "td", "<tr>": "tr"}
BARE_ENDS = {"</td>": "td", "</tr>": "tr"}


class _TreeBuilder(HTMLParser):
    """Builds the tree. Three steps of the standard parser are cut short where their
    outcome is known, as they take most of a page's time; all else is left to it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.open: list[Element] = [self.root]

    def updatepos(self, i, j):
        """No line numbers are kept, since nothing asks for them."""
        return j

    def parse_starttag(self, i):
        tag = BARE_STARTS.get(self.rawdata[i : i + 4])
        if tag is None:
            return super().parse_starttag(i)
        self.handle_starttag(tag, [])
        return i + 4

    def parse_endtag(self, i):
        tag = BARE_ENDS.get(self.rawdata[i : i + 5])
        if tag is None or self.cdata_elem is not None:  # text of a script is no tag
            return super().parse_endtag(i)
        self.handle_endtag(tag)
        return i + 5

    def handle_starttag(self, tag, attrs):
        el = Element(tag, dict(attrs))
        self.open[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if data:
            self.open[-1].children.append(data)


def parse_html(body: str | None) -> Element:
    b = _TreeBuilder()
    if body:
        b.feed(body)
        b.close()
    return b.root


def extract_rows(
    df: DataFrame,
    body_col: str,
    walker: Callable[[str | None], list[tuple]],
    fields: list[T.StructField],
    keep: list[str],
) -> DataFrame:
    """Run ``walker`` on every page and emit one output row per tuple it
    returns, after the ``keep`` columns of the page's row.

    Only ``keep`` and the body cross into Python."""
    out_schema = T.StructType([df.schema[c] for c in keep] + list(fields))
    names = [f.name for f in fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cols: dict[str, list] = {c: [] for c in keep + names}
            bodies = pdf[body_col].tolist()
            kept = [pdf[c].tolist() for c in keep]
            for i, body in enumerate(bodies):
                for tup in walker(body):
                    for c, vals in zip(keep, kept):
                        cols[c].append(vals[i])
                    for c, v in zip(names, tup):
                        cols[c].append(v)
            if cols[names[0]]:  # columns of a frame without rows have no usable types
                yield pd.DataFrame(cols, columns=keep + names)

    ship_package(df.sparkSession)
    # Parsing costs far more than moving pages, so they are dealt out evenly first.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*keep, body_col).repartition(width).mapInPandas(run, out_schema)


# ------------------------------------------------------------------ walkers
GOLD_TABLE_CLASS = "gia-vang-search-data-table"
GOLD_PRICE_CLASS = "fixW"
BOND_TABLE_ID_PREFIX = "rates_bonds_table_"
LISTING_BLOCK_CLASS = "investor-relations-content-link-parent"
LISTING_LINK_CLASS = "exportfile"
LISTING_TIME_CLASS = "investor-relations-content-time"
PAGE_LINK_CLASS = "page-link"


def _first_span_text(cell: Element, cls: str) -> str | None:
    span = cell.find("span", cls)
    return None if span is None else span.text()


def gold_table_rows(body: str | None) -> list[tuple]:
    """Rows of the first tbody inside a gold-price table: (pos, n_cells, name,
    buy, sell, yesterday_buy, yesterday_sell). Buy and sell are the text of
    the first price span in cells 1 and 2, null when that span is missing."""
    root = parse_html(body)
    tbody = None
    for table in root.find_all("table", GOLD_TABLE_CLASS):
        tbody = table.find("tbody")
        if tbody is not None:
            break
    if tbody is None:
        return []
    out = []
    for pos, tr in enumerate(tbody.find_all("tr")):
        tds = tr.find_all("td")
        if len(tds) < 5:
            continue
        out.append(
            (
                pos,
                tds[0].stripped_text(),
                _first_span_text(tds[1], GOLD_PRICE_CLASS),
                _first_span_text(tds[2], GOLD_PRICE_CLASS),
                tds[3].text(),
                tds[4].text(),
            )
        )
    return out


GOLD_ROW_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("buy_text", T.StringType()),
    T.StructField("sell_text", T.StringType()),
    T.StructField("yesterday_buy_text", T.StringType()),
    T.StructField("yesterday_sell_text", T.StringType()),
]


def bond_table_rows(body: str | None) -> list[tuple]:
    """Body rows with nine or more cells of every table whose id starts with
    the bond prefix: (table_pos, row_pos, country, name, yield, previous,
    high, low, change, change_pct, time) as raw texts. country is the title
    of cell 0's first span (null without one); name and time are trimmed
    text nodes joined."""
    root = parse_html(body)
    out = []
    tables = [t for t in root.find_all("table") if (t.attrs.get("id") or "").startswith(BOND_TABLE_ID_PREFIX)]
    for table_pos, table in enumerate(tables):
        trs = [tr for tb in table.find_all("tbody") for tr in tb.find_all("tr")]
        for row_pos, tr in enumerate(trs):
            tds = tr.find_all("td")
            if len(tds) < 9:
                continue
            span = tds[0].find("span")
            country = None if span is None else span.attrs.get("title")
            out.append(
                (
                    table_pos,
                    row_pos,
                    country,
                    tds[1].stripped_text(),
                    tds[2].text(),
                    tds[3].text(),
                    tds[4].text(),
                    tds[5].text(),
                    tds[6].text(),
                    tds[7].text(),
                    tds[8].stripped_text(),
                )
            )
    return out


BOND_ROW_FIELDS = [
    T.StructField("table_pos", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("yield_text", T.StringType()),
    T.StructField("previous_text", T.StringType()),
    T.StructField("high_text", T.StringType()),
    T.StructField("low_text", T.StringType()),
    T.StructField("change_text", T.StringType()),
    T.StructField("change_pct", T.StringType()),
    T.StructField("time", T.StringType()),
]


def listing_block_rows(body: str | None) -> list[tuple]:
    """Report blocks of a listing page except the page's last block, skipping
    blocks without an export link: (block_pos, title, href, date_text).
    title and date are trimmed at both ends; a missing date is ''."""
    root = parse_html(body)
    blocks = root.find_all("div", LISTING_BLOCK_CLASS)
    out = []
    for block_pos, block in enumerate(blocks[:-1]):
        a = block.find("a", LISTING_LINK_CLASS)
        if a is None:
            continue
        when = block.find("div", LISTING_TIME_CLASS)
        out.append((block_pos, a.text().strip(), a.attrs.get("href"), when.text().strip() if when is not None else ""))
    return out


LISTING_BLOCK_FIELDS = [
    T.StructField("block_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("date_publish", T.StringType()),
]


def page_link_texts(body: str | None) -> list[tuple]:
    """Texts of the pagination anchors, as written."""
    return [(a.text(),) for a in parse_html(body).find_all("a", PAGE_LINK_CLASS)]


PAGE_LINK_FIELDS = [T.StructField("link_text", T.StringType())]
