"""HTML helpers that run inside Spark tasks.

Spark has no lenient HTML reader (``xpath`` needs well-formed XML), so the
page work is done by small per-page functions, wrapped in Arrow-batched UDFs.  Everything
around them (dedupe, selection, explode, ranking) stays in Spark.

Parsing rules for the first table of a page:

* the first ``<table>`` element in document order is used;
* every ``<tr>`` inside it, nested ones included, is a row, in document order;
* a row's cells are its ``<td>``/``<th>`` descendants in document order, so a
  nested table's cells also appear in the enclosing row;
* a cell's text is every text node inside it, each stripped of surrounding
  Unicode white space, joined with no separator; entities are decoded
  (``&nbsp;`` counts as white space); comments, ``<script>`` and ``<style>``
  are ignored;
* markup is read leniently: an unclosed cell ends at the next cell or row of
  the same table, an unclosed row at the next row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content, so they are never pushed on the stack.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TEXT = frozenset(("script", "style"))


class _StopParsing(Exception):
    pass


# A tag's attributes.  A quote opens a value only right after an equals sign, so
# ``title=it's`` holds an ordinary apostrophe.
_ATTRIBUTES = r"""[^>=]*+(?:=(?:[\t\n\f\r ]*+(?:"[^"]*+"|'[^']*+'))?+[^>=]*+)*+"""

# One token of markup: a comment, a declaration or processing instruction, or
# a start or end tag whose attributes may hold quoted ``>``.  Text is what lies
# between tokens.  A ``<`` not followed by a letter is text, as in browsers.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <![^>]*(?:>|\Z)
      | <\?[^>]*(?:>|\Z)
      | <(/?)([a-zA-Z][^\t\n\f\r />\x00]*)(ATTRIBUTES)>
    """.replace("ATTRIBUTES", _ATTRIBUTES),
    re.S | re.X,
)
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in _IGNORED_TEXT}


# Every piece of markup inside a table, for one ``findall`` pass: a text run,
# a comment, a whole script or style element (raw text up to its end tag), a
# declaration or processing instruction, a start or end tag, or a stray "<"
# that starts no tag and so is text.
_PIECES = re.compile(
    r"""([^<]+)
      | (<!--.*?(?:-->|\Z))
      | (<(?i:script)(?=[\t\n\f\r />])ATTRIBUTES>.*?(?:</(?i:script)\s*>|\Z)
        |<(?i:style)(?=[\t\n\f\r />])ATTRIBUTES>.*?(?:</(?i:style)\s*>|\Z))
      | (<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z))
      | <(/?)([a-zA-Z][^\t\n\f\r />\x00]*)(ATTRIBUTES)>
      | (<)
    """.replace("ATTRIBUTES", _ATTRIBUTES),
    re.S | re.X,
)


# One attribute: its name, and its value in double quotes, single quotes or none.
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s]*)))?""")


def _link_target(attributes: str) -> str | None:
    """The ``href`` among a tag's attributes; the first one counts."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            return unescape("".join(values))
    return None


def _first_table(html: str) -> tuple[list[list[list[str]]], dict[int, str]] | None:
    """The first table's rows of cells, each a list of text pieces, and the
    first link target of cells by the ``id`` of their list; None without a
    table.  One ``findall`` goes over the table's markup.

    The stack holds tag names only; cells and rows are lists reached from
    parallel stack slots.  Declarations do not end a text node; comments,
    tags and script or style elements do."""
    pos = 0
    search = _TOKEN.search
    # Up to the first table start: only comments, raw text and tables matter.
    while True:
        m = search(html, pos)
        if m is None:
            return None
        pos = m.end()
        name = m.group(2)
        if name is None or m.group(1):
            continue
        tag = name.lower()
        if tag == "table":
            break
        if tag in _RAW_END:
            close = _RAW_END[tag].search(html, pos)
            if close is None:
                return None
            pos = close.end()
    stack = ["table"]
    parts_of: list = [None]
    cells_of: list = [None]
    rows: list[list[list[str]]] = []
    links: dict[int, str] = {}
    pending: list[str] = []

    def flush():
        piece = "".join(pending)
        pending.clear()
        if "&" in piece:
            piece = unescape(piece)
        piece = piece.strip()
        if piece:
            for parts in parts_of:
                if parts is not None:
                    parts.append(piece)

    for text, comment, raw, decl, slash, name, attributes, stray in _PIECES.findall(html, pos):
        if text or stray:
            pending.append(text or stray)
            continue
        if decl:
            continue
        if pending:
            flush()
        if comment or raw:
            continue
        tag = name.lower()
        if slash:
            if tag in _RAW_END:
                continue
            for i in range(len(stack) - 1, -1, -1):
                here = stack[i]
                if here == tag:
                    del stack[i:], parts_of[i:], cells_of[i:]
                    break
                if here == "table":
                    break
            if not stack:
                break
            continue
        if tag in VOID_ELEMENTS:
            continue
        if tag == "tr" or tag == "td" or tag == "th":
            closes = ("tr",) if tag == "tr" else ("td", "th")
            i = len(stack) - 1
            while i >= 0 and stack[i] != "table":
                if stack[i] in closes:
                    del stack[i:], parts_of[i:], cells_of[i:]
                    break
                i -= 1
        if tag == "tr":
            cells: list[list[str]] = []
            rows.append(cells)
            stack.append(tag)
            parts_of.append(None)
            cells_of.append(cells)
        elif tag == "td" or tag == "th":
            parts: list[str] = []
            for open_cells in cells_of:
                if open_cells is not None:
                    open_cells.append(parts)
            stack.append(tag)
            parts_of.append(parts)
            cells_of.append(None)
        else:
            if tag == "a" and (target := _link_target(attributes)) is not None:
                for parts in parts_of:
                    if parts is not None:
                        links.setdefault(id(parts), target)
            stack.append(tag)
            parts_of.append(None)
            cells_of.append(None)
    if pending and stack:
        flush()
    return rows, links


def first_table_rows(html: str | None) -> list[list[str]] | None:
    """Rows of the first table as lists of cell texts; None without a table."""
    found = _first_table(html) if html is not None else None
    return found and [["".join(parts) for parts in row] for row in found[0]]


def first_table_links(html: str | None) -> dict | None:
    """``rows`` as in ``first_table_rows``, and ``links``: for each cell the
    target of its first link, or None."""
    found = _first_table(html) if html is not None else None
    if found is None:
        return None
    rows, links = found
    return {"rows": [["".join(parts) for parts in row] for row in rows],
            "links": [[links.get(id(parts)) for parts in row] for row in rows]}


class _LeadTextParser(HTMLParser):
    """Text right after the start tag of the first element with a given name,
    up to its first child element or its end.  Comments are passed over."""

    def __init__(self, tag: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.state = 0  # 0 looking, 1 collecting, 2 done
        self.parts: list[str] = []
        self.whole_text = tag in ("title", "textarea")
        # Whether the standard parser itself keeps markup in such elements.
        self.keeps_markup = tag in getattr(HTMLParser, "RCDATA_CONTENT_ELEMENTS", ())

    def handle_starttag(self, tag, attrs):
        if self.state == 0 and tag == self.tag:
            if tag in VOID_ELEMENTS:
                self.state = 2
                raise _StopParsing
            self.state = 1
            if self.whole_text and not self.keeps_markup:
                self.set_cdata_mode(tag)
        elif self.state == 1 and not self.whole_text:
            self.state = 2
            raise _StopParsing

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.state == 1 and (tag == self.tag or not self.whole_text):
            self.state = 2
            raise _StopParsing

    def handle_data(self, data):
        if self.state == 1:
            self.parts.append(data)


def lead_text(html: str | None, tag: str) -> str | None:
    """Leading text of the first ``tag`` element; None when empty or absent."""
    if html is None:
        return None
    parser = _LeadTextParser(tag.lower())
    try:
        parser.feed(html)
        parser.close()
    except _StopParsing:
        pass
    if parser.state == 0:
        return None
    text = "".join(parser.parts)
    if parser.whole_text and not parser.keeps_markup:
        text = unescape(text)
    return text or None


class _RootChildParser(HTMLParser):
    """Leading text of the document root's first child element.

    A lenient (browser-style) reading always gives ``<html>`` a ``<head>``
    first child.  When the page writes ``<head>`` as the first element inside
    the root, its leading text is collected; otherwise the head is implied and
    has no text of its own.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = 0  # 0 before root, 1 inside root, 2 collecting, 3 done
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.state == 0:
            if tag == "html":
                self.state = 1
                return
            # No explicit root: the first element is already inside it.
            self.state = 1
        if self.state == 1:
            if tag == "head":
                self.state = 2
                return
            self.state = 3
            raise _StopParsing
        if self.state == 2:
            self.state = 3
            raise _StopParsing

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.state == 2:
            self.state = 3
            raise _StopParsing

    def handle_data(self, data):
        if self.state == 2:
            self.parts.append(data)


def root_child_lead(html: str | None) -> str | None:
    """Leading text of the root's first child (the head); None when empty."""
    if html is None:
        return None
    parser = _RootChildParser()
    try:
        parser.feed(html)
        parser.close()
    except _StopParsing:
        pass
    text = "".join(parser.parts)
    return text or None


# ---------------------------------------------------------------------------
# Arrow-batched wrappers.  They take and return whole columns, so Spark moves
# pages to Python in batches and the rest of the plan stays in the JVM.

CELL_ROWS = T.ArrayType(T.ArrayType(T.StringType()))
_ARROW_ROWS = pa.list_(pa.list_(pa.string()))
#: Pages whose cells a task holds as Python objects at a time.  These take many
#: times the memory of the Arrow column that they go to.
PAGES_AT_ONCE = 64


def parsed_in_slices(html: pa.Array, parse: Callable, kind: pa.DataType) -> pa.Array:
    """``parse`` of every page as one Arrow column of type ``kind``."""
    slices = [pa.array(map(parse, html.slice(start, PAGES_AT_ONCE).to_pylist()), kind)
              for start in range(0, len(html), PAGES_AT_ONCE)]
    return pa.concat_arrays(slices) if slices else pa.array([], kind)


@F.arrow_udf(CELL_ROWS)
def _first_table_rows_udf(html: pa.Array) -> pa.Array:
    return parsed_in_slices(html, first_table_rows, _ARROW_ROWS)


# A filter on the result of a deterministic function would make Spark parse every
# page twice: for the filter and for the column.
_first_table_rows_udf = _first_table_rows_udf.asNondeterministic()


def table_rows(html: Column) -> Column:
    """ARRAY<ARRAY<STRING>> of the first table's rows; null without a table."""
    return _first_table_rows_udf(html)


LINKED_ROWS = T.StructType([T.StructField("rows", CELL_ROWS), T.StructField("links", CELL_ROWS)])
_NO_TABLE = {"rows": None, "links": None}


@F.arrow_udf(LINKED_ROWS)
def _linked_rows_udf(html: pa.Array) -> pa.Array:
    return parsed_in_slices(html, lambda page: first_table_links(page) or _NO_TABLE,
                            pa.struct([("rows", _ARROW_ROWS), ("links", _ARROW_ROWS)]))


_linked_rows_udf = _linked_rows_udf.asNondeterministic()


def linked_table_rows(html: Column) -> Column:
    """STRUCT<rows, links>: ``table_rows`` with the target of each cell's first
    link (null without one) in an array of the same shape."""
    return _linked_rows_udf(html)


TABLE_SHAPE = T.StructType([
    T.StructField("n_tr", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])


def _shape(html: str | None) -> dict | None:
    rows = first_table_rows(html)
    if rows is None:
        return None
    return {"n_tr": len(rows), "header": rows[0] if rows else None}


@F.pandas_udf(TABLE_SHAPE)
def _table_shape_udf(html: pd.Series) -> pd.DataFrame:
    shapes = [_shape(h) for h in html]
    return pd.DataFrame({
        "n_tr": pd.array([s["n_tr"] if s else None for s in shapes], dtype="Int32"),
        "header": [s["header"] if s else None for s in shapes],
    })


def table_shape(html: Column) -> Column:
    """STRUCT<n_tr INT, header ARRAY<STRING>> of the first table: its row
    count and first row.  Null fields without a table.  For jobs that need
    only these, so the full rows never leave the task."""
    return _table_shape_udf(html)


@F.pandas_udf(T.StringType())
def _lead_text_udf(html: pd.Series, tag: pd.Series) -> pd.Series:
    return pd.Series([lead_text(h, t) for h, t in zip(html, tag)], dtype=object)


def element_lead_text(html: Column, tag: str | Column) -> Column:
    """Leading text of the first element named ``tag``."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    return _lead_text_udf(html, tag_col)


@F.pandas_udf(T.StringType())
def _root_child_lead_udf(html: pd.Series) -> pd.Series:
    return html.map(root_child_lead)


def head_lead_text(html: Column) -> Column:
    """Leading text of the document root's first child element."""
    return _root_child_lead_udf(html)
