"""An independent reading of a page's first table, on the standard library's
HTML parser: the expected result for the pattern-based one of the library."""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TEXT = frozenset(("script", "style"))


class StopParsing(Exception):
    pass


class _Element:
    __slots__ = ("tag", "parts", "cells", "link")

    def __init__(self, tag: str):
        self.tag = tag
        self.link: str | None = None
        self.parts: list[str] | None = [] if tag in ("td", "th") else None
        self.cells: list[_Element] | None = [] if tag == "tr" else None


class FirstTableBuilder:
    """Builds the rows of the first table from start, end, text and comment
    events; raises ``StopParsing`` once that table closes."""

    def __init__(self):
        self.found = False
        self.stack: list[_Element] = []
        self.rows: list[_Element] = []
        self.ignore_depth = 0
        self.pending: list[str] = []

    def flush(self) -> None:
        """Ends the current text node: strips it and adds it to open cells.
        A text node may arrive in pieces, so they are joined before stripping."""
        if not self.pending:
            return
        piece = "".join(self.pending).strip()
        self.pending = []
        if piece:
            for el in self.stack:
                if el.parts is not None:
                    el.parts.append(piece)

    def _innermost_table(self) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == "table":
                return i
        return -1

    def _close_to(self, names: tuple[str, ...]) -> None:
        """Pops to and including the nearest open element named in ``names``
        inside the innermost table; does nothing when there is none."""
        floor = self._innermost_table()
        for i in range(len(self.stack) - 1, floor, -1):
            if self.stack[i].tag in names:
                del self.stack[i:]
                return

    def start(self, tag: str, attrs=()) -> None:
        self.flush()
        if not self.found:
            if tag == "table":
                self.found = True
                self.stack.append(_Element("table"))
            return
        if tag in _IGNORED_TEXT:
            self.ignore_depth += 1
            return
        if tag in VOID_ELEMENTS:
            return
        if tag == "tr":
            self._close_to(("tr",))
        elif tag in ("td", "th"):
            self._close_to(("td", "th"))
        href = next((value or "" for name, value in attrs if name == "href"), None)
        if tag == "a" and href is not None:
            for open_el in self.stack:
                if open_el.parts is not None and open_el.link is None:
                    open_el.link = href
        el = _Element(tag)
        if tag == "tr":
            self.rows.append(el)
        elif tag in ("td", "th"):
            for open_el in self.stack:
                if open_el.cells is not None:
                    open_el.cells.append(el)
        self.stack.append(el)

    def end(self, tag: str) -> None:
        self.flush()
        if not self.found:
            return
        if tag in _IGNORED_TEXT:
            if self.ignore_depth:
                self.ignore_depth -= 1
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break
            if self.stack[i].tag == "table" and tag != "table":
                return  # end tags do not reach outside their table
        if not self.stack:
            raise StopParsing

    def text(self, data: str) -> None:
        if self.found and not self.ignore_depth:
            self.pending.append(data)

    def comment(self) -> None:
        self.flush()

    def result(self) -> list[list[tuple[str, str | None]]] | None:
        if not self.found:
            return None
        return [[("".join(c.parts), c.link) for c in row.cells] for row in self.rows]


class TableParser(HTMLParser):
    """Drives a builder with the standard library tokenizer."""

    def __init__(self, builder):
        super().__init__(convert_charrefs=True)
        self.builder = builder

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the slash of a non-void element: <td/> opens a cell.
        self.builder.start(tag, attrs)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.text(data)

    def handle_comment(self, data):
        self.builder.comment()


def first_table_cells(html: str | None) -> list[list[tuple[str, str | None]]] | None:
    """Rows of the first table as pairs of a cell's text and first link target."""
    if html is None:
        return None
    builder = FirstTableBuilder()
    try:
        parser = TableParser(builder)
        parser.feed(html)
        parser.close()
        builder.flush()
    except StopParsing:
        pass
    return builder.result()


def first_table_rows(html: str | None) -> list[list[str]] | None:
    """Rows of the first table as lists of cell texts; None without a table."""
    cells = first_table_cells(html)
    return cells and [[text for text, _ in row] for row in cells]
