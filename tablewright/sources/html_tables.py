"""Tables held as HTML text in a column: extract chosen ``<table>`` elements into rows.

Spark has no HTML reader, so this is the one step that runs Python inside tasks: pages are parsed
with the standard library's ``html.parser`` in ``mapInPandas``, a few pages at a time, on whatever
partitions the page table has. Each page is parsed once for all the table ids it asks for, and the
output is plain positional rows (``row_no``, ``cells``) that the rest of the job handles with
built-in array functions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser runs inside Python workers; ship this module's code with the task so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_CHARS = 1_000_000  # of HTML whose rows a task holds at once

EXTRACT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


class _Capture:
    """The rows of one table as they are read."""

    def __init__(self, whole_cells: bool):
        self.whole_cells = whole_cells  # cells have the text of tables nested in them
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def start(self, tag: str) -> None:
        if tag == "tr":
            self.end_row()
            self.row = []
        else:
            self.end_cell()
            self.row = [] if self.row is None else self.row
            self.cell = []

    def end_cell(self) -> None:
        if self.cell is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def end_row(self) -> None:
        self.end_cell()
        if self.row:
            self.rows.append(self.row)
        self.row = None


class _TableRows(HTMLParser):
    """Collects the rows of the first table with each wanted id or position.

    A row is a ``tr`` with at least one ``th``/``td``; a cell's text is all text inside it with
    entities decoded and outer white space stripped. Rows of nested tables are never rows of the
    outer one. Their text is part of the cell that holds them if the outer table is wanted by id, and
    isn't if it is wanted by position.
    """

    def __init__(self, wanted: set[str]):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.found: dict[str, _Capture] = {}
        self.tables = 0
        self._open: list[list[_Capture]] = []  # what is captured of each open table, innermost last

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables += 1
            captures = {name: _Capture(name == table_id) for table_id in [dict(attrs).get("id")]
                        for name in (f"#{self.tables}", table_id)
                        if name in self.wanted and name not in self.found}
            self.found |= captures
            self._open.append(list(captures.values()))
        elif self._open and tag in ("tr", "td", "th"):
            for capture in self._open[-1]:
                capture.start(tag)

    def handle_endtag(self, tag):
        if self._open and tag in ("table", "tr", "td", "th"):
            for capture in self._open.pop() if tag == "table" else self._open[-1]:
                capture.end_cell() if tag in ("td", "th") else capture.end_row()

    def handle_data(self, data):
        for depth, captures in enumerate(self._open, 1 - len(self._open)):
            for capture in captures:
                if capture.cell is not None and (depth == 0 or capture.whole_cells):
                    capture.cell.append(data)

    def close(self):
        super().close()
        while self._open:
            self.handle_endtag("table")


def parse_tables(html: str, wanted: list[str]) -> dict[str, list[list[str]]]:
    """Rows of the first table with each wanted id, or position like ``#1``, found in ``html``."""
    parser = _TableRows(set(wanted))
    parser.feed(html)
    parser.close()
    return {name: capture.rows for name, capture in parser.found.items()}


def _extractor(keep: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for pages in _pieces(pdf):
                rows = _extract_pages(pages, keep)
                if len(rows):  # a frame without rows has no types to convert by
                    yield rows
    return run


def _pieces(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of pages, each ending with the page that reaches ``PIECE_CHARS``."""
    start = chars = 0
    for stop, html in enumerate(pdf["html"], 1):
        chars += 0 if html is None else len(html)
        if chars >= PIECE_CHARS or stop == len(pdf):
            yield pdf.iloc[start:stop]
            start, chars = stop, 0


def _extract_pages(pdf: pd.DataFrame, keep: list[str]) -> pd.DataFrame:
    out: dict[str, list] = {k: [] for k in ["page_id", *keep, "table_id", "row_no", "cells",
                                            "error"]}
    kept_values = [pdf[k].tolist() for k in keep]
    for i, (page_id, status, html, wanted) in enumerate(zip(
            pdf["page_id"], pdf["http_status"], pdf["html"], pdf["wanted"])):

        def emit(table_id, row_no, cells, error):
            out["page_id"].append(page_id)
            for k, values in zip(keep, kept_values):
                out[k].append(values[i])
            out["table_id"].append(table_id)
            out["row_no"].append(row_no)
            out["cells"].append(cells)
            out["error"].append(error)

        wanted = [w for w in (list(wanted) if wanted is not None else []) if w is not None]
        if status is None or pd.isna(status) or int(status) != 200:
            code = "none" if status is None or pd.isna(status) else str(int(status))
            for w in wanted:
                emit(w, -1, None, f"http_{code}")
            continue
        if html is None:
            for w in wanted:
                emit(w, -1, None, "no_html")
            continue
        found = parse_tables(html, wanted)
        for w in wanted:
            rows = found.get(w)
            if rows is None:
                emit(w, -1, None, "no_table")
                continue
            for row_no, cells in enumerate(rows):
                emit(w, row_no, cells, None)
    return pd.DataFrame(out)


def extract_tables(pages: DataFrame, wanted: Column, keep: list[str] | None = None) -> DataFrame:
    """Positional rows of the wanted tables of every page.

    ``pages`` needs ``page_id``, ``http_status`` and ``html``; ``wanted`` is an array<string>
    column naming the tables to read from each page: by id, or by position as ``#1`` for the one that
    opens first, ``#2`` for the next, nested ones counted too. Output: one row per non-empty ``tr`` of
    the first table with each wanted id (``row_no`` from 0, document order, header rows included),
    or one row with ``row_no`` -1, null cells and ``error`` = ``http_<status>``, ``no_html`` or
    ``no_table`` (checked in that order) when the page cannot give that table. Columns named in
    ``keep`` are carried through from the page, so no join back to the pages is needed.
    """
    keep = list(keep or [])
    slim = pages.select("page_id", *keep, "http_status", "html", wanted.alias("wanted"))
    fields = [slim.schema["page_id"], *[slim.schema[k] for k in keep]]
    schema = T.StructType(fields + [f for f in EXTRACT_SCHEMA.fields if f.name != "page_id"])
    return slim.mapInPandas(_extractor(keep), schema)


def cell_after(cells: Column, label: str) -> Column:
    """In a label/value row, the cell right after the first cell equal to ``label``."""
    pos = F.array_position(cells, F.lit(label))
    return F.when(pos > 0, F.try_element_at(cells, (pos + 1).cast("int")))
