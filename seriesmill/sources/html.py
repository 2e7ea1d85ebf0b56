"""Table cells of fetched HTML pages as rows.

Each page is parsed once inside a task with the standard library's HTML parser
(pages are independent, so the work spreads over the executors with
``mapInPandas``); every ``<td>``/``<th>`` becomes one row
(page, table, row, column, text), tables and rows numbered from 0 in page order.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

CELL_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("table_index", IntegerType()),
    StructField("row_index", IntegerType()), StructField("col_index", IntegerType()),
    StructField("text", StringType())])


class _Table:
    def __init__(self, index: int):
        self.index, self.row, self.col = index, -1, -1
        self.text = None  # parts of the open cell


class _CellCollector(HTMLParser):
    """Cells of all tables; a cell's text leaves out the tables nested in it, which have cells of their own."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells = []
        self._tables = 0
        self._open = []  # the enclosing tables, innermost last

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open.append(_Table(self._tables))
            self._tables += 1
        elif self._open and tag in ("tr", "td", "th"):
            self._close_cell()
            table = self._open[-1]
            if tag == "tr":
                table.row, table.col = table.row + 1, -1
            else:
                table.row, table.col, table.text = max(table.row, 0), table.col + 1, []

    def handle_endtag(self, tag):
        if self._open and tag in ("td", "th", "tr", "table"):
            self._close_cell()
            if tag == "table":
                self._open.pop()

    def handle_data(self, data):
        if self._open and self._open[-1].text is not None:
            self._open[-1].text.append(data)

    def close(self):
        super().close()
        while self._open:
            self.handle_endtag("table")

    def _close_cell(self):
        table = self._open[-1]
        if table.text is not None:
            self.cells.append((table.index, table.row, table.col, " ".join("".join(table.text).split())))
            table.text = None


def table_cells(html: str) -> list[tuple[int, int, int, str]]:
    """(table, row, column, text) of every cell, in page order."""
    parser = _CellCollector()
    parser.feed(html)
    parser.close()
    return sorted(parser.cells)


def html_table_cells(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    def run(batches):
        for pdf in batches:
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                if html is not None:
                    yield pd.DataFrame([(int(pid), *cell) for cell in table_cells(html)],
                                       columns=[f.name for f in CELL_SCHEMA.fields])

    return pages.select(id_col, html_col).mapInPandas(run, CELL_SCHEMA)
