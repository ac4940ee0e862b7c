"""HTML pages, XLSX workbooks and pickled frames, decoded file by file.

These formats cannot be split, so the unit of parallelism is the file:
Spark's ``binaryFile`` source lists the files and ``mapInPandas`` decodes
each one on an executor with the Python standard library (``html.parser``,
``zipfile`` and ``xml.etree``, ``pickle``). The decoders emit text cells for
a requested list of columns; typing happens afterwards with Spark casts.
Each file must fit in one executor's memory; convert large ones to Parquet
once.
"""

from __future__ import annotations

import io
import pickle
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from storeloom.sources.text_files import normalize_name


def _files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths)).select(
        "path", "content"
    )


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(["path string"] + [f"`{c}` string" for c in columns])


def _frame(path: str, header: list[str], rows: list[list[str | None]], columns: Sequence[str]) -> pd.DataFrame:
    """Cells of one file as a frame of the requested columns.

    Headers are normalized to staging names before matching.
    """
    pos = {normalize_name(h): i for i, h in enumerate(header)}
    out = {"path": [path] * len(rows)}
    for c in columns:
        i = pos.get(c)
        out[c] = [(r[i] if i is not None and i < len(r) else None) for r in rows]
    return pd.DataFrame(out, columns=["path", *columns])


# ---------------------------------------------------------------- HTML

class _FirstTable(HTMLParser):
    """Collects the cells of the first ``<table>`` of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str | None]] = []
        self._depth = 0
        self._done = False
        self._row: list[str | None] | None = None
        self._cell: list[str] | None = None
        self._has_content = False

    def handle_starttag(self, tag, attrs):
        if self._done:
            return
        if tag == "table":
            self._depth += 1
        elif self._depth == 1 and tag == "tr":
            self._row = []
        elif self._depth == 1 and tag in ("td", "th") and self._row is not None:
            self._cell = []
            self._has_content = False
        elif self._cell is not None:
            self._has_content = True

    def handle_endtag(self, tag):
        if self._done:
            return
        if tag in ("td", "th") and self._cell is not None and self._row is not None:
            text = "".join(self._cell)
            self._row.append(text if (text != "" or self._has_content) else None)
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.rows.append(self._row)
            self._row = None
        elif tag == "table":
            self._depth -= 1
            if self._depth == 0:
                self._done = True

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
            self._has_content = True


def html_first_table(content: bytes) -> list[list[str | None]]:
    """Rows of cells of the first table of a page.

    A cell with no content at all is NULL; a cell holding anything, even an
    empty element such as ``<span></span>``, is text (possibly empty).
    """
    parser = _FirstTable()
    parser.feed(content.decode("utf-8"))
    parser.close()
    return parser.rows


def scan_html_tables(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Data rows of the first table of every page, by header name, as text."""
    cols = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = html_first_table(bytes(content))
                if rows:
                    header = [h or "" for h in rows[0]]
                    yield _frame(path, header, rows[1:], cols)

    return _files(spark, paths).mapInPandas(decode, _schema(cols))


# ---------------------------------------------------------------- XLSX

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def xlsx_first_sheet(content: bytes) -> list[list[str | None]]:
    """Cell text of the first worksheet, row by row; absent cells are NULL."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                val = _text(c)
            else:
                v = c.find("m:v", _NS)
                if v is None:
                    continue
                val = shared[int(v.text)] if kind == "s" else v.text
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def scan_xlsx(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Data rows of the first sheet of every workbook (first row is the header)."""
    cols = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = xlsx_first_sheet(bytes(content))
                if rows:
                    header = [h or "" for h in rows[0]]
                    yield _frame(path, header, rows[1:], cols)

    return _files(spark, paths).mapInPandas(decode, _schema(cols))


# ---------------------------------------------------------------- pickle

class UntrustedPickle(PermissionError):
    """Unpickling runs code from the file, so untrusted sources are refused."""


def _cell(v) -> str | None:
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def unpickle_rows(content: bytes, columns: Sequence[str]) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a pickled frame, list of records, array or single row.

    A 1 x n x m array is squeezed to n x m and takes ``columns`` as names.
    """
    obj = pickle.loads(content)
    if isinstance(obj, pd.DataFrame):
        frame = obj
    elif isinstance(obj, pd.Series):
        frame = obj.to_frame().T
    elif isinstance(obj, dict):
        frame = pd.DataFrame([obj])
    elif hasattr(obj, "shape") and hasattr(obj, "ndim"):
        arr = obj
        while arr.ndim > 2 and arr.shape[0] == 1:
            arr = arr[0]
        frame = pd.DataFrame(arr.tolist(), columns=list(columns)[: arr.shape[-1]])
    elif isinstance(obj, (list, tuple)):
        items = list(obj)
        if items and isinstance(items[0], dict):
            frame = pd.DataFrame(items)
        else:
            frame = pd.DataFrame([list(r) for r in items], columns=list(columns))
    else:
        raise TypeError(f"unsupported pickled object {type(obj).__name__}")
    header = [str(c) for c in frame.columns]
    rows = [[_cell(v) for v in rec] for rec in frame.itertuples(index=False, name=None)]
    return header, rows


def scan_pickle(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                trusted: bool = False) -> DataFrame:
    """Rows of pickled data, as text, only from a source marked trusted.

    With ``trusted`` false nothing is listed or decoded and
    :class:`UntrustedPickle` is raised.
    """
    if not trusted:
        raise UntrustedPickle("pickled sources run code when read; pass trusted=True only for known files")
    cols = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                header, rows = unpickle_rows(bytes(content), cols)
                yield _frame(path, header, rows, cols)

    return _files(spark, paths).mapInPandas(decode, _schema(cols))
