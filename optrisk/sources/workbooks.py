"""Workbook scans: the first sheet of every ``.xlsx`` file in a folder.

Files are listed and read by Spark's ``binaryFile`` source and parsed in
parallel, one task handling many files, by a small extractor that reads the
sheet XML with the standard library. Plain cells are found by a pattern; a sheet with anything else
is parsed as a tree. A workbook is a zip archive and cannot
be split, so each file is parsed whole by one task.

Workbooks lie in the folder as they are or packed in ``.zip`` archives, which count as
unpacked where they lie. Spark's driver keeps an entry for every file that it lists, so
deliveries of very many small workbooks are better packed, some tens of MB to an archive.

The grid scan keeps the sheet's positional layout: one row per sheet row
(``row_no`` from the sheet itself, 0-based, empty rows included), cells as
text left to right, blank cells NULL, every row as wide as the sheet. The
cells present decide the size, not the one the sheet declares. Date cells
become ISO text in either of the two date systems. The
table scan names columns after each sheet's first row.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from xml.etree import ElementTree as ET

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optrisk.functions.text import clean_cell

GRID_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Names written out in full are looked up without parsing a path for every cell.
_CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


@lru_cache(100_000)
def _column_of(ref: str | None) -> int | None:
    """The 0-based column of a cell reference such as ``C7``."""
    found = _REF.match(ref or "")
    return _col_index(found.group(1)) if found else None


def _text(el) -> str:
    if len(el) == 1 and el[0].tag == _TEXT:
        return el[0].text or ""
    return "".join(t.text or "" for t in el.iter(_TEXT))


#: A sheet's rows as (row number, cells), each cell as (reference, style, type, inline text, value), "" for what it lacks.
SheetRows = Iterator[tuple[str, Iterable[tuple[str, str, str, str, str]]]]

# Cells as spreadsheet programs write them: attributes in this order, one value or one plain text, no formula.
_PLAIN_CELL = re.compile(
    r'<c(?: r="([A-Z]+[0-9]+)")?(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?'
    r'(?:/>|>(?:<is><t(?: xml:space="preserve")?>([^<]*)</t></is>|<v>([^<]*)</v>)</c>)'
)
_PLAIN_ROW = re.compile(r'(?: r="([0-9]+)")?[^>]*>')
_PLAIN_HEAD = re.compile(rf'(?:<\?xml version="1.0" encoding="UTF-8"[^>]*>)?\s*<worksheet [^<]*\bxmlns="{re.escape(_NS["m"])}"', re.I)


def _unescaped(text: str) -> str:
    """Text between two tags as an XML parser reads it."""
    return ET.fromstring(f"<t>{text}</t>").text or "" if "&" in text or "\r" in text else text


def _plain_rows(content: bytes) -> list | None:
    """``SheetRows`` of a sheet that holds plain cells only, found without building its tree; None for any other sheet."""
    try:
        xml = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    start, end = xml.find("<sheetData>"), xml.rfind("</sheetData>")
    if not _PLAIN_HEAD.match(xml) or not 0 <= start < end or xml.find("<!") >= 0 or xml.find("<?", 2) >= 0:
        return None
    rows = []
    for row in xml[start + len("<sheetData>") : end].split("<row")[1:]:
        cells = _PLAIN_CELL.findall(row)
        if len(cells) != row.count("<c"):
            return None
        if "&" in row or "\r" in row:
            cells = [(*c[:3], _unescaped(c[3]), _unescaped(c[4])) for c in cells]
        rows.append((_PLAIN_ROW.match(row).group(1), cells))
    return rows


def _parsed_rows(content: bytes) -> SheetRows:
    """``SheetRows`` of any sheet."""
    for row in ET.fromstring(content).iterfind("m:sheetData/m:row", _NS):
        cells = []
        for c in row.findall(_CELL):
            inline, value = c.find(_INLINE), c.find(_VALUE)
            texts = "" if inline is None else _text(inline), "" if value is None else value.text or ""
            cells.append((c.get("r", ""), c.get("s", ""), c.get("t", ""), *texts))
        yield row.get("r"), cells


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


#: Number formats 14 to 22 and 45 to 47 are dates and times in every workbook.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    formats = set(_DATE_FORMATS)
    for f in styles.iterfind("m:numFmts/m:numFmt", _NS):
        shown = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", ""))
        if re.search("[dmyhs]", shown, re.I):
            formats.add(int(f.get("numFmtId")))
    cells = styles.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(cells) if int(xf.get("numFmtId", 0)) in formats}


def date_text(number: str, from_1904: bool) -> str:
    """A date cell's day number as ISO text, with the time if it has one."""
    days = float(number)
    if from_1904:
        start = dt.datetime(1904, 1, 1)
    else:  # the system that counts from 1900 has a 29 February 1900
        start = dt.datetime(1899, 12, 30 if days >= 60 else 31)
    moment = start + dt.timedelta(seconds=round(days * 86400))
    return moment.date().isoformat() if days == int(days) else moment.isoformat(" ")


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text cells, padded to the widest row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        settings = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        sheet = z.read(_first_sheet_path(z))
    found = _plain_rows(sheet)
    rows: list[list[str | None]] = []
    for at, row in _parsed_rows(sheet) if found is None else found:
        number = int(at or len(rows) + 1)
        rows += [[] for _ in range(number - len(rows))]
        cells = rows[number - 1]
        for ref, style, kind, inline, value in row:
            column = _column_of(ref)
            if column is None:
                column = len(cells)
            if column >= len(cells):
                cells += [None] * (column + 1 - len(cells))
            if kind == "inlineStr":
                cells[column] = inline
            elif not value:
                continue
            elif kind == "s":
                cells[column] = shared[int(value)]
            elif kind == "b":
                cells[column] = "TRUE" if value == "1" else "FALSE"
            elif kind in ("", "n") and int(style or 0) in dates:
                cells[column] = date_text(value, from_1904)
            else:
                cells[column] = value
    width = max(map(len, rows), default=0)
    return [cells + [None] * (width - len(cells)) for cells in rows]


def _relative(path: str, root: str) -> str:
    cut = path.find(root)
    return path[cut + len(root):].lstrip("/") if cut >= 0 else path


#: Options of Spark's ``binaryFile`` source for a folder of workbooks and archives of workbooks.
WORKBOOK_FILES = {"pathGlobFilter": "*.{xlsx,zip}", "recursiveFileLookup": "true"}
#: Sheet rows that a task hands back to Spark together.
_BATCH_ROWS = 8192


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content`` of every workbook, or archive of workbooks, under ``folder``."""
    return spark.read.format("binaryFile").options(**WORKBOOK_FILES).load(folder).select("path", "content")


def workbooks_in(path: str, content: bytes, root: str) -> Iterator[tuple[str, bytes]]:
    """The path below ``root`` and the content of a workbook, or of every workbook in an archive."""
    file = _relative(path, root)
    if not file.endswith(".zip"):
        yield file, content
        return
    folder = file[: file.rfind("/") + 1]
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for name in z.namelist():
            if name.endswith(".xlsx"):
                yield folder + name, z.read(name)


def parse_workbook_grids(files: DataFrame, folder: str) -> DataFrame:
    """``file, row_no, cells`` of the first sheets of ``files``; ``file`` is the path below ``folder``."""
    root = folder.rstrip("/").split(":", 1)[-1]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbers, cells = [], [], []

        def batch_of_rows() -> pa.RecordBatch:
            columns = [pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(cells, pa.list_(pa.string()))]
            return pa.RecordBatch.from_arrays(columns, GRID_SCHEMA.names)

        for batch in batches:
            for path, content in zip(*batch.columns):
                for file, workbook in workbooks_in(path.as_py(), content.as_py(), root):
                    rows = read_first_sheet(workbook)
                    names += [file] * len(rows)
                    numbers += range(len(rows))
                    cells += rows
                    if len(cells) >= _BATCH_ROWS:
                        yield batch_of_rows()
                        names, numbers, cells = [], [], []
        yield batch_of_rows()

    return files.select("path", "content").mapInArrow(parse, GRID_SCHEMA)


def scan_workbook_grid(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, row_no, cells)`` for the first sheet of every workbook under ``folder``.

    ``file`` is the workbook's path relative to ``folder``.
    """
    return parse_workbook_grids(workbook_files(spark, folder), folder)


def scan_workbook_table(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Each workbook's first sheet as a table named by its first row.

    The header is the first row with a filled cell; its cells are cleaned
    (U+00A0 deleted, outer white space stripped) and the rows after it
    form the table: ``file``, ``row_no`` and one text column for each of
    ``columns``, NULL where a sheet lacks it. The header travels with each row, so
    every workbook is parsed once; without ``columns`` a pass before that gathers all header names.
    """
    root = folder.rstrip("/").split(":", 1)[-1]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = (workbooks_in(path, bytes(content), root) for path, content in zip(batch["path"], batch["content"]))
            for file, workbook in chain.from_iterable(packed):
                rows = read_first_sheet(workbook)
                top = next((i for i, cells in enumerate(rows) if any(c is not None for c in cells)), len(rows))
                body = rows[top + 1 :]
                yield pd.DataFrame(
                    {
                        "file": file,
                        "row_no": range(top + 1, len(rows)),
                        "header": rows[top : top + 1] * len(body),
                        "cells": body,
                    }
                )

    schema = T.StructType([*GRID_SCHEMA.fields[:2], T.StructField("header", GRID_SCHEMA["cells"].dataType), GRID_SCHEMA["cells"]])
    table = workbook_files(spark, folder).mapInPandas(parse, schema)
    table = table.withColumn("header", F.transform("header", clean_cell))
    if columns is None:
        names = table.select(F.explode("header").alias("name")).dropna().distinct()
        columns = sorted(r.name for r in names.collect())
    place = {name: F.array_position("header", name) for name in columns}
    cells = [F.when(at > 0, F.get("cells", (at - 1).cast("int"))).alias(name) for name, at in place.items()]
    return table.select("file", "row_no", *cells)


#: Headers of price workbooks and the raw bars' columns.
PRICE_WORKBOOK_COLUMNS = {
    "Ticker": ("ticker", "string"),
    "Date": ("bar_date", "date"),
    "Open": ("open", "double"),
    "High": ("high", "double"),
    "Low": ("low", "double"),
    "Close": ("close", "double"),
    "Adj Close": ("adj_close", "double"),
    "Volume": ("volume", "double"),
    "Loaded At": ("loaded_at", "timestamp"),
}


def read_price_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily bars from the price workbooks under ``folder``; what cannot be read as its type is NULL."""
    table = scan_workbook_table(spark, folder, list(PRICE_WORKBOOK_COLUMNS))
    return table.select(*(F.col(h).try_cast(kind).alias(c) for h, (c, kind) in PRICE_WORKBOOK_COLUMNS.items()))
