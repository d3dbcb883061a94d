"""Spreadsheet workbooks (XLSX) held as file bytes, decoded on executors.

A workbook is a zip of XML parts; the decoder below reads the parts it
needs with the standard library inside a ``mapInPandas`` task, one file
at a time, and yields its rows in bounded batches.  It only turns cells
into text: header matching, column selection and required-column checks
are Spark expressions over its output.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoder runs in Python workers, which need not have this package on
# their path; its functions are therefore shipped with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_ROWS_SCHEMA = ("file_name string, sheets int, sheet_no int, sheet_name string, row_no bigint, "
                        "is_header boolean, cells array<string>")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show a day; those of a time alone stay numbers.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
_BATCH_ROWS = 10_000


def is_workbook(content: bytes) -> bool:
    """True when the bytes are a zip archive holding ``xl/workbook.xml``."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return "xl/workbook.xml" in z.namelist()
    except (zipfile.BadZipFile, ValueError):
        return False


def _text_of(element) -> str:
    """Concatenated text of the ``t`` elements under a string item (plain or rich)."""
    return "".join(t.text or "" for t in element.iter(_MAIN + "t"))


def _is_date_code(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dy]", cleaned, re.IGNORECASE))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(_MAIN + "numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    styles = set()
    xfs = root.find(_MAIN + "cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                styles.add(i)
    return styles


def plain_number(text: str) -> str:
    """A stored number in plain decimal, with no ``.0`` on whole numbers."""
    try:
        value = Decimal(text)
    except InvalidOperation:
        return text
    if value == value.to_integral_value():
        return str(int(value))
    rendered = format(value, "f")
    return rendered.rstrip("0").rstrip(".") if "." in rendered else rendered


def serial_date(text: str, base: dt.date) -> str:
    """A date-styled serial number as ``dd/MM/yyyy``."""
    try:
        days = int(Decimal(text).to_integral_value(rounding="ROUND_FLOOR"))
        return (base + dt.timedelta(days=days)).strftime("%d/%m/%Y")
    except (InvalidOperation, OverflowError, ValueError):
        return text


def _column_index(ref: str | None) -> int | None:
    if not ref:
        return None
    letters = re.match(r"[A-Z]+", ref)
    if not letters:
        return None
    index = 0
    for ch in letters.group(0):
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    root = ET.fromstring(z.read("xl/workbook.xml"))
    rels = {}
    try:
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(_PKG_REL + "Relationship"):
            target = rel.get("Target", "")
            target = target.lstrip("/") if target.startswith("/") else "xl/" + target
            rels[rel.get("Id")] = target
    except KeyError:
        pass
    sheets = []
    for i, sheet in enumerate(root.iter(_MAIN + "sheet"), start=1):
        part = rels.get(sheet.get(_REL + "id"), f"xl/worksheets/sheet{i}.xml")
        sheets.append((sheet.get("name"), part))
    return sheets


def _date_base(z: zipfile.ZipFile) -> dt.date:
    root = ET.fromstring(z.read("xl/workbook.xml"))
    pr = root.find(_MAIN + "workbookPr")
    if pr is not None and pr.get("date1904") in ("1", "true"):
        return dt.date(1904, 1, 1)
    return dt.date(1899, 12, 30)


def workbook_rows(file_name: str, content: bytes, all_sheets: bool = True) -> Iterator[tuple]:
    """Rows ``(file_name, sheets, sheet_no, sheet_name, row_no, is_header, cells)``.

    The first row of a sheet with any cell is its header.  Only rows with
    at least one cell are produced.  Text cells (shared or inline) are kept
    as stored, numbers are written in plain decimal and date-styled numbers
    become ``dd/MM/yyyy``; absent cells are null.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            for _, si in ET.iterparse(z.open("xl/sharedStrings.xml")):
                if si.tag == _MAIN + "si":
                    shared.append(_text_of(si))
                    si.clear()
        date_styles = _date_styles(z)
        base = _date_base(z)
        sheets = _sheet_parts(z)
        chosen = sheets if all_sheets else sheets[:1]
        for sheet_no, (sheet_name, part) in enumerate(chosen, start=1):
            if part not in names:
                continue
            header_done = False
            next_row = 1
            for _, row in ET.iterparse(z.open(part)):
                if row.tag != _MAIN + "row":
                    continue
                row_no = int(row.get("r") or next_row)
                next_row = row_no + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in row.iter(_MAIN + "c"):
                    col = _column_index(c.get("r"))
                    col = next_col if col is None else col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    v = c.find(_MAIN + "v")
                    if kind == "inlineStr":
                        node = c.find(_MAIN + "is")
                        value = _text_of(node) if node is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind in ("str", "e", "d"):
                        value = v.text
                    elif kind == "b":
                        value = "TRUE" if v.text.strip() == "1" else "FALSE"
                    elif int(c.get("s", "0") or 0) in date_styles:
                        value = serial_date(v.text, base)
                    else:
                        value = plain_number(v.text)
                    if value is not None:
                        cells[col] = value
                row.clear()
                if not cells:
                    continue
                width = max(cells) + 1
                yield (file_name, len(sheets), sheet_no, sheet_name, row_no, not header_done,
                       [cells.get(i) for i in range(width)])
                header_done = True


def _decode_batches(batches: Iterator[pd.DataFrame], all_sheets: bool) -> Iterator[pd.DataFrame]:
    columns = ["file_name", "sheets", "sheet_no", "sheet_name", "row_no", "is_header", "cells"]
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            if not is_workbook(content):
                continue
            chunk = []
            for row in workbook_rows(name, content, all_sheets):
                chunk.append(row)
                if len(chunk) >= _BATCH_ROWS:
                    yield pd.DataFrame(chunk, columns=columns)
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=columns)


def read_workbooks(files: DataFrame, all_sheets: bool = True) -> DataFrame:
    """Rows of every sheet (or only the first) of the workbooks in ``files``.

    ``files`` has ``file_name`` and ``content``.  Files are spread over
    tasks by rows, one file per Python call; a workbook is unsplittable, so
    parallelism is per file.
    """
    return files.select("file_name", "content").mapInPandas(
        lambda it: _decode_batches(it, all_sheets), WORKBOOK_ROWS_SCHEMA)


def workbook_states(files: DataFrame) -> DataFrame:
    """One row per file: its first sheet's ``header``, empty without one, or the ``error`` that stops reading it.

    The sheet is read to its end, so damage behind the header is found too.
    """
    def states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["file_name"], batch["content"]):
                header, error = [], None
                try:
                    if not is_workbook(content):
                        raise ValueError("not a workbook, or cut short")
                    for row in workbook_rows(name, content, all_sheets=False):
                        header = row[-1] if row[-2] else header
                except Exception as e:  # damaged files fail in many ways, and each is to be reported
                    header, error = [], f"{type(e).__name__}: {e}"
                rows.append((name, header, error))
            yield pd.DataFrame(rows, columns=["file_name", "header", "error"])

    return files.select("file_name", "content").mapInPandas(states, "file_name string, header array<string>, error string")


def with_header(rows: DataFrame, normalize) -> DataFrame:
    """Data rows with their sheet's header names, normalised by ``normalize``.

    Headers are one row per sheet; they are joined back on (file, sheet).
    """
    headers = rows.where("is_header").select(
        "file_name", "sheet_no", F.transform("cells", normalize).alias("header"))
    data = rows.where(~F.col("is_header"))
    return data.join(headers, ["file_name", "sheet_no"], "inner")


def cell(name_or_position: str | F.Column) -> F.Column:
    """The cell under a header name (exact match) or at a 1-based position column."""
    pos = (F.array_position(F.col("header"), name_or_position) if isinstance(name_or_position, str)
           else name_or_position)
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))
