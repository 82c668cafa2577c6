"""Spreadsheet workbooks (.xlsx) read on the executors.

A workbook is a zip of XML parts. Each task opens the workbooks it was
given by the ``binaryFile`` source and reads the first sheet with the
standard library, emitting long rows (path, row, column, value); headers
are taken from the first row and trimmed. Sheets are read row by row, so a
task never holds the cells of a whole sheet. No spreadsheet library is needed
and no workbook passes through the driver.
"""

from __future__ import annotations

import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_TAG = f"{{{_NS['m']}}}"
LONG_SCHEMA = "path string, row int, column string, value string"
_ARROW_SCHEMA = pa.schema({"path": pa.string(), "row": pa.int32(), "column": pa.string(), "value": pa.string()})
CELLS_PER_BATCH = 20_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _elements(part: IO[bytes], name: str, parent: str) -> Iterator[ET.Element]:
    """Each element ``name`` in ``parent``, which is emptied afterwards."""
    holder = None
    for event, element in ET.iterparse(part, ["start", "end"]):
        if event == "start":
            if element.tag == _TAG + parent:
                holder = element
        elif element.tag == _TAG + name and holder is not None:
            yield element
            holder.clear()


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_TAG}t"))


def first_sheet_rows(workbook: IO[bytes]) -> Iterator[list[str | None]]:
    """Cell texts of the first sheet, row by row (shared, inline and numeric cells)."""
    z = zipfile.ZipFile(workbook)
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as part:
            shared = [_text(si) for si in _elements(part, "si", "sst")]
    with z.open(_first_sheet_part(z)) as part:
        for row in _elements(part, "row", "sheetData"):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind, ref = c.get("t"), c.get("r")
                if kind == "inlineStr":
                    text = _text(c)
                else:
                    v = c.find("m:v", _NS)
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = shared[int(text)]
                cells[_column_index(ref) if ref else len(cells)] = text
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def _long_rows(path: str, workbook: IO[bytes]) -> Iterator[tuple[str, int, str, str | None]]:
    rows = first_sheet_rows(workbook)
    header = [(h or "").strip() for h in next(rows, [])]
    for r, values in enumerate(rows, start=1):
        for i, name in enumerate(header):
            if name:
                yield path, r, name, values[i] if i < len(values) else None


def _explode_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            cells = _long_rows(path.as_py(), pa.BufferReader(content.as_buffer()))
            while some := list(islice(cells, CELLS_PER_BATCH)):
                yield pa.record_batch([*zip(*some)], schema=_ARROW_SCHEMA)


def excel_scan_long(spark: SparkSession, folder: str) -> DataFrame:
    """(path, row, column, value) for the first sheet of every .xlsx workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInArrow(_explode_workbooks, LONG_SCHEMA)


def excel_scan(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The first sheet of every workbook in ``folder`` as one table with the given (trimmed) headers.

    Columns are text; a workbook without one of them gives nulls there.
    """
    long = excel_scan_long(spark, folder)
    return (long.groupBy("path", "row").pivot("column", columns).agg(F.first("value"))
            .select("path", "row", *columns))
