"""Spreadsheet workbooks (.xlsx) to the raw grid table.

Spark has no spreadsheet source, so workbook files are listed with the
``binaryFile`` source and parsed inside the tasks by ``mapInPandas``: each
task opens its own files (an .xlsx file is a zip of XML parts) and emits one
row per sheet row. Files spread over the executors; no file passes through
the driver.

Cell text follows what a spreadsheet reader shows: shared and inline
strings as stored, whole numbers without a decimal point (``2021``, not
``2021.0``), other numbers in their shortest form, date-formatted numbers as
``YYYY-MM-DD HH:MM:SS``, and cached formula results. Rows count from the
first sheet row, blank rows included; cells are padded to the sheet width.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = "workbook string, sheet string, row_idx int, cells array<string>"
ROWS_PER_FRAME = 5000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_T, _V, _C = (f"{{{_NS['m']}}}{tag}" for tag in "tvc")
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    return _col_number(ref.rstrip("0123456789"))


@lru_cache(maxsize=None)
def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _row_index(ref: str) -> int:
    return int(re.search(r"[0-9]+", ref).group(0)) - 1


def _text(el) -> str:
    return "".join([t.text or "" for t in el.iter(_T)])


def _number_text(raw: str, is_date: bool) -> str:
    value = float(raw)
    if is_date:
        stamp = _EXCEL_EPOCH + _dt.timedelta(days=value)
        return stamp.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dy]|m{3,}|h:mm", code))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, zip member) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{_PKG_REL_NS}}}Relationship")}
    out = []
    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(f"{{{_REL_NS}}}id")]
        member = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), member))
    return out


def parse_workbook(name: str, content: bytes) -> Iterator[tuple[str, str, int, list]]:
    """Yield (workbook, sheet, row_idx, cells) for every row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        try:
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        except KeyError:
            shared = []
        date_styles = _date_styles(zf)
        for sheet, member in _sheet_parts(zf):
            root = ET.fromstring(zf.read(member))
            rows: dict[int, dict[int, str]] = {}
            width, height = 0, 0
            dim = root.find("m:dimension", _NS)
            if dim is not None and ":" in dim.get("ref", ""):
                last = dim.get("ref").split(":")[1]
                width, height = _col_index(last) + 1, _row_index(last) + 1
            for row in root.iterfind("m:sheetData/m:row", _NS):
                r = int(row.get("r")) - 1
                height = max(height, r + 1)
                cells = rows.setdefault(r, {})
                for c in row:
                    if c.tag != _C:
                        continue
                    col = _col_index(c.get("r"))
                    kind = c.get("t", "n")
                    v = c.find(_V)
                    if kind == "inlineStr":
                        value = _text(c)
                    elif v is None or v.text is None:
                        continue
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "True" if v.text == "1" else "False"
                    elif kind in ("str", "e"):
                        value = v.text
                    else:
                        value = _number_text(v.text, int(c.get("s", "0")) in date_styles)
                    cells[col] = value
                    width = max(width, col + 1)
            for r in range(height):
                found = rows.get(r, {})
                yield name, sheet, r, [found.get(i) for i in range(width)]


def _together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of some thousand: handing over a frame for each small
    workbook takes longer than parsing it."""
    held, rows = [], 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= ROWS_PER_FRAME:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _parse_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = list(parse_workbook(posixpath.basename(path), bytes(content)))
            if out:
                yield pd.DataFrame(out, columns=["workbook", "sheet", "row_idx", "cells"])


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every sheet row of every workbook file in ``folder`` as a grid row.

    The parser travels with the task (pickled by value), so executors need
    only pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return _files(spark, folder, pattern).select("path", "content").mapInPandas(lambda batches: _together(_parse_partitions(batches)), GRID_SCHEMA)


def workbook_times(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """When each workbook file of ``folder`` was last modified, one row per
    ``workbook`` name. The files are listed, not opened."""
    name = F.element_at(F.split("path", "/"), -1).alias("workbook")
    return _files(spark, folder, pattern).groupBy(name).agg(
        F.max("modificationTime").cast("timestamp_ntz").alias("received_at"))


DELIVERY_SCHEMA = f"path string, delivered timestamp, problem string, {GRID_SCHEMA}"


def _open_deliveries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, delivered, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
            name = posixpath.basename(path)
            try:
                rows, problem = list(parse_workbook(name, bytes(content))), None
            except MemoryError:
                raise
            except Exception as error:  # whatever is wrong with one file must not stop the others
                rows, problem = [], f"{type(error).__name__}: {error}"
            yield pd.DataFrame([(path, delivered, problem, *row) for row in [(name, None, None, None), *rows]],
                               columns=["path", "delivered", "problem", "workbook", "sheet", "row_idx", "cells"]).astype({"row_idx": "Int32"})


def open_deliveries(files: DataFrame) -> DataFrame:
    """Grid rows of delivered workbook files, with the file's path and time.

    Every file also gives one row without a sheet. Where the file is no readable
    workbook, that row is the only one and names the ``problem``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "modificationTime", "content").mapInPandas(lambda batches: _together(_open_deliveries(batches)), DELIVERY_SCHEMA)


def stream_workbooks(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbook files as a stream, as they arrive in ``folder`` or folders below it.

    Spark looks up the files of a batch in up to ten thousand tasks, one for each, most
    of which is overhead. Where the session still has that setting, lower it.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    reader = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
              # By default, files a week older than the newest are passed over.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
