"""Workbook files: folder listing and decoding xlsx bytes into sheet grids.

A workbook is one file and cannot be split, so each file is decoded by one
task; files are spread over tasks by the scan. The output is the headerless
grid the balance-sheet flow reads: ``(file_id, source_name, sheet_idx,
row_idx, cells)``, one row per sheet row, ``cells`` the cell texts left to
right with null for an empty cell.

xlsx is a zip of XML parts and is read with the standard library. Legacy
binary ``.xls`` needs a codec that is not bundled here; such files decode to
no rows and are reported by ``decode_failures``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.session import ship_package

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)([0-9]+)")

GRID_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("sheet_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def render_number(v: str) -> str:
    """Numeric cell text: whole numbers without ``.0`` or an exponent."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def decode_xlsx(content: bytes) -> list[tuple[int, int, list[str | None]]]:
    """(sheet_idx, row_idx, cells) for every row element of every sheet, in
    workbook sheet order."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    out = []
    for sheet_idx, sh in enumerate(book.findall("m:sheets/m:sheet", _NS)):
        target = targets[sh.get(f"{{{_NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        ws = ET.fromstring(zf.read(path))
        for pos, row in enumerate(ws.findall("m:sheetData/m:row", _NS)):
            row_idx = int(row.get("r")) - 1 if row.get("r") else pos
            cells: list[str | None] = []
            for i, c in enumerate(row.findall("m:c", _NS)):
                m = _REF.match(c.get("r") or "")
                col = _col_index(m.group(1)) if m else len(cells)
                while len(cells) < col:
                    cells.append(None)
                t = c.get("t")
                v = c.find("m:v", _NS)
                if t == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    val = _text(is_) if is_ is not None else None
                elif v is None:
                    val = None
                elif t == "s":
                    val = shared[int(v.text)]
                elif t in ("str", "e"):
                    val = v.text or ""
                elif t == "b":
                    val = "True" if v.text == "1" else "False"
                else:
                    val = render_number(v.text or "")
                cells.append(val)
            out.append((sheet_idx, row_idx, cells))
    return out


def _decoded(content: bytes | None) -> tuple[list, str | None]:
    """The file's grid, or the reason why it has none."""
    try:
        return decode_xlsx(bytes(content)), None
    except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError, TypeError) as e:
        return [], f"{type(e).__name__}: {e}"


def decode_failures(files: DataFrame) -> DataFrame:
    """``file_id`` and ``reason`` of each file that ``decode_workbooks`` cannot decode."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            reasons = [(fid, _decoded(content)[1]) for fid, content in zip(pdf["file_id"], pdf["content"])]
            yield pd.DataFrame([r for r in reasons if r[1] is not None], columns=["file_id", "reason"])

    return files.select("file_id", "content").mapInPandas(run, "file_id string, reason string")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet grids of workbook files ``(file_id, source_name, content)``.
    A file that cannot be decoded gives no rows; ``decode_failures`` lists it."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for fid, name, content in zip(pdf["file_id"], pdf["source_name"], pdf["content"]):
                rows.extend((fid, name, s, r, cells) for s, r, cells in _decoded(content)[0])
            yield pd.DataFrame(rows, columns=GRID_SCHEMA.names)

    return files.select("file_id", "source_name", "content").mapInPandas(run, GRID_SCHEMA)


def list_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """xls/xlsx files directly in ``folder`` (extension in any case), with the
    path as file id, name, modified time, content digest, size and bytes."""
    return workbook_files(spark.read.format("binaryFile").load(folder))


def workbook_files(files: DataFrame) -> DataFrame:
    """The xls/xlsx files among rows of Spark's ``binaryFile`` source."""
    name = F.element_at(F.split("path", "/"), -1)
    return files.where(F.lower(name).rlike(r"\.xlsx?$")).select(
        F.col("path").alias("file_id"),
        name.alias("file_name"),
        F.col("modificationTime").alias("modified_time"),
        F.md5("content").alias("md5_checksum"),
        F.col("length").alias("size_bytes"),
        F.lit(False).alias("trashed"),
        "content",
    )
