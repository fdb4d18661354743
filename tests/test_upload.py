"""Upload normalisation: the records against a plain-Python reading of the
upload rules, and the JSON records as an exact round trip of the records."""

import re

from pyspark.sql import functions as F

from ledgerlark.plans import balance
from ledgerlark.sources.tables import read_table

from .frames import spark_rows, _norm

NUMBER = re.compile(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def _lenient(text):
    if text is None:
        return None
    t = text.replace(",", "").replace(" ", "")
    return float(t) if NUMBER.match(t) else None


def _records_brute(grid_rows):
    sheets = {}
    for r in grid_rows:
        if r["sheet_idx"] == 0:
            sheets.setdefault(r["file_id"], []).append(r)
    out = []
    for file_id, rows in sheets.items():
        hits = [r["row_idx"] for r in rows if any(c is not None and balance.UPLOAD_HEADER_MARKER in c for c in r["cells"])]
        if not hits:
            continue
        header = min(hits)
        for r in rows:
            cells = list(r["cells"]) + [None] * 4
            if r["row_idx"] <= header or cells[1] is None:
                continue
            m = re.search(r"[0-9]{8}", r["source_name"])
            out.append((file_id, r["row_idx"], m.group(0) if m else None, cells[1], _lenient(cells[2]), _lenient(cells[3]), cells[0], r["source_name"], balance.REPORT_TYPE))
    return out


def _check(spark, grid):
    records = balance.upload_records(grid)
    cols = ["file_id", "row_idx", "period", "ma_cod", "cuoi_ky", "dau_ky", "chi_tieu", "source_name", "report_type"]
    expected = _records_brute([r.asDict() for r in grid.collect()])
    assert spark_rows(records, cols) == sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: tuple((x is None, str(x)) for x in r))
    # JSON back to records gives the records exactly, nulls included
    js = balance.upload_json(records)
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(balance.UPLOAD_JSON_FIELDS, ["string", "string", "double", "double", "string", "string", "string"]))
    back = js.select("file_id", "row_idx", F.from_json("record", schema).alias("j")).select(
        "file_id", "row_idx", *[F.col(f"j.`{n}`").alias(c) for n, c in zip(balance.UPLOAD_JSON_FIELDS, cols[2:])]
    )
    assert spark_rows(back, cols) == spark_rows(records, cols)
    assert js.where(~F.col("record").contains('"Cuối kỳ":')).count() == 0
    return len(expected)


def test_upload_records_on_stored_sheets(spark, sf001):
    assert _check(spark, read_table(spark, sf001, "sheet_rows", balance.GRID_COLUMNS)) > 0


def test_upload_records_on_hand_rows(spark):
    rows = [
        # header on row 1 of sheet 0; the marker is case-sensitive
        ("f1", "BCTC_20240331.xlsx", 0, 0, ["mã số", "x", None, None]),
        ("f1", "BCTC_20240331.xlsx", 0, 1, ["Chỉ tiêu", "Mã số", "Cuối kỳ", "Đầu kỳ"]),
        ("f1", "BCTC_20240331.xlsx", 0, 2, ["Tiền", "110", "1,234.5", " 7 000 "]),
        ("f1", "BCTC_20240331.xlsx", 0, 3, ["Không mã", None, "5", "6"]),
        ("f1", "BCTC_20240331.xlsx", 0, 4, ["Chữ", "411a", "abc", "-"]),
        ("f1", "BCTC_20240331.xlsx", 0, 5, ["Ngắn", "120"]),
        # other sheets are not read
        ("f1", "BCTC_20240331.xlsx", 1, 9, ["Khác", "130", "1", "2"]),
        # no period in the name, marker inside a longer cell
        ("f2", "upload.xlsx", 0, 3, [None, "Mã số (code)", None, None]),
        ("f2", "upload.xlsx", 0, 4, ["Tổng", "270", "0", "0"]),
        # no marker at all: no rows
        ("f3", "BCTC_20231231.xlsx", 0, 0, ["a", "b", "1", "2"]),
    ]
    grid = spark.createDataFrame(rows, "file_id string, source_name string, sheet_idx int, row_idx int, cells array<string>")
    assert _check(spark, grid) == 4
    got = {(r["file_id"], r["row_idx"]): r for r in balance.upload_records(grid).collect()}
    assert got[("f1", 2)]["cuoi_ky"] == 1234.5 and got[("f1", 2)]["dau_ky"] == 7000.0
    assert got[("f1", 4)]["cuoi_ky"] is None and got[("f2", 4)]["period"] is None
