"""Workbook decoding and the folder listing, on xlsx files built here."""

import io
import os
import tempfile
import zipfile

from ledgerlark.plans.balance import balance_lines, sheet_body
from ledgerlark.sources.workbook import decode_failures, decode_workbooks, decode_xlsx, list_workbook_files

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_xlsx(sheets):
    """A minimal xlsx: sheets is a list of {row_number: {ref: (type, value)}};
    strings go to the shared-string table, numbers are numeric cells."""
    shared = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = []
        for i, rows in enumerate(sheets):
            xml_rows = []
            for r in sorted(rows):
                cells = []
                for ref, (kind, val) in rows[r].items():
                    if kind == "s":
                        shared.append(val)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{val}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
            names.append(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="r{i}"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{"".join(names)}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="r{i}" Type="ws" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f"<si><r><t>{v[:2]}</t></r><r><t>{v[2:]}</t></r></si>" for v in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()


def balance_workbook():
    first = {
        1: {"A1": ("s", "Example Co")},
        2: {"A2": ("s", "Chỉ tiêu"), "B2": ("s", "Mã số"), "C2": ("s", "Số cuối kỳ"), "D2": ("s", "Số đầu kỳ")},
        3: {"A3": ("s", "Cash"), "B3": ("n", "110"), "C3": ("n", "1234567.0"), "D3": ("s", "1,000")},
        4: {"A4": ("s", "Assets")},
        6: {"A6": ("s", "Provision"), "B6": ("s", "122"), "C6": ("s", "(500)"), "D6": ("n", "-200")},
    }
    second = {1: {"B1": ("s", "no header here")}}
    return build_xlsx([first, second])


def test_decode_xlsx():
    grid = decode_xlsx(balance_workbook())
    assert grid[0] == (0, 0, ["Example Co"])
    assert grid[2] == (0, 2, ["Cash", "110", "1234567", "1,000"])
    assert grid[3] == (0, 3, ["Assets"])
    assert grid[4] == (0, 5, ["Provision", "122", "(500)", "-200"])
    assert grid[5] == (1, 0, [None, "no header here"])


def test_workbooks_to_lines(spark):
    files = spark.createDataFrame(
        [("f1", "bs_20250930.xlsx", balance_workbook()), ("f2", "broken.xlsx", b"not a zip")],
        "file_id string, source_name string, content binary",
    )
    grid = decode_workbooks(files)
    lines = {r["code"]: r for r in balance_lines(sheet_body(grid)).collect()}
    assert set(lines) == {"110", "122"}
    assert int(lines["110"]["end_of_period"]) == 1234567 and int(lines["110"]["begin_of_period"]) == 1000
    assert lines["122"]["end_of_period"] is None and int(lines["122"]["begin_of_period"]) == -200
    assert lines["110"]["period"] == 20250930


def test_unreadable_workbooks_are_listed(spark):
    # the unreadable contents are made up for this test
    files = [("good", "a.xlsx", balance_workbook()), ("old", "b.xls", b"\xd0\xcf\x11\xe0 not a zip"), ("none", "c.xlsx", None)]
    files = spark.createDataFrame(files, "file_id string, source_name string, content binary")
    assert {r.file_id: r.reason.split(":")[0] for r in decode_failures(files).collect()} == {"old": "BadZipFile", "none": "TypeError"}
    assert {r.file_id for r in decode_workbooks(files).collect()} == {"good"}


def test_folder_listing(spark):
    folder = tempfile.mkdtemp(prefix="drive-")
    for name, data in [("a_20250331.XLSX", balance_workbook()), ("b.xls", b"x"), ("c.pdf", b"%PDF"), ("d.csv", b"a,b")]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    files = {r["file_name"]: r for r in list_workbook_files(spark, folder).collect()}
    assert set(files) == {"a_20250331.XLSX", "b.xls"}
    assert files["b.xls"]["size_bytes"] == 1
    import hashlib

    assert files["b.xls"]["md5_checksum"] == hashlib.md5(b"x").hexdigest()
