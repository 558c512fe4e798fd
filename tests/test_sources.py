"""Sources and sinks: CSV export round trip, vendor CSV text, workbook reading."""

from __future__ import annotations

import io
import zipfile
from optrisk.sources.workbooks import read_first_sheet


def _tiny_workbook() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Target="worksheets/data.xml" Type="ws"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}><si><t>Calls</t></si><si><r><t>Contract </t></r><r><t>Name</t></r></si></sst>")
        z.writestr(
            "xl/worksheets/data.xml",
            f'<worksheet {ns}><dimension ref="A1:C4"/><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>45.31</v></c></row>'
            '<row r="4"><c r="B4" t="inlineStr"><is><t>x</t></is></c><c r="C4" t="b"><v>1</v></c></row>'
            "</sheetData></worksheet>",
        )
    return buf.getvalue()


def test_first_sheet_reader_keeps_positions():
    assert read_first_sheet(_tiny_workbook()) == [
        ["Calls", None, None],
        ["Contract Name", None, "45.31"],
        [None, None, None],
        [None, "x", "TRUE"],
    ]


def test_workbook_scans_read_a_folder(spark, scratch):
    import os

    from optrisk.sources.workbooks import scan_workbook_grid, scan_workbook_table

    os.makedirs(f"{scratch}/books/a", exist_ok=True)
    for name in ("a/one.xlsx", "two.xlsx"):
        with open(f"{scratch}/books/{name}", "wb") as f:
            f.write(_tiny_workbook())
    grid = scan_workbook_grid(spark, f"{scratch}/books").orderBy("file", "row_no").collect()
    assert [(r.file, r.row_no) for r in grid] == [("a/one.xlsx", i) for i in range(4)] + [("two.xlsx", i) for i in range(4)]
    table = scan_workbook_table(spark, f"{scratch}/books")
    assert table.columns == ["file", "row_no", "Calls"]
    rows = sorted((r.file, r.row_no, r.Calls) for r in table.collect())
    assert rows == [("a/one.xlsx", 1, "Contract Name"), ("a/one.xlsx", 2, None), ("a/one.xlsx", 3, None),
                    ("two.xlsx", 1, "Contract Name"), ("two.xlsx", 2, None), ("two.xlsx", 3, None)]


def test_archives_of_workbooks_count_as_unpacked(spark, scratch):
    import os

    from optrisk.sources.workbooks import scan_workbook_grid, scan_workbook_table

    os.makedirs(f"{scratch}/books/may")
    for path in ("may/loose.xlsx", "may/notes.txt"):
        with open(f"{scratch}/books/{path}", "wb") as f:
            f.write(_tiny_workbook())
    for archive, names in (("all.zip", ["a/one.xlsx", "two.xlsx", "readme.txt"]), ("may/more.zip", ["b/three.xlsx"])):
        with zipfile.ZipFile(f"{scratch}/books/{archive}", "w") as z:
            for name in names:
                z.writestr(name, _tiny_workbook())
    files = ["a/one.xlsx", "may/b/three.xlsx", "may/loose.xlsx", "two.xlsx"]
    grid = scan_workbook_grid(spark, f"{scratch}/books").orderBy("file", "row_no").collect()
    assert [(r.file, r.row_no) for r in grid] == [(file, i) for file in files for i in range(4)]
    assert {tuple(r.cells) for r in grid if r.row_no == 3} == {(None, "x", "TRUE")}
    table = scan_workbook_table(spark, f"{scratch}/books", ["Calls"])
    assert sorted((r.file, r.row_no) for r in table.collect()) == [(file, i) for file in files for i in (1, 2, 3)]


def test_sheets_with_and_without_plain_cells_read_the_same():
    from optrisk.sources import workbooks

    head = '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    row = (
        '<row r="2" spans="1:4"><c r="A2" t="inlineStr"><is><t xml:space="preserve"> a &amp;&#13;&lt;b\r\n</t></is></c>'
        '<c r="C2" s="1"><v>4.5</v></c><c r="D2"/></row><row r="4"/><row><c t="inlineStr"><is><t></t></is></c></row>'
    )
    plain = f"{head}{row}</sheetData></worksheet>".encode()
    assert workbooks._plain_rows(plain) == [(at, list(cells)) for at, cells in workbooks._parsed_rows(plain)]
    for other in ("<!-- <c/> -->", '<row r="9"><c r="A9"><f>1+1</f><v>2</v></c></row>', '<row r="9"><c t="n" r="A9"><v>2</v></c></row>'):
        assert workbooks._plain_rows(f"{head}{row}{other}</sheetData></worksheet>".encode()) is None
