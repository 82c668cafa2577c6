"""Readers of folders and workbooks. The people and files are made up for the tests."""

import io
import json
import tracemalloc
import zipfile

from haulwise.sources.uploads import upload_manifest
from haulwise.sources.workbook import excel_scan, first_sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows, shared=()):
    """A workbook whose second sheet part is the first sheet."""
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si>{s}</si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><cols/><sheetData>' + "".join(f"<row>{r}</row>" for r in rows) + "</sheetData></worksheet>")
    return held.getvalue()


def test_workbook_cells_and_missing_columns(spark, tmp_path):
    shared = ["<t> id </t>", "<r><t>na</t></r><r><t>me</t></r>"]
    (tmp_path / "a.xlsx").write_bytes(_workbook(['<c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>', '<c r="A2"><v>7</v></c>',
                                                 '<c r="C3" t="inlineStr"><is><t>Rui</t></is></c>'], shared))
    (tmp_path / "b.xlsx").write_bytes(_workbook(['<c t="s"><v>0</v></c>', "<c><v>8</v></c>"], shared))
    found = excel_scan(spark, str(tmp_path), ["id", "name", "phone"]).collect()
    assert sorted((r.path[-6:], r.row, r.id, r.name, r.phone) for r in found) == [
        ("a.xlsx", 1, "7", None, None), ("a.xlsx", 2, None, "Rui", None), ("b.xlsx", 1, "8", None, None)]


def test_sheets_are_read_row_by_row():
    content = _workbook(["<c><v>1</v></c><c><v>2</v></c>"] * 20_000)
    tracemalloc.start()
    try:
        assert sum(row == ["1", "2"] for row in first_sheet_rows(io.BytesIO(content))) == 20_000
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()


def test_uploads_at_any_depth_with_any_name(spark, tmp_path):
    for folder, name in (("Ana Lima", " Ana Lima "), ("group/12%", "Rui"), ("group/deeper/13", None)):
        person = tmp_path / folder
        person.mkdir(parents=True)
        (person / "talk.webm").write_bytes(b"12345")
        (person / ".hidden").write_bytes(b"1")
        (person / f"{person.name}_identification.json").write_text(json.dumps({"fullName": name, "cpf": "1"}, indent=1))
    (tmp_path / "group/14").mkdir()
    (tmp_path / "group/14/a.txt").write_text("")
    (tmp_path / "group/15").mkdir()
    (tmp_path / "group/15/b.txt").write_text("b")
    (tmp_path / "group/15/15_identification.json").write_text("{broken")
    found = upload_manifest(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        ("12%", "Rui", "talk.webm", 5), ("13", None, "talk.webm", 5), ("14", None, "a.txt", 0), ("15", None, "b.txt", 1),
        ("Ana Lima", "Ana Lima", "talk.webm", 5)]
