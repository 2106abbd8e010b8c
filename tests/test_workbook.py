import datetime as dt
import io
import os
import zipfile

from smeltery.sources.workbook import decode_workbook, read_workbooks

# A hand-made minimal workbook: shared strings, a number, a date-styled number,
# an inline string, a cached formula result and an error cell.
WORKBOOK = '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>' \
    '<sheet name="APR-26" sheetId="1" r:id="rId1"/></sheets></workbook>'
RELS = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' \
    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
STYLES = '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cellXfs count="2">' \
    '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
SHARED = '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>DATE</t></si></sst>'
SHEET = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>' \
    '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2"><v>1.4</v></c></row>' \
    '<row r="3"><c r="A3" s="1"><v>46114</v></c><c r="C3" t="inlineStr"><is><t>STOP</t></is></c>' \
    '<c r="AA3"><f>B2*2</f><v>2.8</v></c><c r="D3" t="e"><v>#DIV/0!</v></c><c r="E3"/></row>' \
    '</sheetData></worksheet>'


def build() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
    return buf.getvalue()


def test_decode_workbook():
    cells = {(r[4], r[5]): r[6:] for r in decode_workbook("w.xlsx", None, build())}
    assert cells[(2, 1)] == ("text", "DATE", None, None)
    assert cells[(2, 2)] == ("number", None, 1.4, None)
    assert cells[(3, 1)] == ("datetime", None, None, dt.datetime(2026, 4, 2))
    assert cells[(3, 3)] == ("text", "STOP", None, None)
    assert cells[(3, 27)] == ("number", None, 2.8, None)
    assert cells[(3, 4)][0] == "error"
    assert (3, 5) not in cells


def test_read_workbooks(spark, tmp_path):
    path = os.path.join(tmp_path, "BF2 HOT METAL AND SLAG 26-27.xlsx")
    with open(path, "wb") as f:
        f.write(build())
    df = read_workbooks(spark, str(tmp_path))
    assert df.count() == 6
