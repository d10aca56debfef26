"""CSV round trips and workbook files."""

import datetime
import io
import zipfile
from shelfspark.sources.csv import read_csv, write_csv
from shelfspark.sources.tables import SCHEMAS
from shelfspark.sources.workbooks import parse_workbook, read_workbooks

T = datetime.datetime(2024, 1, 2, 3, 4, 5, 123456)


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [
        ("a\nb", "x,y", ' "q" ', "", None, "N/A", "NaN", "wb\r\nz", T),
        ("é ü ", None, "", "  ", "\t", "1,2", "line1\nline2\n", "w", None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["library_usage"])
    write_csv(df, scratch + "/out")
    back = read_csv(spark, scratch + "/out", SCHEMAS["library_usage"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _xlsx() -> bytes:
    """A tiny hand-written workbook: shared strings, a whole number, a
    fraction, a date-styled number, a boolean, a blank row and a second sheet."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="Usage by Site" sheetId="1" r:id="rId1"/>'
                    '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                    f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Year</t></si>'
                    '<si><r><t>AA: </t></r><r><t>Oak</t></r></si></sst>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/>'
                    '<xf numFmtId="14"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                    '<row r="3"><c r="A3"><v>2021</v></c><c r="B3"><v>0.35</v></c>'
                    '<c r="C3" s="1"><v>44652</v></c><c r="D3" t="b"><v>1</v></c></row>'
                    '</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t> x </t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_parse_workbook_cells():
    rows = list(parse_workbook("w.xlsx", _xlsx()))
    assert rows == [
        ("w.xlsx", "Usage by Site", 0, ["Year", None, "AA: Oak", None]),
        ("w.xlsx", "Usage by Site", 1, [None, None, None, None]),
        ("w.xlsx", "Usage by Site", 2, ["2021", "0.35", "2022-04-01 00:00:00", "True"]),
        ("w.xlsx", "Notes", 0, [" x "]),
    ]


def test_read_workbook_folder(spark, scratch):
    for i in range(3):
        with open(f"{scratch}/book{i}.xlsx", "wb") as f:
            f.write(_xlsx())
    grid = read_workbooks(spark, scratch)
    assert grid.count() == 12
    assert grid.select("workbook").distinct().count() == 3
