"""Workbook files that arrive one after another give the master of their right versions."""

import io
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pandas as pd
import pytest
from shelfspark.sources.tables import SourceTables
from shelfspark.sources.workbooks import _together

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column(i: int) -> str:
    return (_column(i // 26 - 1) if i >= 26 else "") + chr(65 + i % 26)


def _xlsx(sheets: dict[str, list]) -> bytes:
    """A workbook whose cells are all inline text."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = "".join(f'<sheet name="{escape(s)}" sheetId="{i}" r:id="r{i}"/>' for i, s in enumerate(sheets, 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        parts = "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{parts}</Relationships>')
        for i, rows in enumerate(sheets.values(), 1):
            width = max(len(cells) for _, cells in rows)
            body = "".join(
                f'<row r="{r + 1}">' + "".join(
                    f'<c r="{_column(c)}{r + 1}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                    for c, v in enumerate(cells) if v is not None) + "</row>" for r, cells in rows)
            zf.writestr(f"xl/worksheets/{i}.xml", f'<worksheet xmlns="{MAIN}"><dimension ref="A1:{_column(width - 1)}{len(rows)}"/>'
                        f"<sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


@pytest.fixture(scope="module")
def books(spark, data_dir):
    found = {}
    for row in SourceTables(spark, str(data_dir / "sf0.001")).sheet_grid.orderBy("workbook", "sheet", "row_idx").collect():
        found.setdefault(row.workbook, {}).setdefault(row.sheet, []).append((row.row_idx, row.cells))
    return {name: _xlsx(sheets) for name, sheets in found.items()}


def _deliver(scratch: str, day: str, files: dict[str, bytes]) -> None:
    folder = Path(scratch) / "inbox" / day
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)


def test_small_workbooks_are_handed_over_together():
    got = list(_together(pd.DataFrame({"workbook": [f"{i}.xlsx"] * 20, "row_idx": range(20)}) for i in range(300)))
    assert [len(frame) for frame in got] == [5000, 1000] and list(_together(iter([]))) == []
    assert list(pd.concat(got)["workbook"]) == [f"{i}.xlsx" for i in range(300) for _ in range(20)]
