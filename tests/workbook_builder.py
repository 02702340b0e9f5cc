"""Builds small ``.xlsx`` packages for reader tests: shared or inline strings, numbers, sparse
cells and several sheets. Cell contents are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(ord("A") + r) + s
    return s


def build(sheets: list[list[list]], shared: bool = True) -> bytes:
    """Sheets as lists of rows; ``None`` cells are left out (sparse), numbers are numeric cells."""
    strings: list[str] = []
    index: dict[str, int] = {}

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            if v not in index:
                index[v] = len(strings)
                strings.append(v)
            return f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'

    sheet_xml = []
    for rows in sheets:
        body = "".join(f'<row r="{r}">' + "".join(cell(f"{_letters(c)}{r}", v) for c, v in enumerate(row)) + "</row>"
                       for r, row in enumerate(rows, start=1))
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        # Sheets are listed in reverse file order to check that the workbook's own order counts.
        n = len(sheets)
        entries = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, n + 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{n + 1 - i}.xml"/>'
                       for i in range(1, n + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, xml in enumerate(sheet_xml, start=1):
            zf.writestr(f"xl/worksheets/sheet{n + 1 - i}.xml", xml)
        if strings:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()
