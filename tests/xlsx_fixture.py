"""Builds minimal .xlsx workbooks from cell lists with the standard library (test input only)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _ref(row: int, col: int) -> str:
    letters = ""
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def build_xlsx(sheets: list[tuple[str, list[tuple[int, int, str, object]]]]) -> bytes:
    """``sheets``: (name, cells) with cells (row, col, type, value); type 's', 'inlineStr' or 'n'."""
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets, start=1):
        rows: dict[int, list[str]] = {}
        for row, col, kind, value in sorted(cells, key=lambda c: (c[0], c[1])):
            r = _ref(row, col)
            if kind == "s":
                shared.append("" if value is None else str(value))
                xml = f'<c r="{r}" t="s"><v>{len(shared) - 1}</v></c>'
            elif kind == "inlineStr":
                xml = f'<c r="{r}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value or ""))}</t></is></c>'
            else:
                xml = f'<c r="{r}"><v>{"" if value is None else repr(float(value))}</v></c>'
            rows.setdefault(row, []).append(xml)
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet {NS}><sheetData>{body}</sheetData></worksheet>'
    book = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    strings = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{book}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {NS}>{strings}</sst>')
        for name, xml in parts.items():
            zf.writestr(name, xml)
    return out.getvalue()
