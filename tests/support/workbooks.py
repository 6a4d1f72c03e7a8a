"""An independent XLSX reader and writer, so that the library is not tested against itself."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, content in parts.items():
            package.writestr(name, content)
    return buffer.getvalue()


def build_raw_workbook(
    sheets: dict[str, str], shared_strings="", styles="", from_1904=False
) -> bytes:
    """Build a workbook from each sheet's row XML, numbering its parts in reverse sheet order."""
    parts = {
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    relationships = [
        ("s", "sharedStrings", "sharedStrings.xml"),
        ("t", "styles", "/xl/styles.xml"),
    ]
    sheets_xml = ""
    for sheet_index, (name, xml) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        parts[f"xl/{part}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"
        )
        relationships.append((f"r{sheet_index}", "worksheet", part))
        state = "hidden" if sheet_index else "visible"
        sheets_xml += (
            f'<sheet name={quoteattr(name)} state="{state}" r:id="r{sheet_index}"/>'
        )
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships {_PACKAGE_XMLNS}>{relationships_xml}</Relationships>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    return archive(parts)


def workbook(*sheets: list[list[str | None]]) -> bytes:
    """Build a workbook of text cells from each sheet's rows."""

    def render_cell(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return build_raw_workbook(
        {
            f"Tab {sheet_index}": "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in sheet
            )
            for sheet_index, sheet in enumerate(sheets)
        }
    )


def _extract_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _parse_sheets(content: bytes):
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def find_optional_elements(part, tag):
        return find_elements(part, tag) if f"xl/{part}" in package.namelist() else []

    shared_strings = [
        _extract_text(item, "t")
        for item in find_optional_elements("sharedStrings.xml", "si")
    ]
    date_format_ids = {"14", "22"} | {
        number_format.getAttribute("numFmtId")
        for number_format in find_optional_elements("styles.xml", "numFmt")
        if "yy" in number_format.getAttribute("formatCode")
    }
    styles = [
        xf
        for xf in find_optional_elements("styles.xml", "xf")
        if xf.parentNode.tagName == "cellXfs"
    ]
    uses_1904_epoch = any(
        p.getAttribute("date1904") == "1"
        for p in find_elements("workbook.xml", "workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        style = cell.getAttribute("s")
        raw_value = _extract_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type or not raw_value:
            text_by_type = {
                "inlineStr": _extract_text(cell, "t"),
                "str": raw_value,
                "b": str(raw_value == "1"),
            }
            return text_by_type.get(cell_type)
        if style and styles[int(style)].getAttribute("numFmtId") in date_format_ids:
            return f"{epoch + timedelta(days=float(raw_value), seconds=0.5):%Y-%m-%d %H:%M:%S}"
        return str(float(raw_value)).removesuffix(".0")

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in find_elements("workbook.xml", "sheet"):
        rows, row_no = {}, 0
        for row in find_elements(
            targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "row"
        ):
            row_no = int(row.getAttribute("r") or row_no + 1)
            cells = []
            for cell in row.getElementsByTagName("c"):
                letters = re.sub(r"\d", "", cell.getAttribute("r"))[::-1]
                column_no = sum(
                    (int(letter, 36) - 9) * 26**i for i, letter in enumerate(letters)
                )
                cells += [None] * (column_no - 1 - len(cells)) + [
                    parse_cell(cell) or None
                ]
            while cells and cells[-1] is None:
                cells.pop()
            if cells:
                rows[row_no] = cells
        yield sheet.getAttribute("name"), rows


def read_workbook(content: bytes) -> list[tuple[str, dict[int, list]]] | None:
    """Return each sheet's name and its rows keyed by row number, or None if the file is unreadable."""
    try:
        return list(_parse_sheets(content))
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
