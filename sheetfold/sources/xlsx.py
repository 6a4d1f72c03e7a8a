"""Read the cell values of an XLSX workbook as strings, following the ECMA-376 specification."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

_MAX_SHEET_COLUMNS = 16_384
_CHUNK_BYTES = 1 << 14
_DEFAULT_PART_PATHS = {
    "styles": "xl/styles.xml",
    "sharedStrings": "xl/sharedStrings.xml",
}

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Row = tuple[int, list[str | None]]


def _extract_text(item: Element) -> str:
    """Extract the plain or rich text of a string item, excluding phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str) -> str:
    if raw_value.lstrip("-").isdigit():
        return str(int(raw_value))
    number = float(raw_value)
    return str(int(number)) if number.is_integer() else repr(number)


def _parse_column_index(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789").upper():
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_no <= _MAX_SHEET_COLUMNS:
        raise ValueError("cell address outside the sheet")
    return column_no - 1


class Workbook:
    """An XLSX workbook reader. Opening or reading a corrupt workbook raises an error."""

    def __init__(self, content: bytes | BinaryIO):
        stream = io.BytesIO(content) if isinstance(content, bytes) else content
        self._archive = zipfile.ZipFile(stream)
        workbook_part = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = fromstring(self._archive.read(workbook_part))
        self._tabs = workbook.findall("{*}sheets/{*}sheet")
        if not self._tabs:
            raise ValueError("the document has no sheets")
        self._book_links = self._links(workbook_part)
        targets = _DEFAULT_PART_PATHS | dict(self._book_links.values())
        parts = {
            kind: path
            for kind, path in targets.items()
            if path in self._archive.namelist()
        }

        properties = workbook.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        items = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._shared = [_extract_text(item) for item in items]

    def sheets(self) -> Iterator[tuple[str, Iterator[Row]]]:
        """Yield each sheet's name and numbered rows in tab order, including hidden sheets."""
        for sheet in self._tabs:
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            yield sheet.attrib["name"], self._rows(self._book_links[rel_id][1])

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of a package part to its type and target path."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_path not in self._archive.namelist():
            return {}
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in fromstring(self._archive.read(rels_path))
        }

    def _children(self, part: str, parent_xpath: str) -> Iterator[Element]:
        """Stream the children of an XML element, parsing the part in chunks to bound memory use."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for element in document.findall(parent_xpath):
                    # The last child may not be fully parsed yet.
                    yield from element[:-1]
                    del element[:-1]
        parser.close()
        yield from document.findall(f"{parent_xpath}/*")

    def _read_date_styles(self, part: str) -> set[str]:
        styles = fromstring(self._archive.read(part))
        is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", ""))
            is_date_format[num_fmt.get("numFmtId")] = bool(
                re.search("[ymdhs]", code, re.IGNORECASE)
            )
        fmt_ids = (
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, fmt_id in enumerate(fmt_ids)
            if is_date_format.get(fmt_id)
        }

    def _rows(self, part: str) -> Iterator[Row]:
        """Yield non-empty rows, with cells indexed by column and trailing nulls omitted."""
        row_no = 0
        for row in self._children(part, "*/{*}sheetData"):
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r", row_no + 1))
            values, column = {}, -1
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                column = _parse_column_index(address) if address else column + 1
                if len(cell) and (text := self._cell_text(cell, namespace)):
                    values[column] = text
            if values:
                yield row_no, [values.get(column) for column in range(max(values) + 1)]

    def _cell_text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(namespace + "is")
            return None if item is None else _extract_text(item)
        raw_value = cell.findtext(namespace + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(raw_value)]
        if cell_type == "b":
            return str(raw_value.strip() in ("1", "true"))
        if cell_type == "d" and "-" in raw_value:
            return datetime.fromisoformat(raw_value).strftime("%Y-%m-%d %H:%M:%S")
        if cell_type != "n":
            return _unescape(raw_value)
        if cell.get("s", "0") in self._date_styles:
            return self._date_text(float(raw_value))
        return _format_number(raw_value)

    def _date_text(self, days: float) -> str | None:
        """Format a serial date to the nearest second. Out-of-range dates count as error cells."""
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's leap year bug: the 1900 date system counts 29 February 1900 as day 60.
            epoch = datetime(1899, 12, 31 if 0 < days < 60 else 30)
        try:
            return str(epoch + timedelta(seconds=round(days * 86_400)))
        except OverflowError:
            return None
