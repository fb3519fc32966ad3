"""Read cell values from an ``.xlsx`` workbook's first sheet. Spark has no reader for the format."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Built-in number format IDs that XLSX reserves for dates.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}


def first_sheet_rows(content: bytes) -> Iterator[list]:
    """Yield the header and then the records, padded to equal width. Missing cells are ``None``."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    relationships = list(_read_xml_part(archive, "_rels/workbook.xml.rels"))
    workbook = _read_xml_part(archive, "workbook.xml")

    def read_optional_part(rel_type: str) -> Element:
        targets = [
            rel.get("Target")
            for rel in relationships
            if rel.get("Type").endswith(rel_type)
        ]
        return _read_xml_part(archive, targets[0]) if targets else Element(rel_type)

    shared_strings = [
        _extract_text(item) for item in read_optional_part("sharedStrings")
    ]
    date_styles = _find_date_style_ids(read_optional_part("styles"))
    properties = workbook.find("{*}workbookPr")
    uses_1904_epoch = properties is not None and properties.get("date1904") in (
        "1",
        "true",
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    first_sheet = workbook.find("{*}sheets")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    (target,) = (rel.get("Target") for rel in relationships if rel.get("Id") == rel_id)
    sheet = _read_xml_part(archive, target)
    namespace = sheet.tag.removesuffix("worksheet")

    def parse_cell(cell: Element) -> str | datetime | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        value = cell.findtext(f"{namespace}v") or None
        if value and cell_type == "s":
            return shared_strings[int(value)]
        if value and cell_type == "n" and cell.get("s") in date_styles:
            return epoch + timedelta(seconds=round(float(value) * 86400))
        return value

    rows = []
    for row in sheet.find(f"{namespace}sheetData"):
        cells = []
        for cell in row.findall(f"{namespace}c"):
            cells += [None] * (_column_number(cell.get("r", "")) - 1 - len(cells))
            cells.append(parse_cell(cell))
        while cells and cells[-1] is None:
            cells.pop()
        rows.append(cells)

    width = max(map(len, rows), default=0)
    header, *records = [row + [None] * (width - len(row)) for row in rows or [[]]]
    yield [
        f"unnamed_{i}" if name is None else str(name)
        for i, name in enumerate(header, 1)
    ]
    yield from records


def _read_xml_part(archive: zipfile.ZipFile, target: str) -> Element:
    name = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
    return ElementTree.fromstring(archive.read(name))


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic runs."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _find_date_style_ids(styles: Element) -> set[str]:
    """Return the IDs of the cell styles that format a number as a date."""
    custom_format_ids = {
        num_format.get("numFmtId")
        for num_format in styles.iterfind("{*}numFmts/*")
        if re.search(
            "[dy]",
            re.sub(r'"[^"]*"|\[.*?\]|\\.', "", num_format.get("formatCode").lower()),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return {
        str(i)
        for i, xf in cell_styles
        if xf.get("numFmtId") in _DATE_FORMAT_IDS | custom_format_ids
    }
