"""Read the cells of an Excel workbook as strings."""

import posixpath
import re
from collections.abc import Iterator
from io import BytesIO
from xml.etree import ElementTree
from zipfile import ZipFile

Cells = list[str | None]

_ZIP_SIGNATURE = b"PK"
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")

# Built-in date/time format IDs, and a pattern that finds date/time tokens outside the literals of a custom format.
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_DATE_FORMAT_PATTERN = re.compile(
    r'(?:"[^"]*"|\[[^]]*]|\\.|[^"[\\])*?[dmyhs]', re.IGNORECASE
)


def first_sheet(data: bytes) -> Iterator[Cells]:
    """Return the rows of the first sheet, starting at row 1 and including empty rows. Empty cells are None.

    The format is detected from the content. XLSX is parsed directly and yields each cell's stored text.
    Date-typed cells store only a serial number, so they raise ``ValueError``. Legacy XLS requires ``xlrd``.
    """
    return (
        _read_xlsx_sheet(data)
        if data.startswith(_ZIP_SIGNATURE)
        else _read_xls_sheet(data)
    )


def _read_xls_sheet(data: bytes) -> Iterator[Cells]:
    import pandas as pd

    sheet = pd.read_excel(
        BytesIO(data), header=None, dtype=str, na_filter=False, engine="xlrd"
    )
    return ([cell or None for cell in row] for row in sheet.itertuples(index=False))


def _read_xlsx_sheet(data: bytes) -> Iterator[Cells]:
    with ZipFile(BytesIO(data)) as archive:

        def iter_elements(part: str, tag: str) -> Iterator[ElementTree.Element]:
            """Stream an XML part's elements with the given tag. Namespaces vary between writers and are stripped."""
            with archive.open(posixpath.join("xl", part).lstrip("/")) as xml:
                for _, element in ElementTree.iterparse(xml):
                    element.tag = element.tag.rpartition("}")[2]
                    if element.tag == tag:
                        yield element
                        element.clear()

        rels = {
            rel.get("Id"): rel.get("Target")
            for rel in iter_elements("_rels/workbook.xml.rels", "Relationship")
        }
        sheet_rids = [
            rid
            for sheet in iter_elements("workbook.xml", "sheet")
            for attr, rid in sheet.items()
            if attr.endswith("}id")
        ]
        shared_strings = [
            _extract_text(item)
            for part in rels.values()
            if "sharedStrings" in part
            for item in iter_elements(part, "si")
        ]
        style_parts = [part for part in rels.values() if "styles" in part]
        format_codes = {
            fmt.get("numFmtId"): fmt.get("formatCode")
            for part in style_parts
            for fmt in iter_elements(part, "numFmt")
        }
        date_format_ids = _DATE_FORMAT_IDS | {
            format_id
            for format_id, code in format_codes.items()
            if _DATE_FORMAT_PATTERN.match(code)
        }
        format_ids = [
            style.get("numFmtId")
            for part in style_parts
            for table in iter_elements(part, "cellXfs")
            for style in table
        ]
        date_styles = {
            str(style_id)
            for style_id, format_id in enumerate(format_ids)
            if format_id in date_format_ids
        }
        prev_row_no = 0
        for row in iter_elements(rels[sheet_rids[0]], "row"):
            row_no = int(row.get("r", prev_row_no + 1))
            yield from ([] for _ in range(prev_row_no + 1, row_no))
            yield _parse_row_cells(row, shared_strings, date_styles)
            prev_row_no = row_no


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str], date_styles: set[str]
) -> Cells:
    cells: Cells = []
    for cell in row.findall("c"):
        cells += [None] * (
            _column_number(cell.get("r", "").rstrip("0123456789")) - 1 - len(cells)
        )
        value = (
            _extract_text(cell.find("is"))
            if cell.get("t") == "inlineStr"
            else cell.findtext("v")
        )
        if value and (
            cell.get("t") == "d"
            or cell.get("t", "n") == "n"
            and cell.get("s", "0") in date_styles
        ):
            raise ValueError(
                f"cell {cell.get('r', '')} is typed as a date; export dates as text"
            )
        cells.append(
            (shared_strings[int(value)] if value and cell.get("t") == "s" else value)
            or None
        )
    return cells


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs and decode escape sequences such as ``_x000D_``."""
    text = "".join([run.findtext("t", "") for run in (item, *item.findall("r"))])
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index: ``A`` is 1 and ``AA`` is 27."""
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )
