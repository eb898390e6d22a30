"""Build minimal synthetic XLSX workbooks and PDFs for tests."""

import zlib
from io import BytesIO
from zipfile import ZipFile


def make_workbook(rows, number_format="General"):
    """Build an XLSX workbook with the rows on its first sheet, using shared strings and omitting empty cells and rows."""
    strings = list(
        dict.fromkeys(cell for row in rows for cell in row if isinstance(cell, str))
    )

    def render_cell(cell_ref, cell):
        attribute, value = (
            ('t="s"', strings.index(cell)) if isinstance(cell, str) else ('s="1"', cell)
        )
        return f'<c r="{cell_ref}" {attribute}><v>{value}</v></c>'

    def render_row(row_no, row):
        cells = (
            render_cell(f"{'ABCDEFGHIJ'[i]}{row_no}", cell)
            for i, cell in enumerate(row)
            if cell
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>' if any(row) else ""

    targets = {
        "a": "worksheets/sheet1.xml",
        "b": "/xl/worksheets/sheet2.xml",
        "s": "sharedStrings.xml",
    }
    targets["t"] = "styles.xml"
    styles = '<cellXfs><xf/><xf numFmtId="164"/></cellXfs>'
    parts = {
        "workbook.xml": '<sheets xmlns:r="links"><sheet r:id="b"/><sheet r:id="a"/></sheets>',
        "_rels/workbook.xml.rels": "".join(
            f'<Relationship Id="{rel_id}" Target="{target}"/>'
            for rel_id, target in targets.items()
        ),
        "sharedStrings.xml": "".join(
            f"<si><r><t>{text[:1]}</t></r><r><t>{text[1:]}</t></r></si>"
            for text in strings
        ),
        "styles.xml": f'<numFmt numFmtId="164" formatCode="{number_format}"/>{styles}',
        "worksheets/sheet1.xml": "<sheetData/>",
        "worksheets/sheet2.xml": f"<sheetData>{''.join(render_row(*row) for row in enumerate(rows, 1))}</sheetData>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", f'<part xmlns="sheets">{xml}</part>')
    return buffer.getvalue()


def make_pdf_page(*lines):
    """Build a page content stream that draws text lines bottom-up, so file order differs from reading order."""
    text_objects = [
        f"BT /F1 9 Tf 1 0 0 1 40 {800 - 12 * i} Tm ({line}) Tj ET"
        for i, line in enumerate(lines)
    ]
    return "\n".join(reversed(text_objects))


def make_pdf(*pages):
    """Build a PDF from page content streams, storing the pages in reverse order."""
    kids = " ".join(f"{100 + i} 0 R" for i in range(len(pages)))
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: f"<< /Type /Pages /Kids [{kids}] >>".encode(),
    }
    for i, content_stream in enumerate(pages):
        objects[100 + i] = b"<< /Type /Page /Contents %d 0 R >>" % (200 + i)
        compressed = zlib.compress(content_stream.encode("cp1252"))
        objects[200 + i] = (
            b"<< /Filter /FlateDecode >>\nstream\n%b\nendstream" % compressed
        )
    body = b"".join(
        b"%d 0 obj\n%b\nendobj\n" % item for item in reversed(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer << /Root 1 0 R >>"
