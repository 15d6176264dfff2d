"""Builders for synthetic xlsx workbooks and shapefiles."""

import io
import struct
import zipfile
from itertools import accumulate
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _letters(column_no):
    return (
        ""
        if column_no == 0
        else _letters((column_no - 1) // 26) + chr(65 + (column_no - 1) % 26)
    )


def build_workbook(sheets, *, shared=True):
    """Return the bytes of an xlsx file. Each sheet is a list of text rows or a raw XML string."""
    shared_strings = []

    def render_cell(row_no, column_no, text):
        address = f"{_letters(column_no)}{row_no}"
        text_xml = f"<t>{escape(text)}</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, texts):
        cells = (
            render_cell(row_no, n, text)
            for n, text in enumerate(texts, 1)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_URI}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for n, (name, content) in enumerate(sheets.items()):
        # Number the parts in reverse so that readers must resolve sheets through the relationships.
        part = f"worksheets/sheet{len(sheets) - n}.xml"
        if not isinstance(content, str):
            content = "".join(
                render_row(row_no, texts) for row_no, texts in enumerate(content, 1)
            )
        parts[part] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{content}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{n + 1}" r:id="r{n}"/>'
        rels_xml += f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_URI}/worksheet" Target="{part}"/>'
    parts["workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships {_PACKAGE_XMLNS}>{rels_xml}</Relationships>"
    )
    parts["sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def repack_workbook(content, transform=lambda name, text: text, padding=0):
    """Apply ``transform`` to each part of a workbook, dropping parts for which it returns None.

    ``padding`` sets the size of a dummy image and the number of spaces appended to each part.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        target.writestr("xl/media/picture.png", bytes(padding))
        for name in source.namelist():
            if (text := transform(name, source.read(name).decode())) is not None:
                target.writestr(name, text + " " * padding, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def filled(layout, *records):
    """Build a layout's sheets, each with a header row, and add ``records`` to the first one."""
    first_sheet, *other_sheets = layout.sheets
    data_rows = [[record.get(name) for name in layout.cells] for record in records]
    return {first_sheet: [list(layout.headers), *data_rows]} | {
        name: [list(layout.headers)] for name in other_sheets
    }


def build_shapefile(fields, shapes):
    """Serialize (values, rings) pairs and return the bytes of the .shp and .dbf files."""
    field_width, shp_body, dbf_body = 40, b"", b""
    for record_no, (values, rings) in enumerate(shapes, 1):
        *ring_offsets, n_points = accumulate(map(len, rings), initial=0)
        coords = [value for ring in rings for point in ring for value in point]
        record_format = f"<i32x2i{len(rings)}i{len(coords)}d"
        record = (
            struct.pack(record_format, 5, len(rings), n_points, *ring_offsets, *coords)
            if rings
            else bytes(4)
        )
        shp_body += struct.pack(">2i", record_no, len(record) // 2) + record
        dbf_body += b" " + b"".join(
            value.encode().ljust(field_width) for value in values
        )
    dbf_header = struct.pack(
        "<B3xIHH20x",
        3,
        len(shapes),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    dbf_header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", field_width) for name in fields
    )
    shp_header = struct.pack(">i20xi", 9994, 50 + len(shp_body) // 2) + struct.pack(
        "<2i64x", 1000, 5
    )
    return shp_header + shp_body, dbf_header + b"\r" + dbf_body
