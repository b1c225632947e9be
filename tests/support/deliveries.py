"""An XLSX workbook builder and minimal reference parsers for delivered workbooks and CSV files."""

import csv
import io
import re
import zipfile
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

from tests.support.rows import read_raw_rows

REGISTER_HEADER = (
    "Dam Name",
    "Country",
    "River",
    "Year",
    "Height (m)",
    "Res. Capacity",
    "Status",
    "Last Update",
)

_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NAMESPACES = f'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="{_RELATIONSHIPS_NS}"'
_EXCEL_EPOCH = date(1899, 12, 30)

Records = dict[int, dict[str, str | None]]


def workbook(rows: list[list]) -> bytes:
    """Build an XLSX workbook with the given rows in its first sheet, which is stored as sheet2.xml.

    A str becomes a shared string, a tuple becomes inline string runs, and bytes supply the rest of the cell's raw XML.
    """
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bytes):
            return f'<c r="{address}" {value.decode()}</c>'
        if isinstance(value, tuple):
            runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in value)
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        if isinstance(value, str):
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, date):
            return f'<c r="{address}" s="{1 + value.day % 2}"><v>{(value - _EXCEL_EPOCH).days}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    sheet_xml = "".join(
        f'<row r="{row_number}">{"".join(render_cell(f"{chr(65 + i)}{row_number}", value) for i, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, start=1)
    )
    targets = {
        "worksheet": "worksheets/sheet2.xml",
        "sharedStrings": "sharedStrings.xml",
        "styles": "styles.xml",
    }
    relationships = (
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_type, target in targets.items()
    )
    styles_xml = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>'
    )
    parts = {
        "workbook.xml": (
            "workbook",
            '<sheets><sheet name="Dams" sheetId="2" r:id="worksheet"/></sheets>',
        ),
        "_rels/workbook.xml.rels": ("Relationships", "".join(relationships)),
        "worksheets/sheet1.xml": (
            "worksheet",
            '<sheetData><row r="2"><c r="A2"><v>1</v></c></row></sheetData>',
        ),
        "worksheets/sheet2.xml": ("worksheet", f"<sheetData>{sheet_xml}</sheetData>"),
        "sharedStrings.xml": ("sst", "".join(shared_strings)),
        "styles.xml": ("styleSheet", styles_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, (root, body) in parts.items():
            archive.writestr(
                zipfile.ZipInfo(f"xl/{name}"), f"<{root} {_NAMESPACES}>{body}</{root}>"
            )
    return buffer.getvalue()


def read_workbook(content: bytes) -> tuple[list[str], Records] | None:
    """Return the normalized header and non-empty rows keyed by row number, or None if the workbook is invalid."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        name = part.lstrip("/") if part.startswith("/") else f"xl/{part}"
        return (
            minidom.parseString(archive.read(name)).getElementsByTagName(tag)
            if name in archive.namelist()
            else []
        )

    def get_inner_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared_strings = [
        get_inner_text(entry, "t") for entry in find_elements("sharedStrings.xml", "si")
    ]
    styles = [
        style
        for cell_formats in find_elements("styles.xml", "cellXfs")
        for style in cell_formats.childNodes
    ]
    custom_date_formats = (
        entry
        for entry in find_elements("styles.xml", "numFmt")
        if "yy" in entry.getAttribute("formatCode")
    )
    date_format_ids = {
        "14",
        *(entry.getAttribute("numFmtId") for entry in custom_date_formats),
    }

    def get_cell_text(cell: minidom.Element) -> str:
        cell_type = cell.getAttribute("t")
        value = get_inner_text(cell, "v")
        style = cell.getAttribute("s")
        if cell_type not in ("", "n") or not value:
            return (
                shared_strings[int(value)]
                if cell_type == "s"
                else value + get_inner_text(cell, "t")
            )
        if style and styles[int(style)].getAttribute("numFmtId") in date_format_ids:
            return str(_EXCEL_EPOCH + timedelta(float(value)))
        return f"{Decimal(repr(float(value))):f}".removesuffix(".0")

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    cells_by_row: dict[int, dict[str, str]] = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        if get_cell_text(cell):
            cells_by_row.setdefault(int(row_number), {})[column] = get_cell_text(cell)
    header = {column: cleaned(name) for column, name in cells_by_row.pop(1, {}).items()}
    rows = {
        row_number: {name: cells.get(column) for column, name in header.items()}
        for row_number, cells in cells_by_row.items()
    }
    return (
        (list(header.values()), rows)
        if len(set(header.values())) == len(header)
        else None
    )


def read_csv_text(text: str) -> tuple[list[str], Records] | None:
    """Return the normalized header and valid records keyed by record number, or None if column names collide."""
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = list(filter(None, csv.reader(lines))) or [[]]
    columns = list(map(cleaned, header))
    rows = {
        record_number: dict.fromkeys(columns)
        | {name: field or None for name, field in zip(columns, record)}
        for record_number, record in enumerate(records, start=1)
        if len(record) <= len(columns)
    }
    return (columns, rows) if len(set(columns)) == len(columns) else None


def read_workbook_records(data_dir: str) -> list[dict]:
    """Return the rows of all readable workbooks with delivery fields, `sheet_row` and all standard register columns."""
    return [
        {
            **delivery,
            "sheet_row": row_number,
            **dict.fromkeys(map(cleaned, REGISTER_HEADER)),
            **cells,
        }
        for delivery in read_raw_rows(data_dir, "register_books")
        if (sheet := read_workbook(delivery["file_bytes"]))
        for row_number, cells in sheet[1].items()
    ]


def cleaned(name: str) -> str:
    return name.lower().replace(" ", "_")
