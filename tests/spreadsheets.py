"""Test helpers for building XLSX files and parsing them with a naive reference reader."""

import io
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

from tallyfold.schema import AGENT_SHEETS, STANDARD_HEADERS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADERS = [header for header in STANDARD_HEADERS if header != "Linea"]
COLUMN_LETTERS = [
    first + second for first in ["", "A"] for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
]


class RawCell(str):
    """Raw cell XML inserted after the cell reference, such as ``t="e"><v>#DIV/0!</v>``."""


def _build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>'


def xlsx(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: bool = True
) -> bytes:
    """Build an XLSX workbook from sheets given as lists of rows or as raw ``sheetData`` content."""
    string_ids: dict[str, int] = {}

    def render_cell(cell_ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value!r}</v></c>'
        if shared_strings:
            return f'<c r="{cell_ref}" t="s"><v>{string_ids.setdefault(value, len(string_ids))}</v></c>'
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        return (
            f'<row r="{row_num}">'
            + "".join(
                render_cell(f"{col}{row_num}", v)
                for col, v in zip(COLUMN_LETTERS, values)
            )
            + "</row>"
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        # Number the parts in reverse tab order to catch readers that assume the two orders match.
        parts = [
            f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
        ]
        for part, rows in zip(parts, sheets.values()):
            data = (
                rows
                if isinstance(rows, str)
                else "".join(
                    render_row(*numbered_row) for numbered_row in enumerate(rows, 1)
                )
            )
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>',
            )
        sheets_xml = "".join(
            f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
            for index, name in enumerate(sheets)
        )
        strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in string_ids)
        targets = [
            *(("worksheet", part) for part in parts),
            ("sharedStrings", "/xl/strings.xml"),
        ]
        workbook_xml = f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr("xl/strings.xml", f'<sst xmlns="{MAIN}">{strings_xml}</sst>')
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(targets)
        )
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
    return buffer.getvalue()


def make_sales_sheets(
    rows: Iterable[dict], headers: Sequence[str] = HEADERS
) -> dict[str, list[list]]:
    """Group rows by sheet under a header row. Both agent sheets are always included, even if empty."""
    sheets = {name: [list(headers)] for name in AGENT_SHEETS}
    for record in rows:
        values = [
            record.get(STANDARD_HEADERS.get(header, header)) for header in headers
        ]
        sheets.setdefault(record["sheet"], [list(headers)]).append(values)
    return sheets


def lookup_workbook(entries: Iterable[Sequence]) -> bytes:
    return xlsx(
        {
            "Vigente": [["TIPOLOGIA", "CANAL", "SUB_CANAL"], *entries],
            "Borrador": [["x"], ["y"]],
        }
    )


def read_all_cells(content: bytes) -> dict[str, dict[int, dict[int, str | float]]]:
    """Read the non-empty cells of a standard-layout workbook into ``{sheet: {row: {column: value}}}``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    workbook = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = workbook[sheet.getAttribute("name")] = {}
        for cell in find_elements(f"xl/{parts[sheet.getAttribute('r:id')]}", "c"):
            letters, row_num = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            raw_value = get_text(cell, "v") or get_text(cell, "t")
            converters = {
                "": float,
                "s": lambda index: strings[int(index)],
                "e": lambda _: "#N/A",
            }
            value = (
                converters.get(cell.getAttribute("t"), str)(raw_value)
                if raw_value
                else ""
            )
            if value != "":
                rows.setdefault(int(row_num), {})[COLUMN_LETTERS.index(letters)] = value
    return workbook
