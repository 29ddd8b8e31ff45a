"""Read and write cell values in ``.xlsx`` bytes.

Spark has no built-in Excel data source, so tasks use this codec. It does not interpret headers,
types or styles: column selection and validation are left to Spark.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc

MAX_SHEET_ROWS = 1_048_576

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"

# Workbooks escape characters that are invalid in XML as _xHHHH_.
_ESCAPE = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile(
    r"[&<>\x00-\x08\x0b-\x1f\U0000FFFE\U0000FFFF]|_(?=x[0-9A-Fa-f]{4})"
)
_MAY_NEED_ESCAPE = r"[&<>\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|_x"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a valid, complete workbook."""


def read_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Return the row number and raw cell strings for each row of the first sheet in tab order.

    The read is all-or-nothing: no rows are returned even if the corruption is near the end.
    """
    return list(stream_first_sheet(content))


def stream_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Lazily yield the rows of :func:`read_first_sheet`, raising only on reaching corrupt data."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook = _read_relationships(archive, "")["officeDocument"]
            rels = _read_relationships(archive, workbook)
            sheet = ElementTree.fromstring(archive.read(workbook)).findall(
                "{*}sheets/{*}sheet"
            )[0]
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            shared_strings = []
            if "sharedStrings" in rels:
                shared_strings = list(
                    map(
                        _parse_string_item,
                        _iter_children(archive, rels["sharedStrings"], "*"),
                    )
                )
            row_number = 0
            for row in _iter_children(archive, rels[rel_id], "*/{*}sheetData"):
                row_number = int(row.get("r", row_number + 1))
                if not 0 < row_number <= MAX_SHEET_ROWS:
                    raise ValueError(f"row {row_number} lies outside a sheet")
                yield row_number, _parse_cells(row, shared_strings)
    except _CORRUPTION_ERRORS as error:
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def write_table(
    column_names: Iterable[str], batches: Iterable[pa.RecordBatch]
) -> bytes:
    """Serialize record batches to a workbook, with the column names as a header on row 1."""
    header = pa.record_batch({name: [name] for name in column_names})
    return write_sheet(chain([header], batches))


def write_sheet(batches: Iterable[pa.RecordBatch]) -> bytes:
    """Serialize record batches of strings, numbers and nulls to a single-sheet workbook."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, text in _package_parts().items():
            archive.writestr(name, text)
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            for batch in batches:
                rows = _joined("<row>", *map(_cells_xml, batch.columns), "</row>")
                sheet.write("".join(rows.to_pylist()).encode())
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    rels = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Parse incrementally, yielding each child of ``parent_path`` and removing it from the tree."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(2**14):
            parser.feed(chunk)
            for partial_parent in document.findall(parent_path):
                yield from partial_parent[:-1]
                del partial_parent[:-1]
    parser.close()
    for parent in document.findall(parent_path):
        yield from parent


def _parse_string_item(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag[-2:] == "}t":
            text += child.text or ""
        elif child.tag[-2:] == "}r":
            text += child.findtext("{*}t", "")
    if "_x" in text:
        return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_string_tag = f"{namespace}is"
    cells = []
    for cell in row:
        if cell_ref := cell.get("r"):
            cells += [None] * (_column_number(cell_ref) - 1 - len(cells))
        if text := cell.findtext(value_tag):
            if cell.get("t") == "s":
                text = shared_strings[int(text)]
        elif (item := cell.find(inline_string_tag)) is not None:
            text = _parse_string_item(item)
        cells.append(text or None)
    return cells


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    if len(letters) == 1:
        return ord(letters) - 64
    if len(letters) > 3:
        raise ValueError(f"column {letters} lies outside a sheet")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)


def _cells_xml(values: pa.Array) -> pa.Array:
    """Serialize a column to cell XML. Vectorized, except for strings that may need escaping."""
    strings = values.cast(pa.string())
    if pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
        has_value = pc.is_finite(values)
        cells = _joined("<c><v>", strings, "</v></c>")
    else:
        escape_mask = pc.match_substring_regex(strings, _MAY_NEED_ESCAPE)
        escaped = [
            _NEEDS_ESCAPE.sub(_escape_match, text)
            for text in strings.filter(escape_mask).to_pylist()
        ]
        strings = pc.replace_with_mask(
            strings, escape_mask, pa.array(escaped, pa.string())
        )
        has_value = pc.not_equal(strings, "")
        cells = _joined(
            '<c t="inlineStr"><is><t xml:space="preserve">', strings, "</t></is></c>"
        )
    return pc.if_else(has_value.fill_null(False), cells, "<c/>")


def _joined(*fragments: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*fragments, "")


def _escape_match(match: re.Match) -> str:
    return _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _package_parts() -> dict[str, str]:
    def build_rels_xml(rel_type: str, target: str) -> str:
        return (
            f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            "</Relationships>"
        )

    spreadsheet_type = f"{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml"
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{spreadsheet_type}.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            f'ContentType="{spreadsheet_type}.worksheet+xml"/></Types>'
        ),
        "_rels/.rels": build_rels_xml("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
    }
