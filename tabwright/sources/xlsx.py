"""Parse the first sheet of ``.xlsx`` files on the executors. Type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

# ``names``, ``texts`` and ``numbers`` are parallel arrays: the first column, then every column
# with a header. Numbers are kept as strings so large IDs do not lose precision. ``has_value`` is
# true if the row has any text or numeric cell, including in columns without a header.
SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_row": pa.int32(),
        "names": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
        "has_value": pa.bool_(),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
_MAX_SHEET_ROWS = 2**20
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# OOXML escape for characters that XML cannot represent, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

Cells = dict[int, str]


def decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode ``file_name`` and ``file_bytes`` into non-blank sheet rows, including the header.

    An unreadable workbook produces a single row with the error message in ``problem``.
    """
    rows = []
    for batch in batches:
        for file_name, content in zip(
            batch["file_name"].to_pylist(), batch["file_bytes"]
        ):
            try:
                rows += _parse_workbook_rows(file_name, content.as_py())
            except _CORRUPT_FILE_ERRORS as error:
                error_message = f"{type(error).__name__}: {error}"
                rows.append((file_name, None, None, None, None, False, error_message))
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), SHEET_ROW_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), SHEET_ROW_SCHEMA)


def _parse_workbook_rows(file_name: str, content: bytes) -> list[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet = dict(_iter_first_sheet_rows(package))
    header = sheet[1][0] if 1 in sheet else {}
    columns = sorted({0, *(column for column, name in header.items() if name)})

    def select_columns(cells: Cells) -> list[str | None]:
        return list(map(cells.get, columns))

    names = select_columns(header)
    return [
        (
            file_name,
            row_number,
            names,
            select_columns(texts),
            select_columns(numbers),
            bool(texts or numbers),
            None,
        )
        for row_number, (texts, numbers) in sheet.items()
    ]


def _iter_first_sheet_rows(
    package: zipfile.ZipFile,
) -> Iterator[tuple[int, tuple[Cells, Cells]]]:
    """Yield each non-blank row's number with its text and numeric cells, keyed by column index."""
    workbook_path = _read_relationships(package, "")["officeDocument"]
    rels = _read_relationships(package, workbook_path)
    first_sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for key, value in first_sheet.items() if key.endswith("}id"))
    namespace = first_sheet.tag.removesuffix("sheet")

    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _text(item)
            for item in _elements(package, rels["sharedStrings"], f"{namespace}si")
        ]

    row_number = 0
    for row in _elements(package, rels[rel_id], f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_SHEET_ROWS:
            raise ValueError(f"a sheet has no row {row_number}")
        texts, numbers, others = _parse_row_cells(row, namespace, shared_strings)
        if texts or numbers or others:
            yield row_number, (texts, numbers)


def _parse_row_cells(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[Cells, Cells, Cells]:
    """Split a row's non-empty cells into text, numeric and other (boolean or error) cells."""
    texts, numbers, others = {}, {}, {}
    value_tag, column = f"{namespace}v", -1
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _column_index(address.rstrip("0123456789")) if address else column + 1
        if cell_type == "inlineStr":
            if (item := cell.find(f"{namespace}is")) is not None:
                texts[column] = _text(item)
        elif value := cell.findtext(value_tag):
            if cell_type == "n":
                numbers[column] = value
            elif cell_type == "s":
                texts[column] = shared_strings[int(value)]
            elif cell_type == "str":
                texts[column] = value
            else:
                others[column] = value
    return texts, numbers, others


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by ID and by the type URI's last segment."""
    folder, name = posixpath.split(part)
    rels = {}
    rels_xml = package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic annotations."""
    children = (child for child in item if not child.tag.endswith("}rPh"))
    text = "".join(
        run.text or ""
        for child in children
        for run in child.iter()
        if run.tag[-2:] == "}t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = 26 * index + ord(letter) - ord("A") + 1
    return index - 1
