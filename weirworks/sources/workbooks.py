"""Read the first sheet of each .xlsx workbook as string cells.

A workbook is a non-splittable zip archive, and the format limits a sheet to about a million rows. Each workbook is
therefore parsed by a single task, which normalizes its header once. Spark distributes the workbooks across tasks.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache, partial
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirworks.functions.names import normalize_name, snake_name, deduplicate_names
from weirworks.sources.deliveries import COLLIDING_HEADERS, MAX_COLUMNS

ROWS_PER_BATCH = 10_000
XML_CHUNK_BYTES = 1 << 16

# IDs of the built-in date formats in the Office Open XML standard.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)]
)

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
_ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


def parse_workbooks(books: DataFrame, snake_case: bool = False) -> DataFrame:
    """Parse the workbooks in `file_bytes` into the row format of the `deliveries` module.

    Columns other than `file_bytes` and `file_name` are passed through. Row 1 of the first listed sheet is the header,
    and `row_no` is the row number in that sheet. Empty rows are skipped. A workbook that is corrupt, or whose headers
    collide after basic normalization, produces one rejected row without failing the others. With `snake_case`, the
    headers of accepted workbooks are converted to unique snake_case names.
    """
    books = books.drop("file_name")
    schema = f"{books.drop('file_bytes').schema.toDDL()}, row_no int, header array<string>, cells array<string>"
    # Parsing costs far more than shuffling the compressed bytes, and one input partition may hold most of the files.
    repartitioned_df = books.repartition("file_id")
    return repartitioned_df.mapInArrow(
        partial(_parse_workbook_batches, snake_case=snake_case),
        f"{schema}, problem string",
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch], snake_case: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        file_indices = []
        rows = []
        for file_index, content in enumerate(batch["file_bytes"]):
            for row in _parse_rows(content.as_py() or b"", snake_case):
                file_indices.append(file_index)
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield _concat_columns(metadata.take(file_indices), rows)
                    file_indices, rows = [], []
        if rows:
            yield _concat_columns(metadata.take(file_indices), rows)


def _concat_columns(metadata: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    columns = [*metadata.columns, *pa.array(rows, _ROW_TYPE).flatten()]
    return pa.record_batch(columns, [*metadata.schema.names, *_ROW_TYPE.names])


def _parse_rows(content: bytes, snake_case: bool) -> list[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet = dict(_Workbook(archive).rows())
    except _CORRUPT_FILE_ERRORS as error:
        return [(0, None, None, f"not a readable workbook: {error!r}")]
    raw_header = sheet.pop(1, [])
    header = [name and normalize_name(name) for name in raw_header]
    if len(set(header) - {None}) < len(header) - header.count(None):
        return [(0, header, None, COLLIDING_HEADERS)]
    if snake_case:
        header = deduplicate_names(snake_name(name or "") for name in raw_header)
    return [
        (0, header, None, None),
        *((row_no, header, cells, None) for row_no, cells in sheet.items()),
    ]


class _Workbook:
    """Minimal .xlsx reader that loads only the parts needed to read the first sheet as text."""

    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        main_part = self._related("").get("officeDocument", "xl/workbook.xml")
        parts = self._related(main_part)
        workbook = self._parse(main_part)
        # Strict and Transitional OOXML use different XML namespaces.
        self.ns = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self.sheet_part = parts[
            {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
                "id"
            ]
        ]
        self.counts_from_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.findall("{*}workbookPr")
        )
        self.shared_strings, self.date_styles = [], set()
        if "sharedStrings" in parts:
            self.shared_strings = list(
                map(self._rich_text, self._stream(parts["sharedStrings"], "{*}sst"))
            )
        if "styles" in parts:
            self.date_styles = _find_date_styles(self._parse(parts["styles"]))

    def rows(self) -> Iterator[tuple[int, list[str | None]]]:
        """Yield each non-empty row's number and cells. A row or cell without an address follows the previous one."""
        row_no, get_col_index = 0, cache(_column_index)
        for row in self._stream(self.sheet_part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            col_index = -1
            values = {}
            for cell in row:
                col_index = (
                    get_col_index(address.rstrip("0123456789"))
                    if (address := cell.get("r"))
                    else col_index + 1
                )
                if text := self._text(cell):
                    values[col_index] = text
            if not 0 < row_no < 2**31 or max(values, default=0) >= MAX_COLUMNS:
                raise ValueError("cell address out of range")
            if values:
                yield row_no, list(map(values.get, range(max(values) + 1)))

    def _text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{self.ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell))
        if not value:
            return ""
        if cell_type == "s":
            return self.shared_strings[int(value)]
        if cell_type == "d":
            return value.partition("T")[0]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type != "n":
            return value
        iso_date = cell.get("s", "0") in self.date_styles and self._date(float(value))
        return iso_date or np.format_float_positional(float(value) + 0.0, trim="-")

    def _rich_text(self, element: Element) -> str:
        """Return a string element's text and runs, skipping phonetic hints and decoding escapes such as _x000D_."""
        text = "".join(
            [
                run.findtext(f"{self.ns}t", "")
                for run in (element, *element.findall(f"{self.ns}r"))
            ]
        )
        if "_x" not in text:
            return text
        unescaped = re.sub(
            "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
        )
        return unescaped.encode("utf-16-le", "surrogatepass").decode(
            "utf-16-le", "replace"
        )

    def _date(self, serial: float) -> str | None:
        # Excel's 1900 date system treats 1900 as a leap year, so serial 60 is the nonexistent 29 February.
        epoch = (
            date(1904, 1, 1)
            if self.counts_from_1904
            else date(1899, 12, 31 if serial < 60 else 30)
        )
        return (
            (epoch + timedelta(int(serial))).isoformat()
            if 0 <= serial < (date.max - epoch).days + 1
            else None
        )

    def _related(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        targets = {}
        for entry in (
            self._parse(rels_path) if rels_path in self.archive.namelist() else []
        ):
            target = posixpath.normpath(
                posixpath.join(folder, entry.attrib["Target"])
            ).lstrip("/")
            targets[entry.attrib["Id"]] = targets[
                posixpath.basename(entry.get("Type", ""))
            ] = target
        return targets

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """Yield an element's children as they are parsed, without loading the whole document into memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as source:
            while chunk := source.read(XML_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. "B" to 1."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    codes = {
        entry.get("numFmtId"): entry.get("formatCode", "")
        for entry in styles.findall("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: str) -> bool:
        if format_id not in codes:
            return int(format_id) in _DATE_FORMAT_IDS
        symbols = set(
            re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", codes[format_id]).lower()
        )
        return bool(symbols & set("dy")) or ("m" in symbols and not symbols & set("hs"))

    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format(style.get("numFmtId", "0"))
    }
