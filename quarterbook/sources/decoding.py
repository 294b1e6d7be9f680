"""Executor-side parsers for formats that Spark has no reader for: ZIP members and XLSX workbooks.

They only split bytes into cells, in blocks of bounded size. Routing, header matching, filtering and
type casting happen in Spark.
"""

import codecs
import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, islice
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa

BLOCK_CHARACTERS = 1 << 21
BLOCK_ROWS = 20_000
PROBE_BYTES = 1 << 22
TEXT_SUFFIXES = (".csv", ".txt")

# Exceptions the standard library raises for truncated, encrypted or malformed input.
DAMAGE = (
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^;\n]*+'
# A lone surrogate is a safe sentinel because decoded text cannot contain one.
_RETURN_MASK = chr(0xDC0D)

Opener = Callable[[], IO[bytes]]
Record = list[str | None]


def _parse_text_records(text: str) -> list[Record]:
    """Parse well-formed CSV text into its header and records, padding each record to the header's length."""
    csv.field_size_limit(2**31 - 1)
    # Mask bare carriage returns, which csv.reader would treat as record terminators.
    text, n_masked = re.subn("\r(?!\n)", _RETURN_MASK, text)
    records = list(filter(None, csv.reader(io.StringIO(text), delimiter=";")))
    if n_masked:
        records = [
            [cell.replace(_RETURN_MASK, "\r") for cell in record] for record in records
        ]
    width = len(records[0])
    return [
        record if len(record) == width else record + [None] * (width - len(record))
        for record in records
    ]


def _build_record_pattern(max_separators: int | str = "") -> str:
    return rf"(?:\r?\n)*+{_FIELD}(?:;{_FIELD}){{0,{max_separators}}}+\n"


def _iter_text_chunks(opener: Opener, encoding: str) -> Iterator[tuple[str, int]]:
    """Yield the header text, then chunks of complete records with their record counts. Raise on malformed text."""
    record_regex = re.compile(_build_record_pattern())
    splitter = None
    remainder = ""
    at_eof = False
    with io.TextIOWrapper(
        opener(), "utf-8-sig" if encoding == "utf-8" else encoding, newline=""
    ) as stream:
        while not at_eof:
            chunk = stream.read(read_size := max(BLOCK_CHARACTERS, len(remainder)))
            at_eof = len(chunk) < read_size
            text = remainder = remainder + chunk + ("\r\n" if at_eof else "")
            if splitter is None and (header := record_regex.match(text)):
                yield header[0], 0
                splitter = re.compile(
                    _build_record_pattern(len(_parse_text_records(header[0])[0]) - 1)
                    + "|(.+)",
                    re.DOTALL,
                )
                text = text[header.end() :]
            if splitter:
                # findall returns an empty string for each record that fits the header, then any unmatched remainder.
                matches = splitter.findall(text)
                remainder = matches.pop() if matches and matches[-1] else ""
                if record_regex.match(remainder):
                    raise csv.Error("record longer than its header")
                if matches:
                    yield text.removesuffix(remainder), len(matches)
    if splitter is None or '"' in remainder:
        raise csv.Error("no header, or an unclosed quote")


def _iter_compressed_chunks(opener: Opener, encoding: str) -> Iterator[dict]:
    """Yield each chunk of records compressed with the header prepended, so any task can parse it independently."""
    chunks = _iter_text_chunks(opener, encoding)
    header, position = next(chunks)[0], 1
    for text, count in chunks:
        yield {
            "first_pos": position,
            "piece": pa.compress((header + text).encode(), "zstd", asbytes=True),
        }
        position += count


def _iter_text_blocks(opener: Opener, encoding: str) -> Iterator[dict]:
    chunks = _iter_text_chunks(opener, encoding)
    (header_text, _), (first_text, first_count) = next(chunks), next(chunks, ("", 0))
    count = first_count + sum(chunk_count for _, chunk_count in chunks)
    header, *records = _parse_text_records(header_text + first_text)
    blocks = (
        [{"first_pos": 1, "records": records}]
        if count == first_count
        else _iter_compressed_chunks(opener, encoding)
    )
    return (
        {"encoding": encoding, "header": header, "n_records": count} | block
        for block in blocks
    )


def _iter_xml_elements(
    workbook: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[str, ElementTree.Element]]:
    """Stream ``(namespace, element)`` pairs for the elements with the given tag name in a workbook part."""
    suffix = "}" + name
    for _, element in ElementTree.iterparse(workbook.open(part)):
        if element.tag.endswith(suffix):
            yield element.tag.removesuffix(name), element
            element.clear()


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )


def _parse_cell_text(
    cell: ElementTree.Element, namespace: str, shared: list[str]
) -> str | None:
    if (inline := cell.find(namespace + "is")) is not None:
        return _parse_string_item(inline, namespace)
    value = cell.findtext(namespace + "v")
    cell_type = cell.get("t", "n")
    if value and cell_type == "s":
        return shared[int(value)]
    # Ledger amount parsing strips dots, so a numeric 1234.5 must become 1234,5 to preserve its magnitude.
    return value.replace(".", ",") if value and cell_type == "n" else value


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        number = number * 26 + int(letter, 36) - 9
    return number


def _iter_sheet_records(opener: Opener) -> Iterator[Record]:
    """Yield the header and records of the first sheet listed in the workbook."""
    workbook = zipfile.ZipFile(io.BytesIO(opener().read()))
    parts, shared = {}, []
    for _, rel in _iter_xml_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = parts[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared = [
                _parse_string_item(item, namespace)
                for namespace, item in _iter_xml_elements(workbook, part, "si")
            ]
    sheets = _iter_xml_elements(workbook, "xl/workbook.xml", "sheet")
    sheet_ids = [
        value
        for _, sheet in sheets
        for key, value in sheet.items()
        if key.endswith("}id")
    ]
    width = 0
    for namespace, row in _iter_xml_elements(workbook, parts[sheet_ids[0]], "row"):
        cells, column = {}, 0
        for cell in row.findall(namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _parse_cell_text(cell, namespace, shared)
        if cells:
            width = width or max(cells)
            yield [cells.get(column) for column in range(1, width + 1)]
    if not width:
        raise EOFError("no header row")


def _iter_sheet_blocks(opener: Opener) -> Iterator[dict]:
    """Return the first sheet's record blocks. Sheets are capped at about a million rows, so one task parses them all."""
    records = _iter_sheet_records(opener)
    header, *first_batch = islice(records, 1 + BLOCK_ROWS)
    count = len(first_batch) + sum(1 for _ in records)
    batches = (
        [first_batch]
        if count == len(first_batch)
        else batched(islice(_iter_sheet_records(opener), 1, None), BLOCK_ROWS)
    )
    metadata = {"header": header, "n_records": count}
    return (
        metadata | {"first_pos": 1 + index * BLOCK_ROWS, "records": batch}
        for index, batch in enumerate(batches)
    )


def _read_table_blocks(opener: Opener, is_workbook: bool) -> Iterator[dict]:
    """Validate a whole table, then return its blocks. A large table is read twice rather than held in memory."""
    try:
        if is_workbook:
            return _iter_sheet_blocks(opener)
        try:
            return _iter_text_blocks(opener, "utf-8")
        except UnicodeDecodeError:
            return _iter_text_blocks(opener, "latin-1")
    except DAMAGE:
        return iter([{"status": "unreadable"}])


def _list_archive_members(data: bytes) -> list[tuple[str, Opener]] | None:
    """Return the name and opener of each non-directory member, or ``None`` if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except DAMAGE:
        return None
    return [
        (entry.filename, partial(archive.open, entry))
        for entry in archive.infolist()
        if not entry.is_dir()
    ]


def file_blocks(file_format: str, data: bytes) -> Iterator[dict]:
    """Yield record blocks, or a single status-only block, for a ``csv`` or ``xlsx`` file or each ``zip`` member."""
    if file_format != "zip":
        yield from _read_table_blocks(partial(io.BytesIO, data), file_format == "xlsx")
        return
    members = _list_archive_members(data)
    if not members:
        yield {"status": "bad_archive" if members is None else "no_members"}
    for name, opener in members or ():
        is_workbook = name.lower().endswith(".xlsx")
        is_table = is_workbook or name.lower().endswith(TEXT_SUFFIXES)
        for block in (
            _read_table_blocks(opener, is_workbook)
            if is_table
            else [{"status": "ignored"}]
        ):
            yield block | {"member_name": name}


def piece_blocks(_: str, data: bytes) -> Iterator[dict]:
    """Decompress and parse a chunk that ``file_blocks`` split from a large text file."""
    yield {
        "records": _parse_text_records(
            pa.input_stream(pa.py_buffer(data), "zstd").read().decode()
        )[1:]
    }


def _probe_encoding(stream: IO[bytes]) -> dict:
    size = 0
    has_bom = False
    invalid_offset = None
    pending = b""
    while chunk := stream.read(PROBE_BYTES):
        has_bom = has_bom or (size == 0 and chunk.startswith(codecs.BOM_UTF8))
        size += len(chunk)
        if invalid_offset is None:
            pending += chunk
            try:
                pending = pending[codecs.utf_8_decode(pending, "strict", False)[1] :]
            except UnicodeDecodeError as error:
                invalid_offset = size - len(pending) + error.start
    if invalid_offset is None and pending:
        invalid_offset = size - len(pending)
    return {"size_bytes": size, "has_bom": has_bom, "first_bad_offset": invalid_offset}


def encoding_probes(file_format: str, data: bytes) -> Iterator[dict]:
    """Yield the size, BOM flag and first invalid UTF-8 offset of a text file or each text member of a ``zip``."""
    if file_format != "zip":
        yield _probe_encoding(io.BytesIO(data))
        return
    for name, opener in _list_archive_members(data) or ():
        if name.lower().endswith(TEXT_SUFFIXES):
            try:
                yield _probe_encoding(opener()) | {"member_name": name}
            except DAMAGE:
                continue
