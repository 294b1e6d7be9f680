"""Builders for small test input tables and files. All companies, IDs and amounts in the tests are synthetic."""

import csv
import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2025, 5, 1, 12)
PORTAL_URL = "https://portal.example/data/"
LEDGER_HEADER = ["REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"]

# Defaults for non-nullable columns that a test doesn't set.
_DEFAULTS = {
    "archive_name": "1T2025.zip",
    "member_name": "a.csv",
    "file_rank": 0,
    "portal": PORTAL_URL,
    "file_bytes": b"",
} | dict.fromkeys(
    ["landed_at", "modified_at", "fetched_at", "requested_at"], DEFAULT_TIMESTAMP
)
_ID_COLUMNS = ("row_pos", "row_id", "file_id", "fact_id", "request_id")


def fill_defaults(rows: list[dict]) -> list[dict]:
    """Return the rows with sequential IDs and default values for any missing required columns."""
    return [
        _DEFAULTS | dict.fromkeys(_ID_COLUMNS, row_number) | row
        for row_number, row in enumerate(rows, 1)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        fill_defaults(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``input_dir``."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(input_dir)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_csv_bytes(rows: list[list], encoding: str = "utf-8", **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


def make_zip_bytes(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as ``sheet2.xml``, with a dummy sheet in ``sheet1.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    format_sheet = (
        f"<worksheet {main_xmlns}><sheetData>{{}}</sheetData></worksheet>".format
    )
    return make_zip_bytes(
        {
            "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>
                <sheet name="Data" sheetId="2" r:id="b"/><sheet name="Decoy" sheetId="1" r:id="a"/>
                </sheets></workbook>""",
            "xl/_rels/workbook.xml.rels": f"""
                <Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
                <Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
                <Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
                <Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
            "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
            "xl/worksheets/sheet1.xml": format_sheet("<row><c><v>0</v></c></row>"),
            "xl/worksheets/sheet2.xml": format_sheet(sheet_data),
        }
    )


def make_workbook_bytes(rows: list[list]) -> bytes:
    """Build a workbook with text as inline strings, numbers as numeric cells and ``None`` cells omitted."""

    def format_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    xml_rows = (
        "".join(format_cell(f"{chr(65 + i)}{n}", value) for i, value in enumerate(row))
        for n, row in enumerate(rows, 1)
    )
    return make_workbook_from_xml(
        "".join(f"<row>{xml_row}</row>" for xml_row in xml_rows)
    )


def make_listing_html(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">link</a>\n' for href in hrefs)
