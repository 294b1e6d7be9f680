"""Tests for parsing raw file bytes. All corrupt and unusually encoded files are synthetic test data."""

import zipfile
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.operators import ingest
from quarterbook.sources import decoding
from quarterbook.sources.landing import read_landed_files
from tests import brute_force
from tests.builders import (
    LEDGER_HEADER,
    make_csv_bytes,
    make_df,
    records,
    make_workbook_bytes,
    make_workbook_from_xml,
    write_tables,
    make_zip_bytes,
)
from tests.compare import assert_rows_equal


def make_landed_files_df(spark, files: dict[str, bytes]):
    return make_df(
        spark, "landed_files", records("file_path file_bytes", *files.items())
    )


def test_csv_parsing_handles_quotes_whitespace_and_nulls(spark):
    text = '\N{BYTE ORDER MARK}"id"; NA \r\n\r\n007;"a;""b""\r\nc"\n x"y \n"NA";None\n""\n \n;z'
    rows_df, _ = ingest.raw_records(
        make_landed_files_df(spark, {"a.CSV": text.encode()}), "csv"
    )
    cells = [
        ["007", 'a;"b"\r\nc'],
        [' x"y ', None],
        [None, None],
        [None, None],
        [" ", None],
        [None, "z"],
    ]
    assert_rows_equal(
        rows_df.select("row_pos", "header", "cells"),
        [(n, ["id", " NA "], row) for n, row in enumerate(cells, 1)],
    )


def test_bare_carriage_return_is_not_a_record_delimiter(spark):
    rows_df, _ = ingest.raw_records(
        make_landed_files_df(spark, {"a.csv": b'a;b\n1\r2;"3\r4"\r\n5;6\r'}), "csv"
    )
    assert_rows_equal(rows_df.select("cells"), [(["1\r2", "3\r4"],), (["5", "6\r"],)])


def test_last_line_affects_encoding_and_status_of_entire_large_file(spark):
    count = decoding.BLOCK_CHARACTERS // 8
    body = make_csv_bytes([["n", "text"], *([n, "ç"] for n in range(1, count + 1))])
    files = {
        "1.csv": body,
        "2.csv": body + b"0;\xe7",
        "3.csv": body + b"1;2;3",
        "4.csv": body + b'"1',
        "5.csv": b"\n",
    }
    rows_df, statuses_df = ingest.raw_records(make_landed_files_df(spark, files), "csv")
    aligned_df = rows_df.filter("row_pos = cells[0]").selectExpr(
        "file_id", "encoding", "cells[1] AS text"
    )
    assert_rows_equal(
        aligned_df.groupBy(aligned_df.columns).count(),
        [(1, "utf-8", "ç", count), (2, "latin-1", "Ã§", count)],
    )
    unreadable = [(file_id, "", "unreadable", 0) for file_id in (3, 4, 5)]
    assert_rows_equal(
        statuses_df,
        [(1, "", "loaded", count), (2, "", "loaded", count + 1), *unreadable],
    )


def test_large_archive_member_is_split_across_tasks_without_losing_rows(spark):
    count = decoding.BLOCK_CHARACTERS // 8
    lines = (
        f'{n};41;"EVENTO\r\n\n;{n}";{n},5\n' + "\n" * (n % 3)
        for n in range(1, count + 1)
    )
    text = "\n" + ";".join(LEDGER_HEADER) + "\n" + "".join(lines)
    archive = make_zip_bytes(
        {"long.csv": text, "other.csv": text.replace("REG_ANS", "ID")}
    )
    claims_df, statuses_df = ingest.extract_claims(
        make_landed_files_df(spark, {"1T2025.zip": archive})
    )
    assert (
        claims_df.filter("row_pos = registro_ans AND amount = row_pos + 0.5")
        .distinct()
        .count()
        == count
    )
    rows_per_task = (
        claims_df.selectExpr("input_file_name() AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in rows_per_task) == count
        and max(size for _, size in rows_per_task) < 0.6 * count
    )
    assert_rows_equal(
        statuses_df,
        [(1, "long.csv", "loaded", count), (1, "other.csv", "missing_columns", 0)],
    )


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b";", b'"', b"\n", b"\r\n", b"\ra", b"\xc3\xa7", b"\xe7"]
        )
    ),
    st.integers(1, 12),
)
def test_csv_parsing_is_independent_of_block_size(parts, block_size):
    data = b"".join(parts)
    with mock.patch.object(decoding, "BLOCK_CHARACTERS", block_size):
        blocks = list(decoding.file_blocks("csv", data))
    if (expected := brute_force.parse_table("a.csv", data)) is None:
        assert blocks == [{"status": "unreadable"}]
        return
    actual = []
    for block in blocks:
        assert (block["header"], block["n_records"]) == (expected[0], len(expected[1]))
        assert block["first_pos"] == len(actual) + 1
        (parsed,) = (
            decoding.piece_blocks("csv", block["piece"])
            if "piece" in block
            else [block]
        )
        actual += [[cell or None for cell in record] for record in parsed["records"]]
    assert actual == expected[1]


def test_reads_all_rows_of_multi_block_worksheet(spark):
    count = decoding.BLOCK_ROWS + 1
    workbook = make_workbook_bytes([["n"], *([n] for n in range(1, count + 1))])
    rows_df, _ = ingest.raw_records(
        make_landed_files_df(spark, {"a.xlsx": workbook}), "xlsx"
    )
    assert_rows_equal(
        rows_df.select("row_pos", "cells"), [(n, [str(n)]) for n in range(1, count + 1)]
    )


def test_workbook_cells_are_mapped_by_column_letter(spark):
    shared_strings = "<si><t>id</t></si><si><r><t>A &amp; </t></r><r><t>B </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    sheet_xml = """
        <row><c r="A1" t="s"><v>0</v></c><c t="inlineStr"><is><t>name</t></is></c><c t="str"><v>sum</v></c></row>
        <row><c r="C2"><v>1234.5</v></c><c r="AA2"><v>1</v></c></row>
        <row/>
        <row><c r="A4"><v>70</v></c><c r="B4" t="s"><v>1</v></c><c r="C4" t="inlineStr"><is><t>1.5</t></is></c></row>
        <row><c r="A5" t="s"><v>2</v></c><c r="B5"/></row>"""
    workbook = make_workbook_from_xml(sheet_xml, shared_strings)
    files = {
        "a.XLSX": workbook,
        "cut.xlsx": workbook[:200],
        "bare.xlsx": make_workbook_from_xml(""),
        "other.xlsx": make_zip_bytes({"a": "b"}),
    }
    files["torn.xlsx"] = make_workbook_from_xml(sheet_xml + "<row>", shared_strings)
    rows_df, statuses_df = ingest.raw_records(
        make_landed_files_df(spark, files), "xlsx"
    )
    cells = [[None, None, "1234,5"], ["70", "A & B ", "1.5"], [None, None, None]]
    expected = [
        (row_pos, ["id", "name", "sum"], row) for row_pos, row in enumerate(cells, 1)
    ]
    assert_rows_equal(rows_df.select("row_pos", "header", "cells"), expected)
    assert_rows_equal(
        statuses_df.groupBy("status").count(), [("loaded", 1), ("unreadable", 4)]
    )


def test_archive_members_are_validated_independently(spark):
    valid_csv = make_csv_bytes([LEDGER_HEADER, ["1", "41", "EVENTO", "5"]])
    members = {
        "flipped.csv": valid_csv + b"marker",
        "a/good.csv": valid_csv,
        "bare.txt": make_csv_bytes([LEDGER_HEADER]),
    }
    members |= {
        "empty.csv": b"",
        "other.csv": b"a;b\n1;2",
        "notes.pdf": b"%PDF",
        "a/": b"",
    }
    archive = make_zip_bytes(members, zipfile.ZIP_STORED).replace(b"marker", b"MARKER")
    files = {
        "1T2025.zip": archive,
        "2T2025.zip": archive[:50],
        "3T2025.zip": make_zip_bytes({"a/": ""}),
        "4T2025.ZIP": archive,
    }
    claims_df, statuses_df = ingest.extract_claims(
        make_landed_files_df(spark, files | {"2025/1T.zip": b""})
    )
    assert_rows_equal(claims_df.select("file_id", "member_name"), [(1, "a/good.csv")])
    assert_rows_equal(
        statuses_df,
        [
            (1, "flipped.csv", "unreadable", 0),
            (1, "a/good.csv", "loaded", 1),
            (1, "bare.txt", "loaded", 0),
            (1, "empty.csv", "unreadable", 0),
            (1, "other.csv", "missing_columns", 0),
            (1, "notes.pdf", "ignored", 0),
            (2, "", "bad_archive", 0),
            (3, "", "no_members", 0),
            (5, "", "undated", 0),
        ],
    )


def test_encoding_detection_handles_multibyte_character_across_chunks(spark):
    cross_chunk_bytes = b"a" * (decoding.PROBE_BYTES - 1) + "€".encode()
    files = {
        "1.csv": cross_chunk_bytes,
        "2.csv": cross_chunk_bytes + b"\xe7a",
        "3.csv": b"\xef\xbb\xbf\xe2\x82",
        "4.txt": b"",
    }
    assert_rows_equal(
        ingest.detect_text_encodings(make_landed_files_df(spark, files)).select(
            "file_id", "has_bom", "first_bad_offset"
        ),
        [
            (1, False, None),
            (2, False, len(cross_chunk_bytes)),
            (3, True, 3),
            (4, False, None),
        ],
    )


def test_directory_without_manifest_is_read_in_path_order(spark, tmp_path):
    names = [
        "site a/Relatorio_cadop.csv",
        "site a/Relatorio_cadop_canceladas.csv",
        "site b/1º %41 1T2025.zip",
    ]
    for name in names:
        path = tmp_path / "my files" / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(name.encode())
    files_df = read_landed_files(spark, str(tmp_path / "my files")).drop("modified_at")
    assert_rows_equal(
        files_df,
        [
            (file_id, name[:7], name, name.encode())
            for file_id, name in enumerate(names, 1)
        ],
    )


def test_reads_only_files_listed_in_manifest(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name, content in {"a": b"1", "empty": b"", "leftover.part": b"2"}.items():
        (tmp_path / "raw" / name).write_bytes(content)
    manifest = records(
        "file_id file_path stored_as",
        (7, "a.csv", "a"),
        (8, "b.csv", "empty"),
        (9, "c.csv", "lost"),
    )
    files_df = read_landed_files(
        spark, write_tables(tmp_path, landing_manifest=manifest)
    )
    assert_rows_equal(
        files_df.drop("portal", "modified_at"),
        [(7, "a.csv", b"1"), (8, "b.csv", b""), (9, "c.csv", b"")],
    )
