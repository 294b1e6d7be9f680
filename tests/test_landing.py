"""Tests that every landed file is read or reported, and that selecting files avoids a shuffle. All files are synthetic."""

import io
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from quarterbook.core.frames import create_local_df
from quarterbook.operators import ingest
from quarterbook.plans import files, ledger, reports
from quarterbook.sources import landing
from quarterbook.sources.landing import open_landing
from quarterbook.sources.plain_csv import find_plain_files, detect_plain_layout
from tests import brute_force as plain
from tests.builders import make_csv_bytes, records, write_tables, make_zip_bytes
from tests.compare import assert_rows_equal, get_physical_plan
from tests.test_reports import ARCHIVES, REGISTRY_FILES, write_landed_files


def test_empty_and_oddly_named_files_are_read_or_reported(spark, tmp_path, store):
    landed_files = {
        "1T2025.zip": ARCHIVES["1T2025.zip"],
        "_2T2025.zip": ARCHIVES["2T2025.zip"],
        "3T2025.zip": b"",
    }
    landed_files |= {
        ".old/a: [b]/.cadop.csv": REGISTRY_FILES["Relatorio_cadop.csv"],
        "notes.pdf": b"%",
        "x/all.zip": b"PK",
    }
    input_dir = write_landed_files(tmp_path, landed_files)
    log_df = files.landing_intake_log(spark, input_dir, store.path)
    assert_rows_equal(
        log_df.drop("size_bytes", "reason"),
        [
            ("1T2025.zip", None, 6, 0, "read"),
            ("_2T2025.zip", None, 6, 1, "partial"),
            ("3T2025.zip", None, None, 0, "empty"),
            (".old/a: [b]/.cadop.csv", 3, None, 0, "read"),
            ("notes.pdf", None, None, 0, "unrouted"),
            ("x/all.zip", None, None, 0, "skipped"),
        ],
    )
    assert all(
        (row.reason is None) == (row.outcome == "read") for row in log_df.collect()
    )
    assert_rows_equal(
        log_df.select("file_path", "size_bytes"),
        [(name, len(data)) for name, data in landed_files.items()],
    )
    record_counts_df = (
        store.table("intake_ledger_records").read().groupBy("file_path").count()
    )
    assert_rows_equal(record_counts_df, [("1T2025.zip", 6), ("_2T2025.zip", 6)])
    assert store.table("intake_registry_records").read().count() == 3

    report_df = reports.landed_files_to_reports(spark, input_dir, store.path)
    assert_rows_equal(report_df.select("trimestre").distinct(), [(1,), (2,)])
    assert (
        store.table("skipped_archives").read().filter("status = 'bad_archive'").count()
        == 1
    )


def test_intake_log_counts_match_python_reference(spark, input_dir):
    expected = []
    for file in plain.read(input_dir, "landed_files"):
        members = plain.member_statuses([file])
        loaded_counts = [count for *_, status, count in members if status == "loaded"]
        n_failed = sum(
            status in ("unreadable", "missing_columns") for *_, status, _ in members
        )
        n_entities = len(list(plain.registry_records([file])))
        expected.append(
            (
                file["file_path"],
                n_entities,
                sum(loaded_counts) if loaded_counts else None,
                n_failed,
            )
        )
    log_df = files.landing_intake_log(spark, input_dir)
    assert_rows_equal(
        log_df.selectExpr(
            "file_path", "nvl(registry_records, 0)", "ledger_records", "failed_members"
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_words", [10, 0])
def test_table_fetch_shuffles_only_above_broadcast_limit(
    spark, tmp_path, large_scale_paths, monkeypatch, broadcast_words
):
    monkeypatch.setattr(landing, "_BROADCAST_WORDS", broadcast_words)
    file_ids = [-65, -1, 0, 63, 64, 2**62]
    rows = records(
        "file_id file_path file_bytes", *((n, f"{n}.zip", b"%d" % n) for n in file_ids)
    )
    selected_df = create_local_df(
        spark, [(-1,), (63,), (63,), (2**62,), (7,)], "file_id bigint"
    )
    fetched_df = open_landing(spark, write_tables(tmp_path, landed_files=rows)).fetch(
        selected_df
    )
    assert_rows_equal(
        fetched_df.select("file_id", "file_bytes"),
        [(n, b"%d" % n) for n in (-1, 63, 63, 2**62)],
    )
    assert bool(
        re.search("SortMergeJoin|ShuffledHashJoin", get_physical_plan(fetched_df))
    ) == (broadcast_words == 0)


def test_folder_fetch_does_not_open_unselected_files(
    spark, tmp_path, large_scale_paths
):
    source = open_landing(
        spark, write_landed_files(tmp_path, {"a.zip": b"a", "b.pdf": b"b"})
    )
    # Replace the file with a directory so that any attempt to open it fails the job.
    (tmp_path / "raw" / "b.pdf").unlink()
    (tmp_path / "raw" / "b.pdf").mkdir()
    assert_rows_equal(
        source.fetch(create_local_df(spark, [(1,), (1,)], "file_id bigint")).select(
            "file_bytes"
        ),
        [(b"a",)] * 2,
    )
    assert_rows_equal(
        ingest.read_ledger_lines(source.fetch()).statuses.select("status"),
        [("bad_archive",)],
    )


def test_spark_csv_reader_and_decoder_match_python_reference(
    spark, tmp_path, configure
):
    rng = random.Random(0)
    regular_fields = [
        "",
        "007",
        " a ",
        "NA",
        '"null"',
        '""',
        '"a;""b"""',
        '""""',
        "ç",
        "#x",
        "\\",
        '"\\"',
        "\t",
        "'",
        "\x85",
    ]
    edge_case_fields = [
        '"a\nb"',
        'x"y',
        '"open',
        "a\rb",
        "\0",
        '"a"b',
        "\N{BYTE ORDER MARK}",
    ]
    text_files = {}
    for i in range(300):
        fields = regular_fields + edge_case_fields * (i % 4 == 0)
        lines = [
            ";".join(rng.choices(fields, k=rng.choice([0, 1, 3, 3, 3, 3])))
            for _ in range(rng.randint(0, 5))
        ]
        text = "".join(
            line + rng.choice(["\n", "\r\n"]) for line in lines
        ) + rng.choice(["", "last"])
        name = f"{rng.choice(['', '', '', 'a b+%41', '_', '{x}'])}{i}.csv"
        text_files[name] = text.encode(
            rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace"
        )
    text_files["long.txt"] = (
        make_csv_bytes([["n", "text"], *([n, "ç;"] for n in range(1, 20_001))])
        + b"20001;\xe7"
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    source = open_landing(spark, write_landed_files(tmp_path / "in [put]", text_files))

    expected_rows, expected_statuses = [], []
    for file_id, (name, data) in enumerate(sorted(text_files.items()), 1):
        header, rows = plain.parse_table(name, data) or (None, [])
        encoding = (
            "utf-8" if plain.find_invalid_byte_offset(data) is None else "latin-1"
        )
        expected_rows += [
            (file_id, "", row_pos, encoding, header, row)
            for row_pos, row in enumerate(rows, 1)
        ]
        expected_statuses.append(
            (file_id, "", "loaded" if header else "unreadable", len(rows))
        )
    scan = ingest.read_text_records(source)
    assert_rows_equal(scan.rows, expected_rows)
    assert_rows_equal(scan.statuses, expected_statuses)
    plain_files = {
        row.stored_as for row in find_plain_files(source.catalog, source.root).collect()
    }
    assert "long.txt" in plain_files and len(plain_files) > 80


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"\na",
        b"a\n1;2",
        b'a\n"1\n2"',
        b"a\n \n",
        b"a\n1\r2",
        b"\xef\xbb\xbfa\n\xe7",
    ],
)
def test_detect_plain_layout_rejects_files_spark_would_misread(data):
    assert detect_plain_layout(io.BytesIO(data)) is None


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (files.csv_string_scan, "skipped_text_files", [(1, "unreadable")]),
        (files.xlsx_scan, "skipped_workbooks", [(2, "unreadable")]),
        (
            files.zip_member_scan,
            "skipped_members",
            [(4, "bad_archive"), (5, "ignored")],
        ),
        (
            files.ledger_schema_align,
            "skipped_members",
            [(4, "bad_archive"), (5, "ignored"), (5, "missing_columns")],
        ),
        (
            files.registry_master_load,
            "skipped_registry_files",
            [(2, "unreadable"), (3, "missing_columns")],
        ),
    ],
)
def test_skipped_files_are_listed_with_their_reason(
    spark, tmp_path, store, job, table, expected
):
    landed_files = {
        "a.csv": b'a\n"open',
        "cadop.xlsx": b"PK",
        "cadop.csv": b"CNPJ\n1",
        "1T2025.zip": b"PK",
    }
    landed_files["all.zip"] = make_zip_bytes({"a.pdf": "%", "b.csv": "a;b"})
    job(
        spark,
        write_tables(
            tmp_path,
            landed_files=records("file_path file_bytes", *landed_files.items()),
        ),
        store.path,
    )
    assert_rows_equal(store.table(table).read().select("file_id", "status"), expected)


def test_lines_with_unparseable_amounts_are_stored_with_raw_text(
    spark, tmp_path, store
):
    lines = records(
        "vl_saldo_inicial vl_saldo_final",
        ("1,00", None),
        ("R$ 1", "2"),
        (None, "1,00\x00"),
    )
    ledger.amount_normalise(
        spark, write_tables(tmp_path, ledger_lines=lines), store.path
    )
    unreadable_df = (
        store.table("unreadable_lines")
        .read()
        .select("row_pos", "vl_saldo_inicial", "vl_saldo_final")
    )
    assert_rows_equal(unreadable_df, [(2, "R$ 1", "2"), (3, None, "1,00\x00")])


def test_company_report_matches_python_reference(spark, input_dir):
    landed_files = plain.read(input_dir, "landed_files")
    filing_versions = defaultdict(lambda: defaultdict(dict))
    companies = {}
    amounts = defaultdict(Counter)
    for file, _, _, cells in sorted(
        plain.ledger_records(landed_files), key=lambda record: record[1:3]
    ):
        key, account, description, amount = map(cells.get, plain.REQUIRED_COLUMNS)
        if key is not None and account is not None:
            version = filing_versions[key.strip(), plain.period_of(file)][
                file["modified_at"], file["file_id"]
            ]
            version[account.strip()] = re.search(
                "(?i)evento|sinistro", description or ""
            ) and plain.parse_amount(amount)
    registrations = plain.registry_records(landed_files, "DATA_REGISTRO_ANS")
    for _, _, key, tax_id, name, *_ in sorted(
        registrations, key=lambda row: -plain.parse_date_ordinal(row[-1])
    ):
        digits = re.sub("[^0-9]", "", tax_id or "")
        companies.setdefault(
            key and key.strip(),
            (
                (digits, name or plain.PLACEHOLDER_VALUES[1])
                if digits
                else plain.PLACEHOLDER_VALUES
            ),
        )
    for (key, period), versions in filing_versions.items():
        for account, amount in (latest := versions[max(versions)]).items():
            if amount and not any(
                other != account and other.startswith(account) for other in latest
            ):
                amounts[companies.get(key, plain.PLACEHOLDER_VALUES)[0], period][
                    key
                ] += amount
    expected = []
    for (tax_id, period), entity_amounts in amounts.items():
        name = companies.get(min(entity_amounts), plain.PLACEHOLDER_VALUES)[1]
        amount = sum(entity_amounts.values(), Decimal("0.00"))
        is_valid = plain.is_valid_tax_id(tax_id) and bool(name.strip()) and amount > 0
        expected.append((tax_id, *period, name, len(entity_amounts), amount, is_valid))
    assert_rows_equal(reports.company_expense_report(spark, input_dir), expected)
