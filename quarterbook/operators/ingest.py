"""Ingest landed files into tables: route by file name, handle schema drift in headers and skip corrupt files."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import rank_within_groups, with_global_row_number
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import parse_ledger_amount
from quarterbook.functions.periods import HAS_PERIOD, PERIOD_COLUMNS
from quarterbook.functions.text import (
    base_name,
    contains_claims_keyword,
    strip_whitespace,
)
from quarterbook.operators import ledger, registry
from quarterbook.sources.landing import FolderLanding, Landing
from quarterbook.sources.plain_csv import find_plain_files, read_plain_files
from quarterbook.sources.records import (
    ScanResult,
    cell,
    decode_blocks,
    probe_encodings,
    scan_files,
)

IS_REGISTRY = f"{base_name('file_path')} RLIKE '(?i)cadop'"
IS_ARCHIVE = "endswith(file_path, '.zip')"
IS_TEXT = r"file_path RLIKE r'(?i)\.(csv|txt)\z'"
IS_WORKBOOK = r"file_path RLIKE r'(?i)\.xlsx\z'"
_FILE_FILTER_BY_FORMAT = {"csv": IS_TEXT, "xlsx": IS_WORKBOOK, "zip": IS_ARCHIVE}


class HeaderLayout(NamedTuple):
    """Mapping from headers to standard column names. ``spelling`` is the SQL that normalizes one header ``name``."""

    spelling: str
    aliases: Mapping[str, str]
    required: Sequence[str]

    def aligned(self) -> str:
        """Return SQL that maps every name in ``header`` to its standard form."""
        when_clauses = " ".join(
            f"WHEN '{alias}' THEN '{standard}'"
            for alias, standard in self.aliases.items()
        )
        return f"transform(transform(header, name -> {self.spelling}), name -> CASE name {when_clauses} ELSE name END)"

    def missing(self) -> str:
        """Return SQL for the required columns missing from the ``aligned`` header."""
        return f"array_except(array({', '.join(map(repr, self.required))}), aligned)"


# Aliases are alternative headers that the regulator has used. A file missing a required column is skipped.
LEDGER_LAYOUT = HeaderLayout(
    spelling=f"translate(upper({strip_whitespace('name')}), 'ÇÃ', 'CA')",
    aliases={"CD_CONTA": "CD_CONTA_CONTABIL", "SALDO_FINAL": "VL_SALDO_FINAL"},
    required=("REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"),
)
REGISTRY_LAYOUT = HeaderLayout(
    spelling=f"upper({strip_whitespace('name')})",
    aliases={
        "REGISTRO_ANS": "REGISTRO_OPERADORA",
        "CD_NOTA": "REGISTRO_OPERADORA",
        "NO_RAZAO_SOCIAL": "RAZAO_SOCIAL",
        "NM_RAZAO_SOCIAL": "RAZAO_SOCIAL",
    },
    required=("REGISTRO_OPERADORA",),
)


class _ReaderConfig(NamedTuple):
    """A reader's file filter (``takes``), file format, header layout, selected columns and row filter."""

    takes: str
    file_format: str
    layout: HeaderLayout
    columns: Sequence[str]
    where: str = "true"


_LEDGER_READER = _ReaderConfig(
    IS_ARCHIVE,
    "'zip'",
    LEDGER_LAYOUT,
    (
        "data",
        "reg_ans",
        "cd_conta_contabil",
        "descricao",
        "vl_saldo_inicial",
        "vl_saldo_final",
    ),
)
_DATED_LEDGER_READER = _LEDGER_READER._replace(takes=f"{IS_ARCHIVE} AND {HAS_PERIOD}")
_CLAIMS_READER = _DATED_LEDGER_READER._replace(
    columns=("reg_ans", "vl_saldo_final"),
    where=contains_claims_keyword(cell("DESCRICAO", "aligned")),
)
_REGISTRY_READER = _ReaderConfig(
    IS_REGISTRY,
    f"IF({IS_WORKBOOK}, 'xlsx', 'csv')",
    REGISTRY_LAYOUT,
    ("registro_operadora", *registry.ATTRIBUTES),
)
_REGISTRY_DETAIL_COLUMNS = (
    "regiao_de_comercializacao",
    "data_registro_ans",
    "data_descredenciamento",
    "motivo_do_descredenciamento",
)


def _with_name_and_period(files: DataFrame) -> DataFrame:
    """Add each file's ``base_name`` and the period parsed from it."""
    return ledger.with_period(
        with_columns(files, base_name=base_name("file_path")), "base_name"
    )


def route_files(files: DataFrame) -> DataFrame:
    """Return each file's matching readers, period and size. A file may match both readers or neither."""
    return _with_name_and_period(files).selectExpr(
        "file_id",
        "base_name",
        f"{IS_REGISTRY} AS is_registry",
        f"{IS_ARCHIVE} AS is_ledger",
        *PERIOD_COLUMNS,
        "bigint(length(file_bytes)) AS size_bytes",
    )


def filter_dated_archives(files: DataFrame) -> DataFrame:
    """Keep the archives whose name contains a period, and add the period columns."""
    return (
        _with_name_and_period(files)
        .filter(_DATED_LEDGER_READER.takes)
        .drop("base_name")
    )


def _select_decoder_input(
    files: DataFrame, format_expr: str, lineage_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    return files.selectExpr(
        *lineage_cols, f"{format_expr} AS file_format", "file_bytes"
    )


def raw_records(files: DataFrame, file_format: str) -> ScanResult:
    """Read every record of the ``csv``, ``xlsx`` or ``zip`` files as string ``cells`` with its original ``header``."""
    decoder_input = _select_decoder_input(
        files.filter(_FILE_FILTER_BY_FORMAT[file_format]), f"'{file_format}'"
    )
    return scan_files(
        decoder_input, {name: name for name in ("encoding", "header", "cells")}
    )


def read_text_records(landing: Landing) -> ScanResult:
    """Read the ``raw_records`` of standalone text files. Plain files in a folder landing use Spark's CSV reader."""
    if not isinstance(landing, FolderLanding):
        return raw_records(landing.fetch(), "csv")
    text_files = landing.catalog.filter(IS_TEXT)
    plain_files = find_plain_files(text_files, landing.root)
    rows, statuses = raw_records(
        landing.fetch(text_files.join(plain_files, "file_id", "anti")), "csv"
    )
    plain_rows = with_columns(
        read_plain_files(plain_files, landing.root), member_name="''"
    )
    record_counts = plain_files.join(
        aggregate(plain_rows, ["file_id"], n="count(*)"), "file_id", "left"
    )
    plain_statuses = record_counts.selectExpr(
        "file_id", "''", "'loaded'", "coalesce(n, 0)"
    )
    return ScanResult(rows.unionByName(plain_rows), statuses.union(plain_statuses))


def detect_text_encodings(files: DataFrame) -> DataFrame:
    """Detect the encoding of every standalone text file and every text member of an archive."""
    source_files = files.filter(f"{IS_TEXT} OR {IS_ARCHIVE}")
    encodings = probe_encodings(
        _select_decoder_input(source_files, f"IF({IS_ARCHIVE}, 'zip', 'csv')")
    )
    return encodings.selectExpr(
        "file_id",
        "member_name",
        "size_bytes",
        "has_bom",
        "encoding",
        "first_bad_offset",
    )


def _read_member_headers(files: DataFrame) -> DataFrame:
    first_blocks = decode_blocks(
        _select_decoder_input(files.filter(IS_ARCHIVE), "'zip'")
    ).filter("first_pos = 1")
    return first_blocks.selectExpr("file_id", "member_name", "header", "n_records")


def _with_ledger_layout(headers: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(headers, aligned=LEDGER_LAYOUT.aligned()),
        missing=LEDGER_LAYOUT.missing(),
    )


def validate_member_headers(files: DataFrame) -> DataFrame:
    """Return each readable archive member with its ``missing`` required columns and an ``accepted`` flag."""
    members = _with_ledger_layout(_read_member_headers(files))
    return with_columns(members, accepted="size(missing) = 0").drop("header", "aligned")


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Return each distinct archive header with its standard names, missing columns, and member and record counts."""
    layouts = aggregate(
        _read_member_headers(files),
        ["header"],
        n_members="count(*)",
        n_records="sum(n_records)",
    )
    return _with_ledger_layout(layouts).selectExpr(
        "header", "aligned", "missing", "n_members", "n_records"
    )


def _scan(
    files: DataFrame, readers: Sequence[_ReaderConfig], lineage_cols: Sequence[str]
) -> list[ScanResult]:
    """Return one ``ScanResult`` per reader from a single pass over the file contents."""

    def case_by_reader(exprs: Iterable[str]) -> str:
        return f"CASE reader {' '.join(f'WHEN {index} THEN {sql}' for index, sql in enumerate(exprs))} END"

    def check_required_columns(blocks: DataFrame) -> DataFrame:
        aligned = with_columns(
            blocks,
            aligned=case_by_reader(reader.layout.aligned() for reader in readers),
        )
        missing_expr = case_by_reader(reader.layout.missing() for reader in readers)
        return with_columns(
            aligned,
            status=f"IF(status = 'loaded' AND size({missing_expr}) > 0, 'missing_columns', status)",
        )

    routing_expr = f"posexplode(array({', '.join(reader.takes for reader in readers)})) AS (reader, is_taken)"
    # Repeat the predicates as a plain filter so that they are pushed down and the source opens only matching files.
    matching_files = files.filter(
        " OR ".join(f"({reader.takes})" for reader in readers)
    )
    routed_files = matching_files.selectExpr("*", routing_expr).filter("is_taken")
    rows, statuses = scan_files(
        _select_decoder_input(
            routed_files,
            case_by_reader(reader.file_format for reader in readers),
            [*lineage_cols, "reader"],
        ),
        columns={
            name: cell(name.upper(), "aligned")
            for reader in readers
            for name in reader.columns
        },
        where=case_by_reader(reader.where for reader in readers),
        check=check_required_columns,
    )
    return [
        ScanResult(
            rows.filter(f"reader = {index}").selectExpr(
                *lineage_cols, "member_name", "row_pos", *reader.columns
            ),
            statuses.filter(f"reader = {index}").drop("reader", *PERIOD_COLUMNS),
        )
        for index, reader in enumerate(readers)
    ]


def _add_undated_statuses(statuses: DataFrame, files: DataFrame) -> DataFrame:
    """Add a status for each archive that was skipped because its name contains no period."""
    undated_archives = _with_name_and_period(files).filter(
        f"{IS_ARCHIVE} AND NOT {HAS_PERIOD}"
    )
    undated_statuses = with_columns(
        undated_archives, member_name="''", status="'undated'", n_records="0L"
    )
    return statuses.union(undated_statuses.selectExpr(*statuses.columns))


def ledger_records(files: DataFrame) -> ScanResult:
    """Read the records of the accepted members of dated archives as strings with standard column names."""
    [(rows, statuses)] = _scan(
        _with_name_and_period(files),
        [_DATED_LEDGER_READER],
        ["file_id", *PERIOD_COLUMNS],
    )
    return ScanResult(
        rows.withColumnRenamed("data", "data_ref"),
        _add_undated_statuses(statuses, files),
    )


def read_ledger_records(files: DataFrame) -> ScanResult:
    """Like ``ledger_records``, but read all archives; year or quarter is null if missing from the archive name."""
    [(rows, statuses)] = _scan(
        _with_name_and_period(files), [_LEDGER_READER], ["file_id", *PERIOD_COLUMNS]
    )
    return ScanResult(rows.withColumnRenamed("data", "data_ref"), statuses)


def read_ledger_lines(files: DataFrame) -> ScanResult:
    """Build the ``ledger_lines`` table from the accepted members of all archives, dated or not.

    Archive names are not unique across portals, so each line also keeps its ``file_id``.
    """
    archives = with_columns(
        files, archive_name=base_name("file_path"), landed_at="modified_at"
    )
    [(rows, statuses)] = _scan(
        archives, [_LEDGER_READER], ["file_id", "archive_name", "landed_at"]
    )
    lines = rows.selectExpr(
        "archive_name",
        "member_name",
        "row_pos",
        "landed_at",
        *_LEDGER_READER.columns,
        "file_id",
    )
    return ScanResult(lines.withColumnRenamed("data", "data_ref"), statuses)


def registry_records(files: DataFrame) -> ScanResult:
    """Read the records of all registry files, unioned by column name; missing attributes are null."""
    return _scan(files, [_REGISTRY_READER], ["file_id"])[0]


def read_registry_rows(files: DataFrame) -> ScanResult:
    """Build the ``registry_rows`` table. ``file_rank`` is 1 if the file name indicates cancelled entities, else 0."""
    reader = _REGISTRY_READER._replace(
        columns=(*_REGISTRY_READER.columns, *_REGISTRY_DETAIL_COLUMNS)
    )
    ranked_files = with_columns(
        files, file_rank=f"int({base_name('file_path')} RLIKE '(?i)canceladas')"
    )
    [(rows, statuses)] = _scan(ranked_files, [reader], ["file_id", "file_rank"])
    numbered_rows = with_global_row_number(rows, ["file_id", "row_pos"])
    return ScanResult(
        numbered_rows.selectExpr("pos AS row_id", "file_rank", *reader.columns),
        statuses,
    )


def _to_claims_scan(scan: ScanResult, files: DataFrame) -> ScanResult:
    lineage_cols = scan.rows.drop(*PERIOD_COLUMNS, *_CLAIMS_READER.columns).columns
    key_expr = f"{strip_whitespace('reg_ans')} AS registro_ans"
    amount_expr = f"{parse_ledger_amount('vl_saldo_final')} AS amount"
    return ScanResult(
        scan.rows.selectExpr(*lineage_cols, key_expr, *PERIOD_COLUMNS, amount_expr),
        _add_undated_statuses(scan.statuses, files),
    )


def _to_master_scan(scan: ScanResult) -> ScanResult:
    entities = registry.master(scan.rows, ["file_id", "row_pos"])
    return ScanResult(
        entities.selectExpr("registro_ans", *registry.ATTRIBUTES, "file_id"),
        scan.statuses,
    )


def extract_claims(
    files: DataFrame, lineage_cols: Sequence[str] = ("file_id",)
) -> ScanResult:
    """Extract typed claims lines from all accepted members, keeping null keys and null or zero amounts."""
    return _to_claims_scan(
        _scan(
            _with_name_and_period(files),
            [_CLAIMS_READER],
            [*lineage_cols, *PERIOD_COLUMNS],
        )[0],
        files,
    )


def extract_master(files: DataFrame) -> ScanResult:
    """Extract the registry master: each entity's first record by manifest order, then position in the file."""
    return _to_master_scan(registry_records(files))


def extract_master_and_claims(files: DataFrame) -> tuple[ScanResult, ScanResult]:
    """Return the results of ``extract_master`` and ``extract_claims`` from a single pass over the files."""
    registry_scan, claims_scan = _scan(
        _with_name_and_period(files),
        [_REGISTRY_READER, _CLAIMS_READER],
        ["file_id", *PERIOD_COLUMNS],
    )
    return _to_master_scan(registry_scan), _to_claims_scan(claims_scan, files)


def read_registry_and_ledger_records(
    files: DataFrame, lineage_cols: Sequence[str]
) -> tuple[ScanResult, ScanResult]:
    """Read all columns of the registry files and the dated archives in a single pass."""
    reader = _REGISTRY_READER._replace(
        columns=(*_REGISTRY_READER.columns, *_REGISTRY_DETAIL_COLUMNS)
    )
    registry_scan, ledger_scan = _scan(
        _with_name_and_period(files),
        [reader, _DATED_LEDGER_READER],
        [*lineage_cols, *PERIOD_COLUMNS],
    )
    return (
        ScanResult(
            registry_scan.rows.drop(*PERIOD_COLUMNS, "member_name"),
            registry_scan.statuses,
        ),
        ScanResult(
            ledger_scan.rows.withColumnRenamed("data", "data_ref"),
            _add_undated_statuses(ledger_scan.statuses, files),
        ),
    )


def intake_log(
    file_sizes: DataFrame, registry_statuses: DataFrame, ledger_statuses: DataFrame
) -> DataFrame:
    """Return one row per ``file_path`` with its record counts, ``outcome`` and the ``reason`` for any skipped data."""
    statuses = with_columns(registry_statuses, is_ledger="false").union(
        with_columns(ledger_statuses, is_ledger="true")
    )
    file_stats = aggregate(
        statuses,
        ["file_path"],
        registry_records="sum(n_records) FILTER (WHERE status = 'loaded' AND NOT is_ledger)",
        ledger_records="sum(n_records) FILTER (WHERE status = 'loaded' AND is_ledger)",
        failed_members="count_if(is_ledger AND status IN ('unreadable', 'missing_columns'))",
        faults="array_join(sort_array(collect_set(nullif(status, 'loaded'))), ', ')",
    )
    outcome_expr = f"""CASE WHEN size_bytes = 0 THEN 'empty'
                       WHEN NOT ({IS_REGISTRY} OR {IS_ARCHIVE}) THEN 'unrouted'
                       WHEN registry_records IS NULL AND ledger_records IS NULL THEN 'skipped'
                       WHEN failed_members > 0 THEN 'partial' ELSE 'read' END"""
    reason_expr = """CASE outcome WHEN 'empty' THEN 'the file has no bytes'
                             WHEN 'unrouted' THEN 'the name is that of neither a registry file nor an archive'
                             WHEN 'skipped' THEN 'nothing was read: ' || faults
                             WHEN 'partial' THEN 'some members were not read: ' || faults END"""
    with_outcome = with_columns(
        file_sizes.join(file_stats, "file_path", "left").fillna(0, "failed_members"),
        outcome=outcome_expr,
    )
    return with_columns(with_outcome, reason=reason_expr).drop("faults")


def assign_archive_versions(files: DataFrame) -> DataFrame:
    """Assign version numbers to the archives of each portal and quarter, oldest first.

    Content is compared by SHA-256, so the archives themselves are never shuffled.
    """
    group_cols = ["portal", *PERIOD_COLUMNS]
    archives = filter_dated_archives(files).selectExpr(
        "file_id", *group_cols, "modified_at", "sha2(file_bytes, 256) AS digest"
    )
    versions = materialize(
        rank_within_groups(
            materialize(archives), group_cols, ["modified_at", "file_id"]
        )
    )
    latest = versions.filter("pos = group_size").selectExpr(
        *group_cols, "file_id AS latest_file_id"
    )
    previous = versions.selectExpr(
        *group_cols, "pos + 1 AS pos", "digest AS previous_digest"
    )
    return (
        lookup_join(versions, latest, group_cols)
        .join(previous, [*group_cols, "pos"], "left")
        .selectExpr(
            "file_id",
            *group_cols,
            "int(pos) AS edition",
            "latest_file_id",
            "file_id = latest_file_id AS is_latest",
            "digest <=> previous_digest AS same_as_previous",
        )
    )
