"""Ingestion jobs for landed files, read from a table or a directory (see ``sources.landing``)."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.frames import aggregate
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import total
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import ingest
from quarterbook.plans.findings import quarantine_skipped_files
from quarterbook.session import run_concurrently
from quarterbook.sources.landing import Landing, open_landing, read_landed_files
from quarterbook.sources.store import OutputStore

log = logging.getLogger(__name__)


def file_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reader, period and size of each landed file."""
    return ingest.route_files(read_landed_files(spark, input_dir))


def csv_string_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all standalone CSV and TXT files as string records, regardless of header or encoding."""
    scan = ingest.read_text_records(open_landing(spark, input_dir))
    return quarantine_skipped_files(
        scan, OutputStore(spark, output_dir).table("skipped_text_files")
    ).drop("member_name")


def xlsx_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of each standalone workbook as strings, formatting numbers with a decimal comma."""
    scan = ingest.raw_records(read_landed_files(spark, input_dir), "xlsx")
    return quarantine_skipped_files(
        scan, OutputStore(spark, output_dir).table("skipped_workbooks")
    ).drop("member_name", "encoding")


def zip_member_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archives into one table of raw records, with each record's file, member and position."""
    store = OutputStore(spark, output_dir)
    records = quarantine_skipped_files(
        ingest.raw_records(read_landed_files(spark, input_dir), "zip"),
        store.table("skipped_members"),
    )
    return store.table("raw_records").replace(records.drop("encoding"))


def encoding_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which text files and archive members are not UTF-8, with the offset of the first invalid byte."""
    return ingest.detect_text_encodings(read_landed_files(spark, input_dir))


def header_drift_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each header layout in the archives with its standardized column names and missing required columns."""
    return ingest.summarize_header_layouts(read_landed_files(spark, input_dir))


def required_columns_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each readable archive member for missing required columns and report whether it is accepted."""
    return ingest.validate_member_headers(read_landed_files(spark, input_dir))


def ledger_schema_align(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the records of all accepted archive members to a common schema, leaving values as strings."""
    scan = ingest.read_ledger_records(read_landed_files(spark, input_dir))
    return quarantine_skipped_files(
        scan, OutputStore(spark, output_dir).table("skipped_members")
    )


def registry_schema_align(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the records of all registry files that have a key column to a common schema, keeping duplicates."""
    scan = ingest.registry_records(read_landed_files(spark, input_dir))
    return quarantine_skipped_files(
        scan, OutputStore(spark, output_dir).table("skipped_registry_files")
    ).drop("member_name")


def ledger_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archives into the ``ledger_lines`` table used by the ledger jobs, keeping duplicates."""
    store = OutputStore(spark, output_dir)
    lines = quarantine_skipped_files(
        ingest.read_ledger_lines(read_landed_files(spark, input_dir)),
        store.table("skipped_members"),
    )
    return store.table("ledger_lines").replace(lines)


def registry_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all registry files into the ``registry_rows`` table used by downstream jobs."""
    store = OutputStore(spark, output_dir)
    scan = ingest.read_registry_rows(read_landed_files(spark, input_dir))
    return store.table("registry_rows").replace(
        quarantine_skipped_files(scan, store.table("skipped_registry_files"))
    )


def bad_file_isolation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records of all valid members and return the load status of each archive and member."""
    store = OutputStore(spark, output_dir)
    records, statuses = ingest.ledger_records(read_landed_files(spark, input_dir))
    store.table("ledger_records").replace(records)
    return store.table("member_statuses").replace(statuses)


def landing_intake_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all registry and ledger records with their source path, and log how much of each file was read."""
    store = OutputStore(spark, output_dir)
    landing = open_landing(spark, input_dir)
    registry_scan, ledger_scan = ingest.read_registry_and_ledger_records(
        landing.fetch(), ["file_path"]
    )
    run_concurrently(
        spark,
        lambda: store.table("intake_registry_records").replace(registry_scan.rows),
        lambda: store.table("intake_ledger_records").replace(ledger_scan.rows),
    )
    return store.table("intake_log").replace(
        ingest.intake_log(landing.sizes(), registry_scan.statuses, ledger_scan.statuses)
    )


def claims_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the quarterly archives into a typed table of claims lines, partitioned by year and quarter."""
    store = OutputStore(spark, output_dir)
    claims = quarantine_skipped_files(
        ingest.extract_claims(read_landed_files(spark, input_dir)),
        store.table("skipped_archives"),
    )
    return store.table("claims_lines").replace(claims, PERIOD_COLUMNS)


def registry_master_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the registry master from the raw files of active and cancelled entities."""
    store = OutputStore(spark, output_dir)
    scan = ingest.extract_master(read_landed_files(spark, input_dir))
    return store.table("registry_master").replace(
        quarantine_skipped_files(scan, store.table("skipped_registry_files"))
    )


def republished_archive_pick(spark: SparkSession, input_dir: str) -> DataFrame:
    """List archive versions per portal and quarter, flagging the latest and any identical to the previous version."""
    return ingest.assign_archive_versions(read_landed_files(spark, input_dir))


def ingest_new_archives(landing: Landing, store: OutputStore) -> None:
    """Run one incremental load, appending claims from archives whose path is not yet in the load log.

    Claims are written under the batch ID before the batch is logged. If a run fails between the two writes,
    the next run reuses the same batch ID and overwrites those claims.
    """
    load_log = store.table("load_log")
    batch_id = (load_log.last_batch() or 0) + 1
    new_archives = None
    if batch_id > 1:
        new_archives = materialize(
            ingest.filter_dated_archives(landing.catalog).join(
                load_log.read(), "file_path", "anti"
            )
        )
        if new_archives.isEmpty():
            log.info("No new archives have landed")
            return
    archives = ingest.filter_dated_archives(landing.fetch(new_archives)).drop(
        *PERIOD_COLUMNS
    )
    claims, statuses = ingest.extract_claims(archives, ["file_id", "file_path"])
    store.table("loaded_claims").put_batch(claims, batch_id)
    log_entries = aggregate(
        statuses,
        ["file_id", "file_path"],
        is_readable="bool_and(status != 'bad_archive')",
        skipped_members="count_if(status IN ('unreadable', 'missing_columns'))",
    )
    load_log.put_batch(log_entries, batch_id)


def read_load_history(store: OutputStore) -> DataFrame:
    """Return each logged archive with its run number and its line count and total amount in the claims table."""
    archive_totals = aggregate(
        store.table("loaded_claims").read(),
        ["file_path"],
        n_lines="count(*)",
        amount=total("amount"),
    )
    return (
        store.table("load_log")
        .read()
        .join(archive_totals, "file_path", "left")
        .selectExpr(
            "file_id",
            "int(batch) AS run_no",
            "nvl(n_lines, 0) AS n_lines",
            "nvl(amount, 0) AS amount",
        )
    )


def incremental_archive_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append archives that landed since the last run to the claims table and return the load history."""
    store = OutputStore(spark, output_dir)
    ingest_new_archives(open_landing(spark, input_dir), store)
    return read_load_history(store)
