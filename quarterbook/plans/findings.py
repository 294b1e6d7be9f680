"""Helpers that quarantine rejected rows and skipped files to prevent silent data loss."""

import logging

from pyspark.sql import DataFrame

from quarterbook.sources.records import ScanResult
from quarterbook.sources.store import Table

log = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, table: Table, description: str) -> DataFrame:
    """Write rows to a quarantine table, log a warning with the count if nonzero, and return the stored rows."""
    quarantined = table.replace(df)
    if count := quarantined.count():
        log.warning("%d %s; see %s", count, description, table.path)
    return quarantined


def quarantine_skipped_files(scan: ScanResult, quarantine_table: Table) -> DataFrame:
    """Record the skipped files and archive members with the reason for each, and return the scanned rows."""
    quarantine_rows(
        scan.statuses.filter("status != 'loaded'").drop("n_records"),
        quarantine_table,
        "files or members were skipped",
    )
    return scan.rows
