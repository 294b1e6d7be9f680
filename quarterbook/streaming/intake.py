"""Streaming ingestion of archives and registry rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarterbook.core.frames import aggregate, ensure_min_partitions
from quarterbook.functions.money import AMOUNT_TYPE, total
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import ingest, registry
from quarterbook.sources.store import OutputStore, add_batch_column
from quarterbook.streaming.sinks import KeyedTable, StreamJob, batch_writer

_CLAIMS_SCHEMA = f"""file_id bigint, portal string, member_name string, row_pos bigint, registro_ans string,
    ano int, trimestre int, amount {AMOUNT_TYPE}"""


def build_archive_ingest_job(files_df: DataFrame, store: OutputStore) -> StreamJob:
    """Build a job that appends the claim lines of each new archive. Its result aggregates them by portal and quarter."""
    claims_table = store.table("streamed_claims").ensure(
        add_batch_column(StructType.fromDDL(_CLAIMS_SCHEMA))
    )
    skipped_table = store.table("streamed_skips")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        claims_df, statuses_df = ingest.extract_claims(
            ensure_min_partitions(batch_df), ["file_id", "portal"]
        )
        claims_table.put_batch(claims_df, batch_id)
        skipped_table.put_batch(statuses_df.filter("status != 'loaded'"), batch_id)

    def aggregate_by_quarter() -> DataFrame:
        group_keys = ["portal", *PERIOD_COLUMNS]
        filings_df = aggregate(
            claims_table.read(),
            [*group_keys, "file_id", "registro_ans"],
            lines="count(*)",
            money="sum(amount)",
        )
        return aggregate(
            filings_df,
            group_keys,
            n_archives="count(DISTINCT file_id)",
            n_lines="sum(lines)",
            n_entities="count(DISTINCT registro_ans)",
            amount=total("money"),
        )

    return StreamJob(
        batch_writer(files_df, store, "streamed_claims", load_batch),
        aggregate_by_quarter,
    )


def registry_master(registry_df: DataFrame, store: OutputStore) -> StreamJob:
    """Build a job that upserts the registry master, replacing a stored row only with one earlier in file order."""
    columns = ["registro_ans", "row_id", "file_rank", *registry.ATTRIBUTES]
    schema = registry.with_key(registry_df).select(columns).schema
    master_table = KeyedTable(store.table("streamed_master"), ["registro_ans"], schema)
    rejects_table = store.table("keyless_registry_rows")
    order_key = f"struct({', '.join(registry.FILE_ORDER)})"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = master_table.read().selectExpr(
            "registro_ans", f"{order_key} AS stored_place"
        )
        joined_df = registry.master(batch_df).join(existing_df, "registro_ans", "left")
        # Keep ties: they were written by a previous attempt of this batch, which the replay is about to overwrite.
        master_table.upsert(
            joined_df.filter(
                f"stored_place IS NULL OR {order_key} <= stored_place"
            ).selectExpr(*columns),
            batch_id,
        )
        rejects_table.put_batch(batch_df.filter("registro_operadora IS NULL"), batch_id)

    return StreamJob(
        batch_writer(registry_df, store, "streamed_master", upsert_batch),
        master_table.read,
    )
