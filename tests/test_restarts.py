"""Tests that stateful batch jobs are idempotent and recover from failures without losing or duplicating data."""

from datetime import datetime
from decimal import Decimal

from quarterbook.plans import dashboard, files, serving, warehouse, warehouse_sql
from quarterbook.sources.landing import TableLanding
from quarterbook.sources.tables import read_table
from tests import brute_force
from tests.builders import records, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_tables import generate_edge_case_tables


def test_incremental_load_recovers_from_failure_before_log_commit(
    spark, tables, store, stop_before_publishing
):
    landed_files = brute_force.read(tables, "landed_files")
    cutoff = datetime(2025, 7, 1)
    early_files_df = read_table(spark, tables, "landed_files").filter(
        f"modified_at < TIMESTAMP_NTZ '{cutoff}'"
    )
    files.ingest_new_archives(TableLanding(early_files_df), store)
    first_run_files = set(store.table("loaded_claims").read().inputFiles())
    with stop_before_publishing("load_log"):
        files.incremental_archive_load(spark, tables, store.path)
    history_df = files.incremental_archive_load(spark, tables, store.path)

    expected = []
    for file in filter(brute_force.period_of, brute_force.archives(landed_files)):
        amounts = [claim[-1] or 0 for claim in brute_force.claims([file])]
        run_no = 1 if file["modified_at"] < cutoff else 2
        expected.append(
            (file["file_id"], run_no, len(amounts), sum(amounts, Decimal("0.00")))
        )
    assert_rows_equal(history_df, expected)
    claims_df = store.table("loaded_claims").read()
    assert_rows_equal(
        claims_df.drop("file_path", "batch"), brute_force.claims(landed_files)
    )
    assert first_run_files < set(claims_df.inputFiles())
    assert not store.table("load_log").read().filter("NOT is_readable").isEmpty()

    assert_rows_equal(
        files.incremental_archive_load(spark, tables, store.path), expected
    )
    assert set(store.table("loaded_claims").read().inputFiles()) == set(
        claims_df.inputFiles()
    )


def test_dimension_upsert_is_atomic_and_idempotent(
    spark, odd_dir, store, stop_before_publishing
):
    seed_df = store.table("entity_dim").replace(
        read_table(spark, odd_dir, "entity_dim")
    )
    with stop_before_publishing("entity_dim"):
        warehouse.dimension_upsert(spark, odd_dir, store.path)
    assert_rows_equal(store.table("entity_dim").read(), collect_rows(seed_df))

    merged_df = warehouse.dimension_upsert(spark, odd_dir, store.path)
    assert_matches_sql(merged_df, odd_dir, warehouse_sql.DIMENSION_UPSERT)
    rerun_df = warehouse.dimension_upsert(spark, odd_dir, store.path)
    assert_rows_equal(
        rerun_df.select(seed_df.columns),
        collect_rows(merged_df.select(seed_df.columns)),
    )
    assert_rows_equal(rerun_df.select("action").distinct(), [("kept",), ("unchanged",)])
    rejected_df = (
        store.table("rejected_registry_rows").read().select("registro_operadora")
    )
    assert {key for (key,) in collect_rows(rejected_df)} <= {
        "X9",
        "",
        "9" * 19,
        None,
    } and rejected_df.count()


def test_fact_merge_recovers_from_failure_and_reruns_without_duplicates(
    spark, odd_dir, store, stop_before_publishing
):
    table = store.table("expense_facts")
    seed_df = table.replace(
        read_table(spark, odd_dir, "expense_facts"), ["ano", "trimestre"]
    )
    with stop_before_publishing("expense_facts"):
        warehouse.fact_quarter_merge(spark, odd_dir, store.path)
    merged_df = warehouse.fact_quarter_merge(spark, odd_dir, store.path)
    assert_matches_sql(merged_df, odd_dir, warehouse_sql.FACT_QUARTER_MERGE)
    first_merge_df = table.read()
    assert {path for path in seed_df.inputFiles() if "ano=2021" in path} < set(
        first_merge_df.inputFiles()
    )

    warehouse.fact_quarter_merge(spark, odd_dir, store.path)
    assert_rows_equal(
        table.read().drop("fact_id"), collect_rows(first_merge_df.drop("fact_id"))
    )
    all_versions_df = seed_df.union(first_merge_df).union(table.read()).distinct()
    assert (
        all_versions_df.count() == all_versions_df.select("fact_id").distinct().count()
    )
    reasons_df = store.table("rejected_sums").read().select("reason").distinct()
    assert_rows_equal(reasons_df, [("bad_key",), ("orphan",), ("bad_amount",)])


def test_mart_refresh_merges_each_new_quarter_once(spark, tmp_path, store):
    edge_cases = generate_edge_case_tables(seed=2)
    write_tables(tmp_path, entity_dim=edge_cases["entity_dim"])
    for year in (2021, 2023, 2024, None):
        input_dir = write_tables(
            tmp_path,
            expense_facts=[
                fact for fact in edge_cases["expense_facts"] if fact["ano"] == year
            ],
        )
        mart_df = warehouse.mart_incremental_refresh(spark, input_dir, store.path)
    assert store.table("incremental_mart").next_version() == "version=5"
    assert_rows_equal(
        mart_df.drop("action"),
        collect_rows(
            warehouse.mart_incremental_refresh(spark, input_dir).drop("action")
        ),
    )


def test_late_arriving_facts_update_mart_and_recompute_only_affected_quarters(
    spark, tmp_path, store
):
    def refresh_mart(*facts: tuple):
        rows = records(
            "registro_ans ano trimestre valor_despesas",
            *((*fact[:3], Decimal(fact[3])) for fact in facts),
        )
        return warehouse.mart_incremental_refresh(
            spark, write_tables(tmp_path, expense_facts=rows), store.path
        )

    write_tables(
        tmp_path,
        entity_dim=records(
            "registro_ans razao_social uf", (1, "ALFA", "SP"), (2, "BETA", "RJ")
        ),
    )
    refresh_mart(
        (1, 2023, 3, 10),
        (1, 2023, 4, 20),
        (1, 2024, 1, 30),
        (2, 2023, 4, 1),
        (3, 2023, 3, 7),
    )
    files_before = set(store.table("mart_quarters").read().inputFiles())
    mart_df = refresh_mart((1, 2024, 1, 400), (1, 2023, 4, 100))
    assert_rows_equal(
        mart_df.select("valor_total", "action"),
        [(Decimal("560.00"), "updated"), (Decimal("1.00"), "kept")],
    )
    assert_rows_equal(
        mart_df.drop("action"),
        collect_rows(
            warehouse.mart_incremental_refresh(spark, str(tmp_path)).drop("action")
        ),
    )
    [unchanged_file] = files_before & set(
        store.table("mart_quarters").read().inputFiles()
    )
    assert (
        "period=20233" in unchanged_file
        and refresh_mart().inputFiles() == mart_df.inputFiles()
    )

    write_tables(
        tmp_path, entity_dim=records("registro_ans razao_social uf", (3, "LATE", "MG"))
    )
    assert_rows_equal(
        refresh_mart().filter("action = 'inserted'").select("uf", "valor_total"),
        [("MG", Decimal("7.00"))],
    )


def test_star_schema_reload_loads_or_rejects_each_report_row_once(
    spark, odd_dir, store
):
    for _ in range(2):
        warehouse.star_schema_load(spark, odd_dir, store.path)
    loaded_df = store.table("expense_facts").read()
    rejected_df = store.table("rejected_facts").read()
    ids_df = loaded_df.select("fact_id").union(rejected_df.select("row_id"))
    assert_rows_equal(
        ids_df, collect_rows(read_table(spark, odd_dir, "report_rows").select("row_id"))
    )
    assert not store.table("summary_mart").read().isEmpty()
    assert not store.table("over_wide_values").read().isEmpty()


def test_loaded_and_rejected_amounts_reconcile_with_consolidated_total(
    spark, tables, store
):
    warehouse.ledger_to_warehouse_analyses(spark, tables, store.path)
    loaded_total, rejected_total = (
        store.table(name).read().selectExpr("sum(valor_despesas)").first()[0]
        for name in ("expense_facts", "rejected_facts")
    )
    assert (
        loaded_total + rejected_total
        == dashboard.global_kpis(spark, tables).first().total_despesas
    )


def test_serving_tables_load_is_idempotent(spark, odd_dir, store):
    first_run_rows = collect_rows(
        serving.serving_tables_load(spark, odd_dir, store.path)
    )
    assert_rows_equal(
        serving.serving_tables_load(spark, odd_dir, store.path), first_run_rows
    )
    assert (
        store.table("served_expenses").read().count()
        == read_table(spark, odd_dir, "report_rows").count()
    )
