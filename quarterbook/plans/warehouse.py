"""Jobs that load, validate and maintain the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import TOTAL_TYPE, total
from quarterbook.functions.periods import PERIOD_COLUMNS, PERIOD_KEY
from quarterbook.operators import histories, ledger, market, reports, warehouse
from quarterbook.plans.findings import quarantine_rows
from quarterbook.session import run_concurrently
from quarterbook.sources.store import OutputStore
from quarterbook.sources.tables import read_table, read_tables


def load_star_schema(
    registry_rows: DataFrame, report: DataFrame, store: OutputStore
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the dimension, fact, mart and quarantine tables, and return the stored facts and dimension.

    The mart is grouped by the report's own entity names and states, so it includes unregistered entities.
    """
    dim = store.table("entity_dim").replace(warehouse.build_dimension(registry_rows))
    staged = materialize(warehouse.stage_facts(report, dim))
    mart = reports.summarize(
        with_columns(staged.filter("amount IS NOT NULL"), valor_despesas="amount")
    )
    facts, *_ = run_concurrently(
        store.spark,
        lambda: store.table("expense_facts").replace(
            warehouse.select_valid_facts(staged), PERIOD_COLUMNS
        ),
        lambda: store.table("summary_mart").replace(mart),
        lambda: quarantine_rows(
            warehouse.rejected_facts(staged),
            store.table("rejected_facts"),
            "report rows were rejected",
        ),
        lambda: quarantine_rows(
            warehouse.over_wide_values(dim),
            store.table("over_wide_values"),
            "values are too wide",
        ),
    )
    return facts, dim


def star_schema_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the registry and the untyped report into the warehouse, and return the facts joined to the dimension."""
    registry_rows, report = read_tables(
        spark, input_dir, "registry_rows", "report_rows"
    )
    facts, dim = load_star_schema(registry_rows, report, OutputStore(spark, output_dir))
    return warehouse.join_dimension(facts, dim).withColumnRenamed("fact_id", "row_id")


def ledger_to_warehouse_analyses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the consolidated ledger into the warehouse and union the results of its three analyses."""
    lines, registry_rows = read_tables(
        spark, input_dir, "ledger_lines", "registry_rows"
    )
    consolidated = reports.consolidate_ledger(lines, registry_rows)
    report = materialize(
        with_columns(consolidated, row_id="monotonically_increasing_id()")
    )
    facts, dim = load_star_schema(registry_rows, report, OutputStore(spark, output_dir))

    def to_common_schema(
        name: str, df: DataFrame, label: str, measure: str, detail: str
    ) -> DataFrame:
        metric_exprs = (
            f"cast({measure} AS {TOTAL_TYPE}) AS measure",
            f"cast({detail} AS {TOTAL_TYPE}) AS detail",
        )
        return df.selectExpr(
            f"'{name}' AS analysis",
            "bigint(pos) AS pos",
            f"{label} AS label",
            *metric_exprs,
        )

    analyses = (market.top_growth, market.state_distribution, market.above_mean_names)
    growth, states, above_mean = run_concurrently(
        spark, *(partial(analysis, facts, dim) for analysis in analyses)
    )
    return (
        to_common_schema(
            "top_growth", growth, "razao_social", "crescimento_pct", "valor_final"
        )
        .union(
            to_common_schema(
                "state_distribution",
                states,
                "uf",
                "despesa_total_estado",
                "media_por_operadora",
            )
        )
        .union(
            to_common_schema(
                "above_mean_quarters",
                above_mean,
                "razao_social",
                "trimestres_acima_media",
                "NULL",
            )
        )
    )


def constraint_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the violations of each warehouse constraint in the staged registry and report."""
    return warehouse.count_constraint_violations(
        *read_tables(spark, input_dir, "registry_rows", "report_rows")
    )


def fact_load_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the report rows that the fact load would reject, and return their rejection reason and amount."""
    registry_rows, report = read_tables(
        spark, input_dir, "registry_rows", "report_rows"
    )
    rejected = warehouse.rejected_facts(
        warehouse.stage_facts(report, warehouse.build_dimension(registry_rows))
    )
    stored = quarantine_rows(
        rejected,
        OutputStore(spark, output_dir).table("rejected_facts"),
        "report rows were rejected",
    )
    return stored.select("row_id", "registro_ans", "reason", "amount")


def fk_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count and total amount for each report entity that is missing from the dimension."""
    registry_rows, report = read_tables(
        spark, input_dir, "registry_rows", "report_rows"
    )
    orphans = warehouse.stage_facts(
        report, warehouse.build_dimension(registry_rows)
    ).filter("reason = 'orphan'")
    keyed_orphans = with_columns(orphans, registro_ans="key_number")
    return aggregate(
        keyed_orphans, ["registro_ans"], n_rows="count(*)", amount=total("amount")
    )


def dimension_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the registry into the stored dimension, which is seeded from the input's ``entity_dim``."""
    store = OutputStore(spark, output_dir)
    seed, registry_rows = read_tables(spark, input_dir, "entity_dim", "registry_rows")
    table = store.table("entity_dim")
    current_dim = table.read() if table.exists() else table.replace(seed)
    invalid_rows = (
        warehouse.with_numeric_key(registry_rows)
        .filter("registro_ans IS NULL")
        .drop("registro_ans")
    )
    quarantine_rows(
        invalid_rows,
        store.table("rejected_registry_rows"),
        "registry rows have no usable key",
    )
    return table.replace(
        warehouse.merge_dimension(current_dim, warehouse.build_dimension(registry_rows))
    )


def fact_quarter_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the ledger's quarterly sums into the fact table, which is seeded from the input's ``expense_facts``.

    Only the quarter partitions that receive a sum are overwritten, and they are committed atomically.
    """
    store = OutputStore(spark, output_dir)
    seed, dim, lines = read_tables(
        spark, input_dir, "expense_facts", "entity_dim", "ledger_lines"
    )
    table = store.table("expense_facts")
    existing, sums = run_concurrently(
        spark,
        lambda: table.read() if table.exists() else table.replace(seed, PERIOD_COLUMNS),
        lambda: materialize(
            warehouse.stage_quarter_sums(ledger.aggregate_ledger_claims(lines), dim)
        ),
    )
    quarantine_rows(
        sums.filter("reason IS NOT NULL"),
        store.table("rejected_sums"),
        "quarterly sums were rejected",
    )
    max_id = existing.selectExpr("coalesce(max(fact_id), 0)").first()[0]
    merged = table.replace_partitions(
        warehouse.merge_quarters(existing, sums.filter("reason IS NULL"), max_id),
        PERIOD_COLUMNS,
    )
    return warehouse.label_merge_actions(existing, merged, max_id)


def _refresh_mart(
    facts: DataFrame, dim: DataFrame, digests: dict[str, str], store: OutputStore
) -> None:
    """Refresh the mart to cover the quarters in ``digests``, recomputing only those whose digest has changed."""
    moments_table = store.table("mart_quarters")
    mart_table = store.table("incremental_mart")
    stored_digests = (moments_table.manifest() or {}).get("digests")
    if stored_digests != digests:
        stale_periods = {
            period for period, _ in (stored_digests or {}).items() ^ digests.items()
        }
        refresh_periods = [int(period) for period in stale_periods & digests.keys()]
        # The separate year predicate enables partition pruning and data skipping with Parquet statistics.
        changed_facts = facts.filter(
            col("ano").isin({period // 10 for period in refresh_periods})
            & expr(PERIOD_KEY).isin(refresh_periods)
        )
        stale_partitions = {f"period={period}" for period in stale_periods}
        moments_table.add(
            warehouse.compute_quarter_moments(changed_facts, dim),
            ["period"],
            retire=stale_partitions,
            digests=digests,
        )
    if (mart_table.manifest() or {}).get("digests") != digests:
        moments = moments_table.read()
        previous_mart = mart_table.read() if mart_table.exists() else moments.limit(0)
        mart_table.replace(
            warehouse.merge_moments(moments, previous_mart), digests=digests
        )


def mart_incremental_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored mart with new quarters and quarters that have late-arriving facts.

    A single scan without a join detects the changed quarters; all others reuse their stored moments. The first
    run builds the mart from all quarters except the latest, then merges that one incrementally.
    """
    facts, dim = read_tables(spark, input_dir, "expense_facts", "entity_dim")
    store = OutputStore(spark, output_dir)
    digests = warehouse.compute_quarter_fingerprints(facts, dim)
    if not store.table("incremental_mart").exists():
        _refresh_mart(
            facts,
            dim,
            {period: digests[period] for period in sorted(digests, key=int)[:-1]},
            store,
        )
    _refresh_mart(facts, dim, digests, store)
    return warehouse.compute_mart_statistics(store.table("incremental_mart").read())


def entity_attribute_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each entity's name, tax id, type and state, with validity periods."""
    store = OutputStore(spark, output_dir)
    valid, rejected = warehouse.split_by_key_validity(
        read_table(spark, input_dir, "report_rows")
    )
    versions, _ = run_concurrently(
        spark,
        lambda: store.table("entity_versions").replace(
            histories.build_attribute_history(valid)
        ),
        lambda: quarantine_rows(
            rejected,
            store.table("unplaced_report_rows"),
            "report rows have no usable key or period",
        ),
    )
    return versions


def report_warehouse_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the published report with the warehouse, marking each entity-quarter as equal, different or missing."""
    return warehouse.reconcile(
        *read_tables(spark, input_dir, "report_rows", "expense_facts")
    )
