"""Point-in-time history of entity attributes and quarterly claims totals."""

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import TOTAL_TYPE, ratio, total
from quarterbook.functions.periods import PERIOD_COLUMNS, PERIOD_KEY
from quarterbook.operators.ledger import FILING_KEY
from quarterbook.operators.registry import ATTRIBUTES, PLACEHOLDERS


def build_attribute_history(report: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of entity attributes, with each version valid until the next one begins.

    Nulls and placeholders are forward-filled with the last known value. Rows are first reduced to one per entity and
    period, so the number of periods bounds the size of every window.
    """
    latest_value_exprs = {
        name: f"max_by({name}, row_id) FILTER (WHERE {name} != '{placeholder}')"
        for name, placeholder in PLACEHOLDERS.items()
    }
    snapshots = aggregate(
        with_columns(report, valid_from=PERIOD_KEY),
        ["registro_ans", "valid_from"],
        **latest_value_exprs,
    )
    entity_window = "OVER (PARTITION BY registro_ans ORDER BY valid_from)"
    forward_filled = with_columns(
        snapshots,
        **{name: f"last({name}, true) {entity_window}" for name in ATTRIBUTES},
    )
    attribute_struct = f"struct({', '.join(ATTRIBUTES)})"
    changes = with_columns(
        forward_filled,
        is_new=f"NOT {attribute_struct} <=> lag({attribute_struct}) {entity_window}",
    ).filter("is_new")
    versions = with_columns(
        changes,
        version=f"row_number() {entity_window}",
        valid_to=f"lead(valid_from) {entity_window}",
    )
    return versions.select(
        "registro_ans", "version", "valid_from", "valid_to", *ATTRIBUTES
    )


def _monthly_window(*partition_cols: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY month)"


def _compute_monthly_deltas(claims: DataFrame) -> DataFrame:
    """Compute the change in each period's total and entity counts for each ``month`` in which lines landed."""
    with_month = with_columns(
        claims.filter("registro_ans IS NOT NULL"),
        month="year(landed_at) * 12 + month(landed_at) - 1",
    )
    version_key = (*FILING_KEY, "archive_name")
    monthly_amounts = aggregate(
        with_month,
        [*version_key, "month"],
        amount=total("amount"),
        last_landed="max(landed_at)",
    )
    versions = with_columns(
        monthly_amounts,
        known=f"sum(amount) {_monthly_window(*version_key)}",
        nth=f"row_number() {_monthly_window(*version_key)}",
    )
    # The current version at month end has the most recent line, so it is always among that month's rows.
    current_amount_expr = (
        f"cast(max_by(known, struct(last_landed, archive_name)) AS {TOTAL_TYPE})"
    )
    filings = with_columns(
        aggregate(
            versions,
            [*FILING_KEY, "month"],
            in_force=current_amount_expr,
            n_new="count_if(nth = 1)",
        ),
        change=f"in_force - lag(in_force, 1, 0) {_monthly_window(*FILING_KEY)}",
        n_known=f"sum(n_new) {_monthly_window(*FILING_KEY)}",
    )
    return aggregate(
        filings,
        [*PERIOD_COLUMNS, "month"],
        n_entities="count_if(n_known = n_new)",
        n_restated="count_if(n_known > 1 AND n_known - n_new <= 1)",
        total=total("change"),
    )


def claims_development(claims: DataFrame) -> DataFrame:
    """Return each period's claims total at every month end since its first line landed, and its share of the final total.

    Only the latest version of each filing counts. Monthly deltas are accumulated per period, which avoids
    replicating each filing across the months in which it received no new lines.
    """
    deltas = materialize(_compute_monthly_deltas(claims))
    last_month = deltas.selectExpr("coalesce(max(month), 0)").first()[0]
    month_spine = with_columns(
        aggregate(deltas, PERIOD_COLUMNS, month="min(month)"),
        month=f"explode(sequence(month, {last_month}))",
    )
    running_sums = {
        name: f"sum({name}) {_monthly_window(*PERIOD_COLUMNS)}"
        for name in ("n_entities", "n_restated", "total")
    }
    cumulative = with_columns(
        with_columns(
            month_spine.join(deltas, [*PERIOD_COLUMNS, "month"], "left"), **running_sums
        ),
        total=f"cast(total AS {TOTAL_TYPE})",
    )
    with_final_total = with_columns(
        cumulative,
        final=f"max_by(total, month) OVER (PARTITION BY {', '.join(PERIOD_COLUMNS)})",
    )
    as_of_expr = "last_day(make_date(month div 12, month % 12 + 1, 1)) AS as_of"
    return with_final_total.selectExpr(
        *PERIOD_COLUMNS,
        as_of_expr,
        *running_sums,
        f"{ratio('total', 'final')} AS final_share",
    )
