"""Load and maintain the star schema: an entity dimension, expense facts and a summary mart.

Parquet does not enforce constraints, so they are validated here, and rows that violate one get a rejection ``reason``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quarterbook.core.frames import aggregate, with_columns_no_pushdown, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import first_per_group, with_global_row_number
from quarterbook.functions.money import (
    FACT_AMOUNT_TYPE,
    TOTAL_TYPE,
    is_staging_number,
    parse_serving_amount,
    parse_staging_amount,
    total,
)
from quarterbook.functions.periods import PERIOD_COLUMNS, PERIOD_KEY
from quarterbook.functions.text import parse_whole_number
from quarterbook.operators.ledger import FILING_KEY
from quarterbook.operators.registry import ATTRIBUTES, FILE_ORDER
from quarterbook.operators.reports import SUMMARY_KEY

# Maximum lengths of the dimension's text columns, in characters.
TEXT_WIDTHS = {"cnpj": 14, "razao_social": 255, "modalidade": 100, "uf": 2}
MAX_YEAR = 32767

_VALID_YEAR = f"year_number <= {MAX_YEAR}"
_VALID_QUARTER = "quarter_number BETWEEN 1 AND 4"


def with_numeric_key(registry: DataFrame) -> DataFrame:
    """Parse the entity ID into a numeric ``registro_ans`` column, which is null if the ID is missing or invalid."""
    return with_columns_no_pushdown(
        registry, registro_ans=parse_whole_number("registro_operadora")
    )


def build_dimension(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry by numeric ID, keeping the first row with its attribute values unchanged.

    IDs such as ``101`` and ``000101`` are treated as the same entity.
    """
    valid_rows = with_numeric_key(registry).filter("registro_ans IS NOT NULL")
    return first_per_group(valid_rows, ["registro_ans"], FILE_ORDER).selectExpr(
        "registro_ans", *ATTRIBUTES
    )


def over_wide_values(dim: DataFrame) -> DataFrame:
    """Return one row per attribute value that exceeds its column's maximum length."""
    stack_args = ", ".join(
        f"'{name}', {width}, {name}" for name, width in TEXT_WIDTHS.items()
    )
    unpivoted = dim.selectExpr(
        "registro_ans",
        f"stack({len(TEXT_WIDTHS)}, {stack_args}) AS (attribute, width, value)",
    )
    return unpivoted.filter("length(value) > width")


def _with_numeric_columns(report: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        report,
        key_number=parse_whole_number("registro_ans"),
        year_number=parse_whole_number("string(ano)"),
        quarter_number=parse_whole_number("string(trimestre)"),
    )


def split_by_key_validity(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the report into valid and invalid rows by entity ID, year and quarter.

    Valid rows have these columns cast to numbers; invalid rows are returned unchanged.
    """
    parsed = _with_numeric_columns(report)
    is_valid = f"key_number IS NOT NULL AND {_VALID_YEAR} AND {_VALID_QUARTER}"
    valid_rows = with_columns(
        parsed.filter(is_valid),
        registro_ans="key_number",
        ano="try_cast(year_number AS int)",
        trimestre="try_cast(quarter_number AS int)",
    )
    return valid_rows.select(report.columns), parsed.filter(
        f"({is_valid}) IS NOT TRUE"
    ).select(report.columns)


def stage_facts(report: DataFrame, dim: DataFrame) -> DataFrame:
    """Add typed columns and the first applicable rejection ``reason`` to each report row (null for valid rows)."""
    parsed = with_columns_no_pushdown(
        _with_numeric_columns(report),
        amount=parse_staging_amount("string(valor_despesas)"),
    )
    dim_keys = dim.selectExpr("registro_ans AS key_number", "true AS is_known")
    reason = f"""CASE WHEN key_number IS NULL THEN 'bad_key'
                      WHEN ({_VALID_YEAR}) IS NOT TRUE THEN 'bad_year'
                      WHEN ({_VALID_QUARTER}) IS NOT TRUE THEN 'bad_quarter'
                      WHEN amount IS NULL THEN 'bad_amount'
                      WHEN is_known IS NULL THEN 'orphan' END"""
    return with_columns(
        lookup_join(parsed, dim_keys, ["key_number"]), reason=reason
    ).drop("is_known")


def select_valid_facts(staged: DataFrame) -> DataFrame:
    """Return the valid rows from ``stage_facts``. The unique ``row_id`` becomes ``fact_id``, so IDs are stable across reruns."""
    return staged.filter("reason IS NULL").selectExpr(
        "row_id AS fact_id",
        "key_number AS registro_ans",
        "try_cast(year_number AS smallint) AS ano",
        "try_cast(quarter_number AS smallint) AS trimestre",
        "amount AS valor_despesas",
    )


def rejected_facts(staged: DataFrame) -> DataFrame:
    """Return the rejected rows from ``stage_facts`` with all source columns, plus ``amount`` and ``reason``."""
    return staged.filter("reason IS NOT NULL").drop(
        "key_number", "year_number", "quarter_number"
    )


def join_dimension(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Enrich facts with entity attributes, dropping facts that have no match in the dimension."""
    return lookup_join(facts, dim, ["registro_ans"], "inner").selectExpr(
        *facts.columns, *ATTRIBUTES
    )


def _count_rule_violations(
    df: DataFrame, table_name: str, rules: dict[str, str]
) -> DataFrame:
    counts = aggregate(df, [], **rules).unpivot([], list(rules), "rule", "n_violations")
    return counts.selectExpr(f"'{table_name}' AS table_name", "*")


def count_constraint_violations(registry: DataFrame, report: DataFrame) -> DataFrame:
    """Count the staged rows that violate each dimension and fact constraint, in a single pass per table."""
    entities = with_numeric_key(registry)
    dimension_rules = {
        "key_missing": "count_if(registro_ans IS NULL)",
        "key_repeated": "count(registro_ans) - count(DISTINCT registro_ans)",
    } | {
        f"{name}_width": f"count_if(length({name}) > {width})"
        for name, width in TEXT_WIDTHS.items()
    }

    is_number = is_staging_number("valor_despesas")
    fact_rules = {
        "key_missing": "count_if(key_number IS NULL)",
        "ano_missing": "count_if(year_number IS NULL)",
        "trimestre_missing": "count_if(quarter_number IS NULL)",
        "ano_range": f"count_if(NOT {_VALID_YEAR})",
        "trimestre_range": f"count_if(NOT {_VALID_QUARTER})",
        "amount_missing": f"count_if(amount IS NULL AND NOT {is_number})",
        "amount_range": f"count_if(amount IS NULL AND {is_number})",
        "foreign_key": "count(key_number)",
    }
    parsed = with_columns_no_pushdown(
        _with_numeric_columns(report), amount=parse_staging_amount("valor_despesas")
    )
    dim_keys = entities.selectExpr(
        "registro_ans AS key_number", "true AS is_known"
    ).distinct()
    counts_by_key = aggregate(parsed, ["key_number"], **fact_rules).join(
        dim_keys, "key_number", "left"
    )
    counts_by_key = with_columns(
        counts_by_key, foreign_key="IF(is_known, 0, foreign_key)"
    )
    sum_exprs = {rule: f"coalesce(sum({rule}), 0)" for rule in fact_rules}
    return _count_rule_violations(entities, "dim", dimension_rules).union(
        _count_rule_violations(counts_by_key, "fact", sum_exprs)
    )


def merge_dimension(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into the dimension, adding each key's ``action`` and ``changed_columns``. No rows are deleted."""
    attributes_struct = f"struct({', '.join(ATTRIBUTES)})"
    old = target.selectExpr("registro_ans", f"{attributes_struct} AS old")
    new = source.selectExpr("registro_ans", f"{attributes_struct} AS new")
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in ATTRIBUTES
    )
    changed_columns = f"filter(array({diff_exprs}), name -> name IS NOT NULL AND old IS NOT NULL AND new IS NOT NULL)"
    joined = old.join(new, "registro_ans", "full")
    return with_columns(
        joined, merged="coalesce(new, old)", changed_columns=changed_columns
    ).selectExpr(
        "registro_ans",
        "merged.*",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN size(changed_columns) > 0 THEN 'updated' ELSE 'unchanged' END AS action""",
        "changed_columns",
    )


def stage_quarter_sums(filing_totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Sum the output of ``ledger.aggregate_claims_by_filing`` by numeric ID and quarter, adding a rejection ``reason``."""
    parsed = with_columns(filing_totals, key_number=parse_whole_number("registro_ans"))
    parsed = with_columns(
        parsed,
        registro_ans="key_number",
        bad_key="IF(key_number IS NULL, registro_ans, NULL)",
    )
    totals = aggregate(parsed, [*FILING_KEY, "bad_key"], amount=total("amount"))
    reason = f"""CASE WHEN registro_ans IS NULL THEN 'bad_key'
                      WHEN is_known IS NULL THEN 'orphan'
                      WHEN try_cast(amount AS {FACT_AMOUNT_TYPE}) IS NULL THEN 'bad_amount' END"""
    # Invalid keys all parse to null, so use their raw text as the join key to avoid skewing them into one partition.
    dim_keys = dim.selectExpr("string(registro_ans) AS lookup", "true AS is_known")
    joined = with_columns(
        totals, lookup="coalesce(string(registro_ans), bad_key)"
    ).join(dim_keys, "lookup", "left")
    return with_columns(joined, reason=reason).drop("lookup", "is_known")


def merge_quarters(
    target: DataFrame, valid_totals: DataFrame, last_id: int
) -> DataFrame:
    """Upsert ``valid_totals`` into the facts and return the full contents of the affected quarters.

    Each total replaces all existing facts for its entity and quarter, and gets a ``fact_id`` greater than ``last_id``.
    """
    incoming = with_global_row_number(
        valid_totals.selectExpr(*FILING_KEY, "amount"),
        [*PERIOD_COLUMNS, "registro_ans"],
    ).selectExpr(
        f"{last_id}L + pos AS fact_id",
        "registro_ans",
        "smallint(ano) AS ano",
        "smallint(trimestre) AS trimestre",
        f"cast(amount AS {FACT_AMOUNT_TYPE}) AS valor_despesas",
    )
    # Safe to broadcast: archive names encode at most 400 distinct quarters.
    affected_facts = target.join(
        broadcast(incoming.select(*PERIOD_COLUMNS).distinct()),
        list(PERIOD_COLUMNS),
        "semi",
    )
    return incoming.unionByName(
        lookup_join(affected_facts, incoming.select(*FILING_KEY), FILING_KEY, "anti")
    )


def label_merge_actions(before: DataFrame, after: DataFrame, last_id: int) -> DataFrame:
    """Label each fact after ``merge_quarters`` as ``kept``, ``replaced`` or ``inserted``."""
    unchanged = with_columns(
        after.filter(f"fact_id <= {last_id}"), old_fact_id="fact_id", action="'kept'"
    )
    existing_keys = (
        before.select(*FILING_KEY).distinct().selectExpr("*", "'replaced' AS action")
    )
    upserted = (
        after.filter(f"fact_id > {last_id}")
        .join(existing_keys, list(FILING_KEY), "left")
        .fillna({"action": "inserted"})
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True).selectExpr(
        "registro_ans",
        "int(ano) AS ano",
        "int(trimestre) AS trimestre",
        "old_fact_id",
        "valor_despesas",
        "action",
    )


def compute_quarter_fingerprints(facts: DataFrame, dim: DataFrame) -> dict[str, str]:
    """Return a fingerprint per period that detects changes to its facts or to any name or state in the dimension."""

    def checksum_expr(*columns: str) -> str:
        return f"concat_ws(':', count(*), sum(cast(xxhash64({', '.join(columns)}) AS decimal(28,0))))"

    dim_checksum = dim.selectExpr(
        checksum_expr("registro_ans", "razao_social IS NULL", *SUMMARY_KEY)
    ).first()[0]
    period_checksums = aggregate(
        with_columns(facts, period=PERIOD_KEY),
        ["period"],
        digest=checksum_expr("registro_ans", "valor_despesas"),
    )
    return {
        str(period): f"{fact_checksum}/{dim_checksum}"
        for period, fact_checksum in period_checksums.collect()
    }


def compute_quarter_moments(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute the mart's partial aggregates: count, total and sum of squared deviations per ``period``, name and state."""
    entities = dim.selectExpr("registro_ans", *SUMMARY_KEY).dropna()
    return aggregate(
        lookup_join(
            with_columns(facts, period=PERIOD_KEY), entities, ["registro_ans"], "inner"
        ),
        ["period", *SUMMARY_KEY],
        n_facts="count(*)",
        valor_total=total("valor_despesas"),
        squares="var_pop(valor_despesas) * count(*)",
    )


def merge_moments(quarter_moments: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Merge the output of ``compute_quarter_moments`` using the Chan-Golub-LeVeque parallel variance algorithm.

    Each row's ``action`` records how it changed relative to ``previous_mart``.
    """
    window = f"OVER (PARTITION BY {', '.join(SUMMARY_KEY)})"
    with_mean = with_columns(
        quarter_moments,
        mean=f"double(sum(valor_total) {window}) / sum(n_facts) {window}",
    )
    between_group_squares = "n_facts * pow(double(valor_total) / n_facts - mean, 2)"
    agg_exprs = {
        "n_facts": "sum(n_facts)",
        "valor_total": total("valor_total"),
        "squares": f"sum(squares + {between_group_squares})",
    }
    metrics_struct = "struct(n_facts, valor_total)"
    previous_metrics = previous_mart.selectExpr(
        *SUMMARY_KEY, f"{metrics_struct} AS old"
    )
    joined = aggregate(with_mean, SUMMARY_KEY, **agg_exprs).join(
        previous_metrics, list(SUMMARY_KEY), "left"
    )
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN old = {metrics_struct} THEN 'kept' ELSE 'updated' END"
    return with_columns(joined, action=action).drop("old")


def compute_mart_statistics(mart: DataFrame) -> DataFrame:
    """Derive the mean and sample standard deviation from the output of ``merge_moments``."""
    return mart.selectExpr(
        *SUMMARY_KEY,
        "n_facts",
        "valor_total",
        "double(valor_total) / n_facts AS media_trimestral",
        "sqrt(squares / greatest(n_facts - 1, 1)) AS desvio_padrao",
        "action",
    )


def reconcile(report: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile a string-typed report against the facts by entity and quarter, for the quarters the report covers."""
    valid_rows, _ = split_by_key_validity(report)
    report_amounts = valid_rows.selectExpr(
        *FILING_KEY, f"{parse_serving_amount('valor_despesas')} AS reported"
    )
    # Safe to broadcast: at most four quarters for each year up to MAX_YEAR.
    covered_facts = facts.join(
        broadcast(valid_rows.select(*PERIOD_COLUMNS).distinct()),
        list(PERIOD_COLUMNS),
        "semi",
    )
    combined = report_amounts.unionByName(
        covered_facts.selectExpr(*FILING_KEY, "valor_despesas AS stored"),
        allowMissingColumns=True,
    )
    totals = aggregate(
        combined,
        FILING_KEY,
        report_amount=f"cast(sum(reported) AS {TOTAL_TYPE})",
        warehouse_amount=f"cast(sum(stored) AS {TOTAL_TYPE})",
    )
    return with_columns(
        totals,
        difference=f"cast(coalesce(warehouse_amount, 0) - coalesce(report_amount, 0) AS {TOTAL_TYPE})",
        status="""CASE WHEN warehouse_amount IS NULL THEN 'report_only' WHEN report_amount IS NULL THEN 'warehouse_only'
                       WHEN warehouse_amount = report_amount THEN 'equal' ELSE 'different' END""",
    )
