"""Market analytics that compare entities and states using the warehouse's fact and dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import (
    rank_within_groups,
    top_k_per_group,
    top_k_rows,
    with_global_row_number,
)
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import (
    FACT_AMOUNT_TYPE,
    TOTAL_TYPE,
    percent_change,
    ratio,
    divide_and_round,
    total,
)
from quarterbook.functions.periods import PERIOD_COLUMNS, PERIOD_KEY, QUARTER_NUMBER
from quarterbook.operators import registry
from quarterbook.operators.ledger import FILING_KEY

_ABOVE_MEAN = "valor_despesas * n_facts > total"


def aggregate_quarterly_amounts(facts: DataFrame) -> DataFrame:
    """Sum ``amount`` per entity and quarter and add the ``quarter`` number. This keeps per-entity windows small."""
    totals = aggregate(facts, FILING_KEY, amount=total("valor_despesas"))
    return with_columns(
        totals, ano="int(ano)", trimestre="int(trimestre)", quarter=QUARTER_NUMBER
    )


def aggregate_entity_totals(facts: DataFrame) -> DataFrame:
    return aggregate(facts, ["registro_ans"], total=total("valor_despesas"))


def get_period_bounds(facts: DataFrame) -> DataFrame:
    """Return one row with the keys of the first and last quarter; both are null if ``facts`` is empty."""
    return aggregate(
        facts, [], first_period=f"min({PERIOD_KEY})", last_period=f"max({PERIOD_KEY})"
    )


def filter_by_period(facts: DataFrame, period_key: int | None) -> DataFrame:
    """Filter to one quarter using partition pruning; return no rows if ``period_key`` is ``None``."""
    if period_key is None:
        return facts.limit(0)
    return facts.filter("ano = {} AND trimestre = {}".format(*divmod(period_key, 10)))


def get_boundary_facts(facts: DataFrame) -> DataFrame:
    """Return the facts of the ``first`` and ``last`` quarter, labelled by ``boundary``; a single quarter is both."""
    first_facts, last_facts = (
        filter_by_period(facts, key) for key in get_period_bounds(facts).first()
    )
    return with_columns(first_facts, boundary="'first'").union(
        with_columns(last_facts, boundary="'last'")
    )


def compute_entity_growth(facts: DataFrame) -> DataFrame:
    """Compute the first- and last-quarter totals and the growth of each entity with facts in both quarters."""
    boundary_totals = aggregate(
        get_boundary_facts(facts),
        ["registro_ans"],
        valor_inicial=f"cast(sum(valor_despesas) FILTER (WHERE boundary = 'first') AS {TOTAL_TYPE})",
        valor_final=f"cast(sum(valor_despesas) FILTER (WHERE boundary = 'last') AS {TOTAL_TYPE})",
    )
    return with_columns(
        boundary_totals.dropna(),
        crescimento_pct=percent_change("valor_inicial", "valor_final"),
    )


def top_growth(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` same-entity pairs of first- and last-quarter facts with the largest growth.

    Joining all pairs would explode for an entity with many facts in both quarters. Ranking each opening fact against
    its entity's maximum closing fact first leaves only the ``k`` openings that can appear in the result.
    """
    first_facts, last_facts = (
        filter_by_period(facts, key) for key in get_period_bounds(facts).first()
    )
    positive_facts = first_facts.filter("valor_despesas > 0")
    openings = positive_facts.selectExpr(
        "fact_id", "registro_ans", "valor_despesas AS valor_inicial"
    )
    closings = last_facts.selectExpr("registro_ans", "valor_despesas AS valor_final")
    max_closings = aggregate(
        closings, ["registro_ans"], valor_final="max(valor_final)"
    ).join(dim, "registro_ans", "semi")

    def top_k_by_growth(pairs: DataFrame) -> DataFrame:
        with_growth = with_columns(
            pairs, crescimento_pct=percent_change("valor_inicial", "valor_final")
        )
        return top_k_rows(
            with_growth,
            ["crescimento_pct DESC", "registro_ans", "valor_inicial", "valor_final"],
            k,
        )

    candidates = top_k_by_growth(
        lookup_join(openings, max_closings, ["registro_ans"], "inner")
    ).select("registro_ans", "valor_inicial")
    top_pairs = top_k_by_growth(closings.join(broadcast(candidates), "registro_ans"))
    return dim.join(broadcast(top_pairs), "registro_ans").selectExpr(
        "pos",
        "registro_ans",
        "razao_social",
        "valor_inicial",
        "valor_final",
        "crescimento_pct",
    )


def state_distribution(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total, with their mean per entity; a null state forms its own group."""
    entity_totals = aggregate_entity_totals(facts).join(dim, "registro_ans")
    state_totals = aggregate(
        entity_totals,
        ["uf"],
        despesa_total_estado=total("total"),
        n_entities="count(*)",
    )
    mean_expr = f"{divide_and_round('despesa_total_estado', 'n_entities')} AS media_por_operadora"
    top_states = top_k_rows(
        state_totals, ["despesa_total_estado DESC", "uf NULLS LAST"], k
    )
    return top_states.selectExpr("pos", "uf", "despesa_total_estado", mean_expr)


def _with_period_totals(facts: DataFrame) -> DataFrame:
    totals = aggregate(
        facts, PERIOD_COLUMNS, n_facts="count(*)", total=total("valor_despesas")
    )
    # Safe to broadcast: years are 16-bit and have four quarters, so this table has at most 262,144 narrow rows.
    return facts.join(broadcast(totals), list(PERIOD_COLUMNS))


def filter_above_period_mean(facts: DataFrame) -> DataFrame:
    """Keep the facts strictly above their quarter's mean. Comparing against the total avoids rounding the mean."""
    return _with_period_totals(facts).filter(_ABOVE_MEAN).selectExpr(*facts.columns)


def above_mean_names(facts: DataFrame, dim: DataFrame, at_least: int = 2) -> DataFrame:
    """Return company names with ``at_least`` facts above their quarter's mean, combining entities that share a name."""
    entity_counts = aggregate(
        filter_above_period_mean(facts), ["registro_ans"], n_above="count(*)"
    ).join(dim, "registro_ans")
    name_counts = aggregate(
        entity_counts, ["razao_social"], trimestres_acima_media="sum(n_above)"
    )
    qualifying_names = name_counts.filter(f"trimestres_acima_media >= {at_least}")
    return with_global_row_number(
        qualifying_names, ["trimestres_acima_media DESC", "razao_social NULLS LAST"]
    )


def compute_period_benchmarks(facts: DataFrame) -> DataFrame:
    """Compute each quarter's fact and entity counts, total, mean, above-mean count and first/last quarter flags."""
    period_stats = aggregate(
        _with_period_totals(facts),
        [*PERIOD_COLUMNS, "n_facts", "total"],
        n_entities="count(DISTINCT registro_ans)",
        n_above=f"count_if({_ABOVE_MEAN})",
    )
    # A single-partition window is safe because there is only one row per quarter.
    global_window = "OVER (PARTITION BY ano * 0)"
    return period_stats.selectExpr(
        "int(ano) AS ano",
        "int(trimestre) AS trimestre",
        "n_facts",
        "n_entities",
        "total",
        f"cast({divide_and_round('total', 'n_facts')} AS {FACT_AMOUNT_TYPE}) AS media_geral_trimestre",
        "n_above",
        f"{PERIOD_KEY} = min({PERIOD_KEY}) {global_window} AS is_first",
        f"{PERIOD_KEY} = max({PERIOD_KEY}) {global_window} AS is_last",
    )


def assign_abc_classes(
    facts: DataFrame, dim: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank entities with a positive total, largest first, and classify each by the cumulative share preceding it."""
    names = dim.select("registro_ans", "razao_social")
    positive_totals = (
        aggregate_entity_totals(facts)
        .filter("total > 0")
        .join(names, "registro_ans", "left")
    )
    ranked = rank_within_groups(
        positive_totals, [], ["total DESC", "registro_ans"], weight="total"
    )
    ranked = with_columns(
        ranked,
        running_total=f"cast(running_weight AS {TOTAL_TYPE})",
        market=f"cast(group_weight AS {TOTAL_TYPE})",
    )
    scaled_preceding_total = "(running_total - total) * 100"
    return ranked.selectExpr(
        "registro_ans",
        "pos",
        "razao_social",
        "total",
        "running_total",
        f"{ratio('running_total', 'market')} AS cumulative_share",
        f"""CASE WHEN {scaled_preceding_total} < market * {a_percent} THEN 'A'
                 WHEN {scaled_preceding_total} < market * {b_percent} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def expense_cube(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute totals for every combination of quarter, state and business type; null marks a rolled-up dimension.

    An entity has one state and one type. After pre-aggregating it to one row per quarter and one row overall,
    plain counts equal distinct counts, and only the small table of cells needs to be cubed.
    """
    entity_totals = (
        with_columns(facts, period=PERIOD_KEY)
        .groupingSets(
            [["registro_ans", "period"], ["registro_ans"]], "registro_ans", "period"
        )
        .agg(expr("sum(valor_despesas) AS amount"), expr("count(*) AS facts"))
    )
    dimensions = ["period", "uf", "modalidade"]
    enriched = registry.enrich_aggregates(entity_totals, dim, ["uf", "modalidade"])
    cells = aggregate(
        enriched,
        dimensions,
        amount=total("amount"),
        facts="sum(facts)",
        entities="count(*)",
    )
    cube = cells.groupingSets(
        [dimensions, ["period", "uf"], ["period", "modalidade"], ["period"]],
        *dimensions,
    ).agg(
        expr(f"{total('amount')} AS total"),
        expr("sum(facts) AS n_facts"),
        expr("sum(entities) AS n_entities"),
    )
    return with_columns(cube, per_entity=divide_and_round("total", "n_entities"))


def compute_market_concentration(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the share of the four largest entities per state and quarter."""
    market_key = ["uf", *PERIOD_COLUMNS]
    enriched = registry.enrich_aggregates(
        aggregate_quarterly_amounts(facts).filter("amount > 0"), dim, ["uf"]
    )
    amounts = materialize(enriched.select(*market_key, "amount"))
    market_totals = aggregate(
        amounts,
        market_key,
        n_entities="count(*)",
        total=total("amount"),
        squares="sum(pow(amount, 2))",
    )
    top4_totals = aggregate(
        top_k_per_group(amounts, market_key, ["amount DESC"], 4),
        market_key,
        top4=total("amount"),
    )
    hhi_expr = "10000 * (squares / pow(total, 2))"
    concentration = with_columns(
        market_totals.join(top4_totals, market_key),
        hhi=hhi_expr,
        top4_share=ratio("top4", "total"),
    )
    return concentration.drop("squares", "top4")


def get_top_entities_by_state(
    facts: DataFrame, dim: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` entities by expenses per state and quarter, with their rank in the previous quarter.

    To avoid ranking a whole state, the previous rank is computed as one plus the number of higher-ranked entities.
    """
    market_key = ["uf", "quarter"]
    amounts = materialize(
        registry.enrich_aggregates(aggregate_quarterly_amounts(facts), dim, ["uf"])
    )
    top_entities = materialize(
        top_k_per_group(amounts, market_key, ["amount DESC", "registro_ans"], k)
    )
    previous_amounts = amounts.selectExpr(
        "uf", "quarter + 1 AS quarter", "registro_ans", "amount"
    )
    thresholds = previous_amounts.join(
        top_entities, ["registro_ans", "quarter"], "semi"
    )
    thresholds = materialize(
        thresholds.selectExpr(*market_key, "registro_ans AS leader", "amount AS mark")
    )
    ranked_at_or_above = lookup_join(
        previous_amounts, thresholds, market_key, "inner"
    ).filter("amount > mark OR (amount = mark AND registro_ans <= leader)")
    previous_ranks = aggregate(
        ranked_at_or_above, ["leader", "quarter"], previous_pos="count(*)"
    )
    return (
        top_entities.join(
            previous_ranks.withColumnRenamed("leader", "registro_ans"),
            ["registro_ans", "quarter"],
            "left",
        )
        .join(dim.select("registro_ans", "razao_social"), "registro_ans", "left")
        .selectExpr(
            "uf",
            *PERIOD_COLUMNS,
            "pos",
            "registro_ans",
            "razao_social",
            "amount",
            "previous_pos",
        )
    )


def sample_monetary_units(facts: DataFrame, sample_size: int = 100) -> DataFrame:
    """Draw a systematic monetary unit sample per quarter and return the selected facts with their ``hits``.

    The ``sample_size`` points are evenly spaced over each quarter's cumulative absolute amount. They are first
    assigned to buckets of consecutive fact ids, so only the buckets that contain a point are sorted.
    """

    def count_hits(cumulative_weight: str, weight: str) -> str:
        points_up_to = "(cast({} AS {}) * {} + whole) div (2 * whole)".format
        return f"int({points_up_to(cumulative_weight, TOTAL_TYPE, 2 * sample_size)} - {points_up_to(f'{cumulative_weight} - {weight}', TOTAL_TYPE, 2 * sample_size)})"

    bucket_key = [*PERIOD_COLUMNS, "run"]
    weighted = with_columns(
        facts.filter("valor_despesas != 0"),
        run="shiftright(fact_id, 10)",
        weight="abs(valor_despesas)",
    )
    buckets = rank_within_groups(
        aggregate(weighted, bucket_key, run_weight="sum(weight)"),
        PERIOD_COLUMNS,
        ["run"],
        weight="run_weight",
    )
    buckets = with_columns(
        buckets,
        whole=f"cast(group_weight AS {TOTAL_TYPE})",
        start="running_weight - run_weight",
    )
    # At most ``sample_size`` buckets per quarter are selected, and unique fact ids limit a bucket to 1,024 facts.
    selected_buckets = buckets.filter(
        f"{count_hits('running_weight', 'run_weight')} > 0"
    ).selectExpr(*bucket_key, "start", "whole")
    cumulative_weight_expr = f"start + sum(weight) OVER (PARTITION BY {', '.join(bucket_key)} ORDER BY fact_id)"
    with_hits = with_columns(
        with_columns(
            weighted.join(broadcast(selected_buckets), bucket_key),
            reached=cumulative_weight_expr,
        ),
        hits=count_hits("reached", "weight"),
    )
    return with_hits.filter("hits > 0").selectExpr(
        "fact_id",
        "registro_ans",
        "int(ano) AS ano",
        "int(trimestre) AS trimestre",
        "valor_despesas",
        "hits",
    )
