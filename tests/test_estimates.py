"""Test sketches, the expense index and other estimates against exact values or hand-built cases."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from quarterbook.operators import benchmarks, market, sketches
from quarterbook.plans import analyses, analyses_sql, ledger
from quarterbook.plans.common_sql import CLAIMS_CTE, LINES_CTE
from tests.builders import make_df, records, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql


def make_fact_rows(*facts: tuple) -> list[dict]:
    """Build fact rows for 2024 from (entity, quarter, amount) tuples."""
    rows = (
        (entity, 2024, quarter, Decimal(amount)) for entity, quarter, amount in facts
    )
    return records("registro_ans ano trimestre valor_despesas", *rows)


def test_approx_distinct_filers_are_within_five_percent(spark, input_dir):
    sql = f"""WITH {LINES_CTE}
        SELECT ano, trimestre, count(*), count(DISTINCT registro_ans), count(DISTINCT (registro_ans, account))
        FROM lines WHERE has_period AND registro_ans IS NOT NULL AND account IS NOT NULL
        GROUP BY ROLLUP (ano, trimestre)"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in collect_rows(run_sql(input_dir, sql))
    }
    assert {
        row[:3]: row[3:]
        for row in collect_rows(ledger.approx_distinct_filers(spark, input_dir))
    } == expected


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, input_dir):
    sql = f"WITH {CLAIMS_CTE} SELECT ano, trimestre, list(closing ORDER BY closing) FROM claims GROUP BY ALL"
    amounts_by_period = {
        (year, quarter): amounts
        for year, quarter, amounts in collect_rows(run_sql(input_dir, sql))
    }
    estimates = collect_rows(ledger.approx_expense_quantiles(spark, input_dir))
    assert len(estimates) == 6 * len(amounts_by_period)
    for year, quarter, percentile, n_lines, amount in estimates:
        amounts, rank, tolerance = (
            amounts_by_period[year, quarter],
            percentile / 100 * n_lines,
            0.001 * n_lines + 1,
        )
        assert n_lines == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) + 1 <= rank + tolerance
            and bisect_right(amounts, amount) >= rank - tolerance
        )


def test_approx_quantiles_stay_accurate_after_sketch_compression(spark):
    count = 1_000_003
    claims_df = spark.range(count).selectExpr(
        "2024 AS ano", "1 AS trimestre", f"decimal(id * 7919 % {count}) AS amount"
    )
    for row in sketches.estimate_amount_quantiles(claims_df).collect():
        assert abs(float(row.amount) - row.percentile / 100 * count) <= 0.001 * count


def test_heavy_hitters_match_exact_counts(spark, input_dir):
    sql = f"""WITH {LINES_CTE} SELECT 'reg_ans', registro_ans, count(*) FROM lines GROUP BY ALL
              UNION ALL SELECT 'cd_conta_contabil', account, count(*) FROM lines GROUP BY ALL"""
    exact_counts = {
        (field, item): count
        for field, item, count in collect_rows(run_sql(input_dir, sql))
    }
    n_lines = sum(exact_counts.values()) // 2
    estimates = collect_rows(ledger.approx_heavy_hitters(spark, input_dir))
    heavy_hitters = {
        (field, item)
        for (field, item), count in exact_counts.items()
        if count >= 0.01 * n_lines and item is not None
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for field, item, estimate, total in estimates:
        assert (
            item is not None
            and total == n_lines
            and exact_counts[field, item] >= 0.009 * n_lines
        )
        assert abs(estimate - exact_counts[field, item]) <= 0.001 * n_lines


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 116 = 1 THEN 'light' ELSE string(id) END AS item_text"
    ((_, item, estimate, _),) = sketches.find_heavy_hitters(
        spark.range(500_000).selectExpr(item_expr), ["item_text"]
    ).collect()
    assert item == "heavy" and abs(estimate - 5000) <= 500


def test_expense_index_matches_full_least_squares_fit(spark, input_dir):
    sql = """SELECT registro_ans, ano::INT, trimestre::INT, ln(sum(valor_despesas)) FROM expense_facts
             GROUP BY ALL HAVING sum(valor_despesas) > 0"""
    observations = collect_rows(run_sql(input_dir, sql))
    entities = sorted({row[0] for row in observations})
    quarters = sorted({row[1:3] for row in observations})
    design_matrix = [
        [row[1:3] == quarter for quarter in quarters[1:]]
        + [row[0] == key for key in entities]
        for row in observations
    ]
    effects = [
        0,
        *np.linalg.lstsq(
            np.array(design_matrix, float), [row[3] for row in observations]
        )[0],
    ]
    expected = [
        (
            *quarter,
            sum(row[1:3] == quarter for row in observations),
            float(100 * np.exp(effect)),
        )
        for quarter, effect in zip(quarters, effects)
    ]
    assert_rows_equal(analyses.market_expense_index(spark, input_dir), expected)


def test_expense_index_is_null_for_quarter_disconnected_from_base_quarter(spark):
    facts = make_fact_rows(
        (1, 1, 10), (1, 2, 20), (2, 2, 1000), (2, 4, 1500), (2, 3, -5), (3, 3, 70)
    )
    index_df = benchmarks.expense_index(make_df(spark, "expense_facts", facts)).select(
        "trimestre", "expense_index"
    )
    assert_rows_equal(index_df, [(1, 100.0), (2, 200.0), (3, None), (4, 300.0)])


def test_trimming_keeps_value_at_exactly_three_sigma_and_stops_after_ten_iterations(
    spark,
):
    at_threshold = [(1, 1, "0.10")] * 9 + [(1, 1, "0.80")]
    above_threshold = [(1, 2, "0.10")] * 10 + [(1, 2, "0.80")]
    slow_to_converge = [(1, 3, 0)] * 20 + [(1, 3, 10**power) for power in range(13)]
    trimmed_df = benchmarks.compute_trimmed_means(
        make_df(
            spark,
            "expense_facts",
            make_fact_rows(*at_threshold, *above_threshold, *slow_to_converge),
        )
    )
    assert_rows_equal(
        [row[1:5] for row in collect_rows(trimmed_df)],
        [(1, 10, 10, 0), (2, 11, 10, 1), (3, 33, 23, 10)],
    )


@pytest.mark.parametrize("closing", [2_000_000, -2_000_000])
def test_top_growth_breaks_rounding_ties_among_many_pairs(spark, tmp_path, closing):
    cents = [Decimal(n) / 100 for n in range(40)]
    facts = make_fact_rows(
        *((1, 1, 1_000_000 + 300 * c) for c in cents * 2),
        *((1, 4, closing + c) for c in cents),
    )
    input_dir = write_tables(
        tmp_path, expense_facts=facts, entity_dim=[{"registro_ans": 1}]
    )
    assert_matches_sql(
        analyses.top_growth(spark, input_dir), input_dir, analyses_sql.TOP_GROWTH
    )


def test_monetary_unit_sample_hit_totals_with_sparse_fact_ids(spark):
    facts = make_fact_rows(
        *((1, 1, n % 7 - 3) for n in range(3000)), (2, 1, 5000), (1, 2, 0)
    )
    sparse_id_facts = [
        fact | {"fact_id": (index - 1500) * 37} for index, fact in enumerate(facts)
    ]
    sample_df = market.sample_monetary_units(
        make_df(spark, "expense_facts", sparse_id_facts)
    )
    assert_rows_equal(
        sample_df.groupBy("trimestre", "registro_ans").sum("hits"),
        [(1, 1, 51), (1, 2, 49)],
    )
