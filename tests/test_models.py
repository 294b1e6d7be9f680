"""Evaluate the models on held-out labels and quarters, and on small edge-case inputs."""

import math
from collections import Counter
from decimal import Decimal
from itertools import cycle, product

import numpy as np
import pytest

from quarterbook.core.frames import with_columns, create_local_df
from quarterbook.core.workspace import materialize
from quarterbook.models import (
    business_types,
    cancellation,
    forecast,
    peer_groups,
    training,
    unusual_filings,
)
from quarterbook.operators import ledger, registry
from quarterbook.plans import models
from quarterbook.plans.accounts_sql import BALANCES_CTE, ACCOUNT_TREE_CTE
from quarterbook.plans.common_sql import MASTER_CTE
from quarterbook.sources.tables import read_table
from tests.builders import make_df, records
from tests.compare import assert_rows_equal, collect_rows, run_sql


@pytest.fixture
def balances(spark, tables):
    return ledger.get_current_balances(read_table(spark, tables, "ledger_lines"))


def test_forecast_covers_recent_filers_without_target_leakage(spark, input_dir, store):
    sql = """WITH facts AS (SELECT *, ano * 4 + trimestre - max(ano * 4 + trimestre) OVER () AS step FROM expense_facts)
        SELECT registro_ans, sum(valor_despesas) FILTER (step = 0), sum(valor_despesas) FILTER (step = -4)
        FROM facts GROUP BY 1 HAVING bool_or(step BETWEEN -4 AND -1)"""
    result_df = models.expense_forecast(spark, input_dir)
    assert_rows_equal(
        result_df.select("registro_ans", "actual", "baseline"),
        collect_rows(run_sql(input_dir, sql)),
    )
    assert all(math.isfinite(row.forecast) for row in result_df.collect())

    target = result_df.first()
    masked_expr = (
        f"IF(ano = {target.ano} AND trimestre = {target.trimestre}, 1, valor_despesas)"
    )
    facts_df = with_columns(
        read_table(spark, input_dir, "expense_facts"), valor_despesas=masked_expr
    )
    masked_result_df = forecast.forecast_latest_quarter(facts_df, store.output("model"))
    assert_rows_equal(
        masked_result_df.select("registro_ans", "forecast"),
        collect_rows(result_df.select("registro_ans", "forecast")),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, store, scale):
    forecasts_df = models.expense_forecast(
        spark, str(data_root / scale), store.path
    ).filter("actual > 0 AND baseline > 0")
    predicted, actual, baseline = np.array(
        collect_rows(forecasts_df.select("forecast", "actual", "baseline")), float
    ).T
    assert np.median(abs(predicted / actual - 1)) < 0.8 * np.median(
        abs(baseline / actual - 1)
    )
    assert store.table("forecast_errors").read().first().n_scored == len(actual)


def test_forecast_without_training_history(spark, store):
    rows = [
        (1, 2024, 1, Decimal(100)),
        (1, 2024, 2, Decimal(7)),
        (2, 2024, 1, Decimal(-5)),
    ]
    facts_df = make_df(
        spark,
        "expense_facts",
        records("registro_ans ano trimestre valor_despesas", *rows),
    )
    forecasts_df = forecast.forecast_latest_quarter(facts_df, store.output("model"))
    assert_rows_equal(
        forecasts_df.select("registro_ans", "forecast"), [(1, 200.0), (2, -10.0)]
    )


def test_forecast_learns_seasonal_spikes_from_all_examples(spark, store):
    # Synthetic entities whose expense rate triples in Q4 of each year.
    quarters = [
        (year, quarter) for year in range(2020, 2025) for quarter in (1, 2, 3, 4)
    ]
    rows = [
        (key, year, q, Decimal(key * q * (3 if q == 4 else 1)))
        for key in range(1, 21)
        for year, q in quarters
    ]
    facts_df = make_df(
        spark,
        "expense_facts",
        records("registro_ans ano trimestre valor_despesas", *rows),
    )
    for row in forecast.forecast_latest_quarter(
        facts_df, store.output("model")
    ).collect():
        assert row.forecast == pytest.approx(float(row.actual), rel=0.02)
    assert store.output("model").manifest()["n_examples"] == 20 * (len(quarters) - 2)


def test_business_types_are_learned_from_rare_accounts(spark, store):
    labels = [(str(key), f"type {key % 4}") for key in range(200)]
    rows = [
        (key, account, Decimal(100))
        for key, label in labels
        for account in [*map(str, range(60)), label]
    ]
    balances_df = create_local_df(
        spark, rows, "registro_ans string, account string, closing decimal(18,2)"
    )
    entities_df = create_local_df(
        spark, labels, "registro_ans string, modalidade string"
    )
    predictions_df = business_types.impute_types(
        balances_df, entities_df, store.output("model")
    )
    assert_rows_equal(predictions_df.select("registro_ans", "predicted_type"), labels)


def test_every_filer_gets_a_known_business_type(spark, input_dir):
    sql = f"""WITH {BALANCES_CTE}, {MASTER_CTE}
              SELECT DISTINCT registro_ans, modalidade FROM balances LEFT JOIN master USING (registro_ans)"""
    rows = collect_rows(models.modality_imputation(spark, input_dir))
    assert_rows_equal([row[:2] for row in rows], collect_rows(run_sql(input_dir, sql)))
    known_types = {row[1] for row in rows} - {None}
    assert all(
        predicted in known_types and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )


def test_business_types_beat_majority_baseline_and_match_saved_model(
    spark, tables, store, balances
):
    result_df = models.modality_imputation(spark, tables, store.path)
    labelled_rows = result_df.filter("known_type IS NOT NULL").collect()
    accuracy = np.mean([row.known_type == row.predicted_type for row in labelled_rows])
    assert (
        accuracy
        > max(Counter(row.known_type for row in labelled_rows).values())
        / len(labelled_rows)
        + 0.25
    )
    model = store.output("business_type_model")
    assert model.manifest()["held_out_accuracy"] == pytest.approx(accuracy)
    unlabelled_df = result_df.filter("known_type IS NULL").drop("known_type")
    predictions_df = business_types.predict_types(balances, model)
    assert_rows_equal(
        predictions_df.join(unlabelled_df, "registro_ans", "semi"),
        collect_rows(unlabelled_df),
    )


def test_cancellation_risk_covers_entities_active_at_year_end(spark, input_dir):
    sql = f"""WITH {BALANCES_CTE}, {MASTER_CTE} SELECT DISTINCT registro_ans, file_rank = 1
              FROM balances JOIN master USING (registro_ans)
              WHERE ano = 2024 AND (year(cancelled_on) < 2025) IS NOT TRUE"""
    rows = collect_rows(models.cancellation_risk(spark, input_dir))
    assert_rows_equal([row[:2] for row in rows], collect_rows(run_sql(input_dir, sql)))
    assert all(0 <= risk <= 1 for *_, risk in rows)


def test_cancelled_entities_rank_as_riskier_and_later_years_can_be_scored(
    spark, tables, store, balances
):
    _, cancelled, risk = map(
        np.array,
        zip(*collect_rows(models.cancellation_risk(spark, tables, store.path))),
    )
    auc = np.mean(np.sign(risk[cancelled, None] - risk[~cancelled]) + 1) / 2
    model = store.output("cancellation_model")
    assert auc > 0.75 and model.manifest()["held_out_auc"] == pytest.approx(
        auc, abs=0.01
    )
    assert (
        cancellation.score_risk(balances, 2025, model)
        .filter("risk BETWEEN 0 AND 1")
        .count()
        > 100
    )


def get_held_out_probabilities(spark, labels: list[str | None]) -> list[dict | None]:
    rows = [(str(i), label, [float(i % 3), 1.0]) for i, label in enumerate(labels)]
    input_df = create_local_df(
        spark, rows, "registro_ans string, label string, x array<double>"
    )
    examples_df = training.with_features(input_df, "x")
    scored_df, _ = training.cross_fit(examples_df, penalty=0.1)
    return [
        row.chances
        for row in sorted(scored_df.collect(), key=lambda row: int(row.registro_ans))
    ]


def test_held_out_prediction_does_not_depend_on_own_label(spark):
    other_labels = list("abcabcabbaccabc")
    assert get_held_out_probabilities(spark, ["a", *other_labels])[0] == pytest.approx(
        get_held_out_probabilities(spark, ["unique", *other_labels])[0]
    )


def test_cross_fit_handles_very_few_labels(spark):
    assert get_held_out_probabilities(spark, [None]) == [None]
    assert get_held_out_probabilities(spark, ["a", None]) == [None, {"a": 1.0}]
    assert get_held_out_probabilities(spark, ["a", "b"]) == [{"b": 1.0}, {"a": 1.0}]


def test_clusters_are_converged_compact_and_stored(spark, input_dir, store):
    sql = f"""WITH {ACCOUNT_TREE_CTE} SELECT registro_ans, left(account, 4) AS code, sum(closing)::DOUBLE AS amount
              FROM tree WHERE is_leaf AND account LIKE '41%' AND closing > 0 GROUP BY ALL"""
    amounts = (
        run_sql(input_dir, sql)
        .to_pandas()
        .pivot(index="registro_ans", columns="code", values="amount")
        .fillna(0)
    )
    profiles = amounts.div(amounts.sum(axis=1), axis=0)
    result = (
        models.peer_clusters(spark, input_dir, store.path)
        .toPandas()
        .set_index("registro_ans")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index) and set(result.cluster) <= set(
        range(6)
    )

    centroids = profiles.groupby(result.cluster).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result.cluster].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert result.distance.values == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= 0.25 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    cluster_sizes = Counter(result.cluster)
    expected = [
        (cluster, cluster_sizes[cluster], code, share)
        for (cluster, code), share in centroids.stack().items()
        if share
    ]
    assert_rows_equal(store.table("peer_clusters").read(), expected)


def test_distances_stay_exact_when_codes_exceed_max_cells(spark, monkeypatch):
    monkeypatch.setattr(peer_groups, "MAX_CELLS", 3)
    rows = [
        (str(n), account, Decimal(1), True)
        for n in range(10)
        for account in ("41", f"41é{n}")
    ]
    balances_df = create_local_df(
        spark,
        rows,
        "registro_ans string, account string, closing decimal(18,2), is_leaf boolean",
    )
    assignments_df, centroids_df = peer_groups.cluster_by_claims_mix(balances_df, k=2)
    cluster_sizes = dict(collect_rows(centroids_df.select("cluster", "n_entities")))
    for _, cluster, distance in collect_rows(assignments_df):
        assert distance == pytest.approx(math.sqrt(1 - 1 / cluster_sizes[cluster]) / 2)


def test_injected_errors_rank_among_top_anomalies(spark, tables, balances):
    regular_filers_df = (
        balances.filter("account = '311' AND closing > 0")
        .groupBy("registro_ans")
        .count()
        .filter("count = 8")
    )
    scaled_id, negated_id = (
        row.registro_ans for row in regular_filers_df.orderBy("registro_ans").tail(2)
    )
    # Inject synthetic errors: a missing decimal separator in one filing and a flipped sign in another.
    factor_expr = f"CASE registro_ans WHEN '{scaled_id}' THEN 100 WHEN '{negated_id}' THEN -1 ELSE 1 END"
    corrupted_df = with_columns(
        balances,
        closing=f"closing * IF(account = '311' AND ano = 2025 AND trimestre = 2, {factor_expr}, 1)",
    )
    entities_df = registry.master(read_table(spark, tables, "registry_rows"))
    deviations_df = unusual_filings.compute_balance_deviations(
        corrupted_df, entities_df
    )
    ranked_df = unusual_filings.rank_filings_by_anomaly(
        deviations_df, unusual_filings.ordinary_balances(deviations_df)
    )
    anomalies_df = ranked_df.filter(
        f"pos <= {ranked_df.count() // 5} AND ano = 2025 AND trimestre = 2 AND account = '311'"
    )
    assert {(scaled_id, "too_large"), (negated_id, "negative")} <= set(
        collect_rows(anomalies_df.select("registro_ans", "finding"))
    )


def test_many_injected_errors_are_identified_and_outrank_unmodified_filings(
    spark, tables, balances
):
    regular_filers_df = (
        balances.filter("account = '311' AND closing > 0")
        .groupBy("registro_ans")
        .count()
        .filter("count = 8")
    )
    # Inject one synthetic error into each of 24 entities: a decimal separator shifted either way, or a flipped sign.
    error_types = cycle(
        [
            (Decimal(100), "too_large"),
            (Decimal("0.01"), "too_small"),
            (Decimal(-1), "negative"),
        ]
    )
    periods = cycle(product([2024, 2025], [1, 2, 3, 4]))
    errors = {
        (row.registro_ans, *next(periods)): next(error_types)
        for row in regular_filers_df.orderBy("registro_ans").tail(24)
    }
    schema = "registro_ans string, ano int, trimestre int, factor decimal(5,2)"
    factors_df = create_local_df(
        spark, [(*filing, factor) for filing, (factor, _) in errors.items()], schema
    )
    joined_df = balances.join(
        with_columns(factors_df, account="'311'"),
        [*ledger.FILING_KEY, "account"],
        "left",
    )
    corrupted_df = with_columns(joined_df, closing="closing * coalesce(factor, 1)")
    entities_df = registry.master(read_table(spark, tables, "registry_rows"))
    deviations_df = materialize(
        unusual_filings.compute_balance_deviations(corrupted_df, entities_df)
    )
    ranked_df = unusual_filings.rank_filings_by_anomaly(
        deviations_df, unusual_filings.ordinary_balances(deviations_df)
    )

    filings = {
        (row.registro_ans, row.ano, row.trimestre): row for row in ranked_df.collect()
    }
    unmodified_scores = np.array(
        [row.score for filing, row in filings.items() if filing not in errors]
    )
    identified = [
        (filings[key].account, filings[key].finding) == ("311", finding)
        for key, (_, finding) in errors.items()
    ]
    auc = np.mean([filings[filing].score > unmodified_scores for filing in errors])
    assert len(errors) == 24 and np.mean(identified) >= 0.8 and auc >= 0.85, (
        np.mean(identified),
        auc,
    )


def test_every_filing_is_scored_once(spark, input_dir):
    sql = f"WITH {BALANCES_CTE} SELECT registro_ans, ano, trimestre, count(*) FROM balances GROUP BY ALL"
    filings = collect_rows(run_sql(input_dir, sql))
    ranked_df = models.unusual_filing_scores(spark, input_dir)
    assert_rows_equal(ranked_df.select(*ledger.FILING_KEY, "n_accounts"), filings)
    scores = [row.score for row in ranked_df.orderBy("pos").collect()]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
