"""Forecast each entity's next year-to-date expense amount.

Amounts are compared as *rates*: the log of the amount per elapsed quarter. The median of the latest three
rates is the anchor, which is robust to a single data entry error. One pooled regression then predicts the
next rate's deviation from that anchor, using lagged deviations, the entity's full history and seasonality.
No examples are dropped as outliers; the fit is made robust by down-weighting those with large residuals.
"""

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from quarterbook.core.frames import (
    aggregate,
    with_columns_no_pushdown,
    with_columns,
    ensure_min_partitions,
)
from quarterbook.core.workspace import materialize
from quarterbook.models.training import save_model, with_features
from quarterbook.operators.market import aggregate_quarterly_amounts
from quarterbook.sources.store import VersionedOutput

log = logging.getLogger(__name__)

# Number of quarters with their own lag features. Earlier quarters contribute through the full-history medians.
NUM_LAGS = 8
# Changes above roughly this size contribute more by sign than by magnitude, which is often a data entry error.
MAX_TYPICAL_CHANGE = 0.4
# The residual at which an example's weight is halved, and the number of reweighting iterations.
CAUCHY_SCALE = 0.1
IRLS_ITERATIONS = 3


def _log_quarterly_rate(quarter: str) -> str:
    return f"IF(amounts[{quarter}] > 0, ln(double(amounts[{quarter}]) / (pmod({quarter}, 4) + 1)), NULL)"


def _median(array_expr: str) -> str:
    return f"transform(array(array_sort(array_compact({array_expr}))), known -> get(known, int(size(known) div 2)))[0]"


def _with_lag_features(df: DataFrame) -> DataFrame:
    """Add the ``anchor`` and ``features`` for each row's ``quarter``, from the earlier entries of its ``amounts``."""
    history_df = with_columns_no_pushdown(
        df,
        past="sort_array(filter(map_keys(amounts), q -> q < quarter AND amounts[q] > 0), false)",
    )
    rates_df = with_columns_no_pushdown(
        history_df,
        rates=f"transform(sequence(quarter - 1, quarter - {NUM_LAGS}), q -> {_log_quarterly_rate('q')})",
        latest=f"array_sort(transform(slice(past, 1, 3), q -> {_log_quarterly_rate('q')}))",
        steps=f"transform(past, q -> {_log_quarterly_rate('q')} - {_log_quarterly_rate('q - 1')})",
    )
    anchored_df = with_columns_no_pushdown(
        rates_df, anchor="get(latest, IF(size(latest) = 3, 1, 0))"
    )
    damped_lags = f"transform(rates, rate -> (rate - anchor) / (1 + pow((rate - anchor) / {MAX_TYPICAL_CHANGE}, 4)))"
    lag_directions = "transform(rates, rate -> tanh(rate - anchor))"
    lag_present_flags = "transform(rates, rate -> double(rate IS NOT NULL))"
    season_dummies = (
        "transform(sequence(1, 3), place -> double(pmod(quarter, 4) = place))"
    )
    median_level = _median(f"transform(past, q -> {_log_quarterly_rate('q')} - anchor)")
    seasonal_change = _median(
        "filter(steps, (step, place) -> pmod(past[place] - quarter, 4) = 0)"
    )
    history_features = f"array(tanh({median_level}), tanh({_median('steps')}), tanh({seasonal_change}))"
    features_expr = f"concat({damped_lags}, {lag_directions}, {lag_present_flags}, {season_dummies}, {history_features})"
    return with_features(
        anchored_df, f"transform({features_expr}, value -> coalesce(value, 0D))"
    )


def _train(
    series_df: DataFrame, target_quarter: int, output: VersionedOutput
) -> LinearRegressionModel | None:
    """Fit a model on the quarters before ``target_quarter``, then save and reload it.

    Minimises the Cauchy loss by iteratively reweighted least squares (IRLS). Returns ``None`` if there are no
    training examples or their labels have zero variance.
    """
    quarters_df = ensure_min_partitions(series_df).selectExpr(
        "amounts", "explode(amounts) AS (quarter, amount)"
    )
    features_df = _with_lag_features(
        quarters_df.filter(f"quarter < {target_quarter} AND amount > 0")
    ).filter("anchor IS NOT NULL")
    train_df = materialize(
        features_df.selectExpr(
            "features", f"{_log_quarterly_rate('quarter')} - anchor AS label"
        )
    )
    n_examples, variance = train_df.selectExpr("count(*)", "var_pop(label)").first()
    if not variance:
        log.warning(
            "The history is too short or too flat to learn from; forecasts repeat the latest rate"
        )
        return None
    predictions_df = with_columns(train_df, prediction="0D")
    for _ in range(IRLS_ITERATIONS):
        weighted_df = with_columns(
            predictions_df,
            weight=f"1 / (1 + pow((label - prediction) / {CAUCHY_SCALE}, 2))",
        ).drop("prediction")
        model = LinearRegression(
            solver="normal", regParam=1e-4, weightCol="weight"
        ).fit(weighted_df)
        predictions_df = model.transform(train_df)
    return LinearRegressionModel.load(save_model(model, output, n_examples=n_examples))


def forecast_latest_quarter(facts_df: DataFrame, output: VersionedOutput) -> DataFrame:
    """Forecast the table's latest quarter from earlier ones, for every entity that filed in the prior four quarters.

    Each row has the ``forecast``, the ``actual`` amount and a ``baseline``: the amount from one year earlier.
    """
    history_expr = "map_from_entries(collect_list((quarter, amount)))"
    series_df = materialize(
        aggregate(
            aggregate_quarterly_amounts(facts_df),
            ["registro_ans"],
            amounts=history_expr,
            newest="max(quarter)",
        )
    )
    target_quarter = series_df.selectExpr("coalesce(max(newest), 0)").first()[0]
    model = _train(series_df, target_quarter, output)

    last_filed_expr = f"array_max(filter(map_keys(amounts), earlier -> earlier BETWEEN {target_quarter - 4} AND {target_quarter - 1}))"
    features_df = _with_lag_features(
        with_columns(
            series_df, quarter=str(target_quarter), last_filed=last_filed_expr
        ).filter("last_filed IS NOT NULL")
    )
    predictions_df = (
        model.transform(features_df)
        if model
        else with_columns(features_df, prediction="0D")
    )
    # An entity with no positive amount has no log rate, so carry its last per-quarter amount forward.
    per_quarter_expr = "coalesce(exp(anchor + prediction), double(amounts[last_filed]) / (pmod(last_filed, 4) + 1))"
    return predictions_df.selectExpr(
        "registro_ans",
        f"{target_quarter // 4} AS ano",
        f"{target_quarter % 4 + 1} AS trimestre",
        f"{per_quarter_expr} * {target_quarter % 4 + 1} AS forecast",
        f"amounts[{target_quarter}] AS actual",
        f"amounts[{target_quarter - 4}] AS baseline",
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecast and baseline, where both can be scored."""
    return aggregate(
        forecasts_df.filter("actual > 0 AND baseline > 0"),
        [],
        n_scored="count(*)",
        forecast_error="percentile_approx(abs(forecast / actual - 1), 0.5)",
        baseline_error="percentile_approx(abs(double(baseline) / actual - 1), 0.5)",
    )
