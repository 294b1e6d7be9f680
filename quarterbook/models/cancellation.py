"""Early-warning model for cancellation risk, trained on one year's solvency and loss ratios."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.workspace import materialize
from quarterbook.models.training import (
    predict_probabilities,
    cross_fit,
    save_model,
    with_features,
)
from quarterbook.operators import registry
from quarterbook.operators.accounts import CLAIMS_ACCOUNT, PREMIUMS_ACCOUNT
from quarterbook.operators.ledger import FILING_KEY
from quarterbook.sources.store import VersionedOutput

log = logging.getLogger(__name__)

ACCOUNTS = {
    "assets": "1",
    "short_term_debt": "21",
    "equity": "25",
    "premiums": PREMIUMS_ACCOUNT,
    "expenses": "4",
    "claims": CLAIMS_ACCOUNT,
}
# Numerators, each divided by premiums. Premiums are year-to-date, so balance sheet items are multiplied by the quarter
# number to compare them with one quarter's premiums.
RATIOS = {
    "loss": "claims",
    "cost": "expenses",
    "cover": "assets * trimestre",
    "capital": "equity * trimestre",
    "debt": "short_term_debt * trimestre",
}
# Ratios beyond this limit are data entry errors and would dominate the fit if not clipped.
RATIO_CLIP_LIMIT = 4
REG_PARAM = 0.05

_RISK_EXPR = "coalesce(chances['true'], IF(chances IS NULL, 0.5D, 0D)) AS risk"


def _build_features(balances: DataFrame, ratio_limit: float) -> DataFrame:
    """Build per-entity features: the clipped median of each ratio across filings, plus missing-value indicators."""
    closings = {
        name: f"double(max(closing) FILTER (WHERE account = '{code}'))"
        for name, code in ACCOUNTS.items()
    }
    ratios = {
        name: f"median(IF(premiums > 0, {numerator} / premiums, NULL))"
        for name, numerator in RATIOS.items()
    }
    entity_ratios = aggregate(
        aggregate(balances, FILING_KEY, **closings), ["registro_ans"], **ratios
    )
    feature_exprs = [
        f"greatest(least(coalesce({name}, 0), {ratio_limit}), -{ratio_limit})"
        for name in RATIOS
    ]
    feature_exprs += [f"double({name} IS NULL)" for name in RATIOS]
    return with_features(entity_ratios, f"array({', '.join(feature_exprs)})").select(
        "registro_ans", "features"
    )


def train_risk_model(
    balances: DataFrame,
    entities: DataFrame,
    year: int,
    output: VersionedOutput,
    ratio_limit: float = RATIO_CLIP_LIMIT,
) -> DataFrame:
    """Return the out-of-fold ``risk`` of each entity that filed in ``year`` and was still active at year end.

    Features use only that year's balances, with each ratio clipped to ``[-ratio_limit, ratio_limit]``. The model fitted
    on all entities is saved to ``output``.
    """
    active_entities = registry.with_dates(entities).filter(
        f"cancelled_on IS NULL OR year(cancelled_on) > {year}"
    )
    labels = active_entities.selectExpr(
        "registro_ans", f"string({registry.IS_CANCELLED}) AS label"
    )
    examples = _build_features(balances.filter(f"ano = {year}"), ratio_limit).join(
        labels, "registro_ans"
    )
    scored, model = cross_fit(materialize(examples), REG_PARAM)
    risks = materialize(
        scored.selectExpr("registro_ans", "boolean(label) AS cancelled", _RISK_EXPR)
    )
    if model:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            with_columns(risks, label="double(cancelled)")
        )
        log.info("Area under the ROC curve on held-out labels: %.3f", auc)
        save_model(model, output, year=year, ratio_limit=ratio_limit, held_out_auc=auc)
    return risks


def score_risk(balances: DataFrame, year: int, output: VersionedOutput) -> DataFrame:
    """Predict the ``risk`` of each entity that filed in ``year`` using the model saved by ``train_risk_model``."""
    model = PipelineModel.load(output.current_folders()[0])
    features = _build_features(
        balances.filter(f"ano = {year}"), output.manifest()["ratio_limit"]
    )
    return predict_probabilities(model, features).selectExpr("registro_ans", _RISK_EXPR)
