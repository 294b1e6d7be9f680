"""Classify an entity's business type from the distribution of its balances across accounts."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.workspace import materialize
from quarterbook.models.training import (
    assign_feature_indices,
    predict_probabilities,
    cross_fit,
    save_model,
    build_share_profiles,
    with_features,
)
from quarterbook.sources.store import VersionedOutput

log = logging.getLogger(__name__)

# No account is dropped. If more accounts than this are used by multiple entities, the rarest share feature indices.
MAX_CELLS = 2048
REG_PARAM = 0.1


def _aggregate_account_sizes(balances: DataFrame) -> DataFrame:
    renamed = balances.withColumnRenamed("account", "code")
    return materialize(
        aggregate(renamed, ["registro_ans", "code"], amount="sum(abs(closing))")
    )


def _build_features(
    account_sizes: DataFrame, feature_indices: DataFrame, width: int
) -> DataFrame:
    """Build features from the square roots of the account shares, so that small accounts still carry weight."""
    profiles = build_share_profiles(account_sizes, feature_indices, width)
    return with_features(profiles, "transform(profile, share -> sqrt(share))").drop(
        "profile"
    )


def _select_top_prediction(scored: DataFrame) -> DataFrame:
    candidates = "transform(map_entries(chances), entry -> struct(entry.value AS chance, entry.key AS name))"
    best = with_columns(scored, best=f"array_max({candidates})")
    return with_columns(
        best, predicted_type="best.name", confidence="best.chance"
    ).drop("best", "chances", "features")


def impute_types(
    balances: DataFrame, entities: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Return each filer's ``known_type`` and out-of-fold ``predicted_type``, and save the model to ``output``."""
    account_sizes = _aggregate_account_sizes(balances)
    # An account code used by only one entity cannot generalize, so such accounts are pooled.
    feature_indices, width = assign_feature_indices(
        account_sizes, MAX_CELLS, min_entities=2
    )
    labels = entities.selectExpr("registro_ans", "modalidade AS label")
    examples = materialize(
        _build_features(account_sizes, feature_indices, width).join(
            labels, "registro_ans", "left"
        )
    )
    scored, model = cross_fit(examples, REG_PARAM)
    predictions = materialize(
        _select_top_prediction(scored).withColumnRenamed("label", "known_type")
    )
    if model:
        accuracy = predictions.selectExpr(
            "avg(double(known_type = predicted_type))"
        ).first()[0]
        log.info("Business types predicted right on held-out labels: %s", accuracy)
        save_model(
            model, output, feature_indices, width=width, held_out_accuracy=accuracy
        )
    return predictions


def predict_types(balances: DataFrame, output: VersionedOutput) -> DataFrame:
    """Predict each filer's business type using the model saved by ``impute_types``."""
    [model_dir] = output.current_folders()
    feature_indices = output.spark.read.parquet(f"{model_dir}/cells")
    features = _build_features(
        _aggregate_account_sizes(balances), feature_indices, output.manifest()["width"]
    )
    return _select_top_prediction(
        predict_probabilities(PipelineModel.load(model_dir), features)
    )
