"""Cluster entities into peer groups with a similar mix of claims expenses, regardless of size."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import ratio, total
from quarterbook.models.training import (
    assign_feature_indices,
    build_share_profiles,
    with_features,
)
from quarterbook.operators.accounts import CLAIMS_ACCOUNT
from quarterbook.session import run_concurrently

# k-means can converge to a poor local optimum, so keep the best of several seeded runs.
STARTS = 3
# Cap on the number of features. A numeric chart of accounts has at most 111 codes, so each gets its own index.
MAX_CELLS = 512


def _fit_best_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    estimators = [
        KMeans(k=k, seed=seed, maxIter=50, predictionCol="cluster")
        for seed in range(STARTS)
    ]
    fit_tasks = (partial(estimator.fit, features_df) for estimator in estimators)
    return min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def _compute_cluster_stats(
    amounts: DataFrame, assignments_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute exact distances and centroids over all codes, from sparse input with one row per entity and code."""
    shares_df = with_columns(
        lookup_join(amounts, assignments_df, ["registro_ans"], "inner"),
        share=ratio("amount", "whole"),
    )
    share_sums_df = aggregate(shares_df, ["cluster", "code"], shares="sum(share)")
    sums_with_size_df = lookup_join(
        share_sums_df,
        aggregate(assignments_df, ["cluster"], n_entities="count(*)"),
        ["cluster"],
        "inner",
    )
    centroids_df = materialize(
        sums_with_size_df.selectExpr(
            "cluster", "n_entities", "code", "shares / n_entities AS mean_share"
        )
    )
    norms_df = aggregate(
        centroids_df, ["cluster"], n_codes="count(*)", norm="sum(pow(mean_share, 2))"
    )
    entity_stats_df = aggregate(
        lookup_join(shares_df, centroids_df, ["cluster", "code"], "inner"),
        ["registro_ans", "cluster"],
        n_used="count(*)",
        used_norm="sum(pow(mean_share, 2))",
        squares="sum(pow(share - mean_share, 2))",
    )
    # An entity's share of an unused code is zero, so that code adds its squared mean share to the squared distance.
    distance_expr = "sqrt(squares + IF(n_used = n_codes, 0, greatest(norm - used_norm, 0))) AS distance"
    return (
        lookup_join(entity_stats_df, norms_df, ["cluster"], "inner").selectExpr(
            "registro_ans", "cluster", distance_expr
        ),
        centroids_df,
    )


def cluster_by_claims_mix(
    balances_df: DataFrame, k: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Cluster entities by the shares of their leaf claims accounts, from ``accounts.balances_with_leaves``.

    Returns each entity's ``cluster`` and ``distance`` to the centroid, and each cluster's size and mean share per code.
    """
    leaves_df = balances_df.filter(
        f"is_leaf AND startswith(account, '{CLAIMS_ACCOUNT}') AND closing > 0"
    )
    coded_df = with_columns(leaves_df, code="left(account, 4)")
    amounts_df = materialize(
        aggregate(coded_df, ["registro_ans", "code"], amount=total("closing"))
    )
    feature_indices_df, width = assign_feature_indices(amounts_df, MAX_CELLS)
    features_df = materialize(
        with_features(
            build_share_profiles(amounts_df, feature_indices_df, width), "profile"
        ).drop("profile")
    )
    assignments_df = (
        _fit_best_kmeans(features_df, k).transform(features_df)
        if width > 1
        else with_columns(features_df, cluster="0")
    )
    totals_df = aggregate(amounts_df, ["registro_ans"], whole=total("amount"))
    return _compute_cluster_stats(
        amounts_df,
        materialize(assignments_df.drop("features").join(totals_df, "registro_ans")),
    )
