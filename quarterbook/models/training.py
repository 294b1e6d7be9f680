"""Shared training utilities: share-based feature vectors, out-of-fold prediction and model persistence."""

from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, map_from_arrays

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import with_global_row_number
from quarterbook.session import run_concurrently
from quarterbook.sources.store import VersionedOutput

NUM_FOLDS = 4
_NO_FOLD = -1


def assign_feature_indices(
    amounts_df: DataFrame, max_index: int, min_entities: int = 1
) -> tuple[DataFrame, int]:
    """Return a table mapping each ``code`` to its feature index (``cell``), and the feature vector's width.

    Indices start at 1 in descending order of frequency and wrap around after ``max_index``, so collisions only come
    from rare codes. Index 0 is reserved for codes used by fewer than ``min_entities`` entities, which are not listed.
    """
    code_counts_df = aggregate(amounts_df, ["code"], n_entities="count(*)").filter(
        f"n_entities >= {min_entities}"
    )
    ranked_df = with_global_row_number(code_counts_df, ["n_entities DESC", "code"])
    return ranked_df.selectExpr(
        "code", f"int(1 + (pos - 1) % {max_index}) AS cell"
    ), 1 + min(ranked_df.count(), max_index)


def build_share_profiles(
    amounts_df: DataFrame, feature_indices_df: DataFrame, width: int
) -> DataFrame:
    """Build each entity's ``profile`` array: its share of total ``amount`` per index, or zeros if the total is zero."""
    indexed_df = lookup_join(amounts_df, feature_indices_df, ["code"]).fillna(0, "cell")
    sums_df = aggregate(
        indexed_df, ["registro_ans", "cell"], cents="double(sum(amount) * 100)"
    )
    cents_by_index_expr = "map_from_entries(collect_list((cell, cents)))"
    entities_df = aggregate(
        sums_df, ["registro_ans"], parts=cents_by_index_expr, whole="sum(cents)"
    )
    profile_expr = f"transform(sequence(0, {width - 1}), cell -> coalesce(try_divide(parts[cell], whole), 0D)) AS profile"
    return entities_df.selectExpr("registro_ans", profile_expr)


def with_features(df: DataFrame, array_expr: str) -> DataFrame:
    """Add the ``features`` vector column from a SQL array expression."""
    return df.withColumn("features", array_to_vector(expr(array_expr)))


def save_model(
    model: MLWritable,
    output: VersionedOutput,
    feature_indices_df: DataFrame | None = None,
    **metadata,
) -> str:
    """Publish a fitted model with optional feature indices and ``metadata``; return the path to load it from."""
    version = output.next_version()
    model.write().save(f"{output.path}/{version}")
    if feature_indices_df is not None:
        feature_indices_df.write.parquet(f"{output.path}/{version}/cells")
    output.publish(version, **metadata)
    return f"{output.path}/{version}"


def predict_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``chances``, a map from each class label to its predicted probability."""
    labels = lit(model.stages[0].labels)
    scored_df = model.transform(df).withColumn(
        "chances", map_from_arrays(labels, vector_to_array("probability"))
    )
    return scored_df.selectExpr(*df.columns, "chances")


def cross_fit(
    examples_df: DataFrame, penalty: float
) -> tuple[DataFrame, PipelineModel | None]:
    """Predict each entity's string ``label`` out of fold from its ``features``.

    Returns every example's class probabilities (``chances``) and the model fitted on all labelled examples, which
    also scores the unlabelled ones. The probabilities are null where no other example has a label.
    """
    hashed_df = with_columns(
        examples_df.filter("label IS NOT NULL"), shuffled="xxhash64(registro_ans)"
    )
    # Assign folds round-robin so that no fold has an empty training set, even with very few examples.
    folds_df = with_columns(
        with_global_row_number(hashed_df, ["shuffled", "registro_ans"]),
        fold=f"(pos - 1) % {NUM_FOLDS}",
    )
    n_labelled = folds_df.count()
    unlabelled_df = examples_df.filter("label IS NULL")
    output_columns = ["registro_ans", "label", "chances"]
    unscored_df = with_columns(
        examples_df, chances="cast(NULL AS map<string,double>)"
    ).selectExpr(*output_columns)
    if n_labelled == 0:
        return unscored_df, None

    def fit_and_predict(holdout_fold: int) -> tuple[PipelineModel, DataFrame]:
        indexer = StringIndexer(
            inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
        )
        classifier = LogisticRegression(
            labelCol="label_index",
            family="multinomial",
            regParam=penalty,
            maxIter=30,
            tol=1e-3,
        )
        model = Pipeline(stages=[indexer, classifier]).fit(
            folds_df.filter(f"fold != {holdout_fold}")
        )
        holdout_df = (
            folds_df.filter(f"fold = {holdout_fold}")
            if holdout_fold != _NO_FOLD
            else unlabelled_df
        )
        return model, predict_probabilities(model, holdout_df).selectExpr(
            *output_columns
        )

    folds = [_NO_FOLD, *range(NUM_FOLDS if n_labelled > 1 else 0)]
    models, prediction_dfs = zip(
        *run_concurrently(
            examples_df.sparkSession,
            *(partial(fit_and_predict, fold) for fold in folds),
        )
    )
    if n_labelled == 1:
        prediction_dfs += (unscored_df.filter("label IS NOT NULL"),)
    return reduce(DataFrame.union, prediction_dfs), models[0]
