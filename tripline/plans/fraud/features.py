"""Payment feature engineering jobs: encoding, vectors, folds, projections and neighbour search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, posexplode

from tripline.functions.times import calendar_parts
from tripline.functions.vectors import aggregate_elementwise
from tripline.models.folds import Folds
from tripline.models.projections import discriminant_scores, principal_components
from tripline.models.smote import synthetic_rows
from tripline.operators.encoding import ordinal_encode
from tripline.operators.neighbours import nearest_neighbours_excluding_self
from tripline.operators.sampling import assign_folds
from tripline.operators.scaling import scale_to_unit_range
from tripline.plans.fraud.inputs import (
    COMPACT_FEATURES,
    REFUSED,
    TEXT_COLUMNS,
    compact_matrix,
    one_hot_matrix,
    outcome_is,
    read_transactions,
    unsettled_label,
)
from tripline.runtime import materialize, materialize_with_metrics
from tripline.sources.store import Store


def _full_dataset_fold(spark: SparkSession, data_dir: str) -> Folds:
    features_df = one_hot_matrix(read_transactions(spark, data_dir))
    return Folds.holdout(features_df, features_df)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categories and ids as dense integer codes in byte order, preserving nulls."""
    transactions = read_transactions(spark, data_dir).select("txid", *TEXT_COLUMNS)
    return ordinal_encode(transactions, TEXT_COLUMNS).distinct()


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model feature vectors: eight numeric features, then one-hot encoded categories."""
    return one_hot_matrix(read_transactions(spark, data_dir)).withColumnRenamed(
        "id", "txid"
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the numeric features of every transaction to the range 0 to 1."""
    calendar = calendar_parts("creationdate")
    features = ["bin", "amount", "cvcresponsecode", *calendar]
    features_df = (
        read_transactions(spark, data_dir)
        .withColumns(calendar)
        .select("txid", *features)
    )
    return scale_to_unit_range(features_df, features).distinct()


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Split payments into folds in id order, stratified by label to preserve class balance."""
    payments = read_transactions(spark, data_dir).filter(~outcome_is(REFUSED))
    labelled_df, row_count = materialize_with_metrics(
        payments.select("txid", unsettled_label()).distinct()
    )
    return assign_folds(labelled_df, folds, ["txid"], ["label"], row_count)


def fraud_feature_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export 14 numeric features and the label of each payment as text for other tools.

    Writes `features`: one space-delimited line per payment, with no header.
    """
    features_df = materialize(
        compact_matrix(read_transactions(spark, data_dir)).drop("card")
    )
    line = concat_ws(" ", col("features").cast("array<string>"), "label")
    Store(spark, output_dir).save_text("features", features_df, line)
    return features_df


def card_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each of the 14 numeric payment features per card."""
    means = aggregate_elementwise("avg", "features", len(COMPACT_FEATURES))
    grouped_by_card = compact_matrix(read_transactions(spark, data_dir)).groupBy("card")
    return grouped_by_card.agg(count("*").alias("transactions"), means.alias("means"))


def smote_oversample(
    spark: SparkSession, data_dir: str, neighbours: int = 5, seed: int = 0
) -> DataFrame:
    """Generate SMOTE samples that balance the classes by interpolating minority neighbours."""
    return synthetic_rows(
        _full_dataset_fold(spark, data_dir), neighbours, seed
    ).selectExpr(
        "synthetic_id",
        "label",
        "base_id AS base_txid",
        "neighbour_id AS neighbour_txid",
        "gap",
        "features",
    )


def pca_project(spark: SparkSession, data_dir: str, components: int = 100) -> DataFrame:
    """Project the feature vectors onto their leading principal components."""
    features_df = one_hot_features(spark, data_dir)
    projection = principal_components(features_df, "features", components)
    return features_df.select("txid", "label", projection.alias("components"))


def lda_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project feature vectors onto the linear discriminant separating fraud from non-fraud."""
    fold = _full_dataset_fold(spark, data_dir)
    score = discriminant_scores(fold)[0].alias("score")
    return fold.test.select(col("id").alias("txid"), "label", score)


def approx_fraud_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = 0.5
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each payment.

    Searches fewer candidates than an exact join. Each distance is at most 1 / `reach` times the
    exact neighbour's distance, so a `reach` of 1 gives exact results.
    """
    fold = _full_dataset_fold(spark, data_dir)
    neighbours_df = nearest_neighbours_excluding_self(fold.test, fold.train, k, reach)
    return neighbours_df.select(
        "id", posexplode("neighbours").alias("place", "near")
    ).selectExpr(
        "id AS txid",
        "place + 1 AS rank",
        "near.id AS neighbour_txid",
        "sqrt(near.squared) AS distance",
        "near.label AS neighbour_label",
    )
