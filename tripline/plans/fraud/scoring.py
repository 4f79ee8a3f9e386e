"""Train and persist a fraud model, then reuse it to score new payments."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tripline.functions.times import calendar_parts
from tripline.models.boosting import GradientBoosting
from tripline.models.folds import Folds
from tripline.models.gaussian import LinearDiscriminant, NaiveBayes
from tripline.models.projections import fit_discriminants, project_on_discriminant
from tripline.models.scorers import FittedClassifier, Linear
from tripline.models.validation import with_prediction
from tripline.operators.encoding import one_hot_vector
from tripline.plans.fraud.inputs import (
    CATEGORICAL_FEATURES,
    MEASURE_COLUMNS,
    NUMERIC_FEATURES,
    one_hot_with_levels,
    read_transactions,
)
from tripline.runtime import run_concurrently, create_single_partition_df
from tripline.sources.exports import get_valid_records, parse_payment_lines, rejected
from tripline.sources.store import Store
from tripline.sources.tables import read_lines

MODEL = "model"

# Classifiers whose model size does not grow with the training data.
SerialisableModel = GradientBoosting | LinearDiscriminant | NaiveBayes

# Fallback that projects every payment to 0 when no discriminant separates the classes.
PLACEHOLDER_DISCRIMINANT = Linear(np.zeros(1), np.zeros(1))


@dataclass(frozen=True)
class FraudModel:
    """A fitted `classifier` with its category `levels` and training `parameters`."""

    levels: dict[str, list[str]]
    classifier: FittedClassifier
    parameters: dict[str, Any]

    @classmethod
    def fit(
        cls,
        payments: DataFrame,
        classifier: SerialisableModel = GradientBoosting(),
        project: bool = True,
    ) -> Self:
        """Train on all payments with a known outcome, applying an LDA projection by default."""
        features_df, levels = one_hot_with_levels(payments)
        folds = Folds.holdout(features_df, features_df.limit(0))
        steps = []
        if project:
            discriminants = fit_discriminants(folds)
            folds = project_on_discriminant(folds, discriminants)
            steps.append(discriminants.get(0, PLACEHOLDER_DISCRIMINANT))
        steps.append(classifier.fit(folds).get(0))
        if any(step is None for step in steps):
            raise ValueError(
                "a model needs settled and fraudulent payments that differ"
            )
        parameters = {
            "classifier": classifier.name,
            "project": project,
            **asdict(classifier),
        }
        return cls(levels, FittedClassifier(steps), parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written to `model_dir` by `save`."""
        payload = json.loads(
            Store(spark, model_dir).load(MODEL, "json string").first().json
        )
        classifier = FittedClassifier.from_plain(payload["steps"])
        return cls(payload["levels"], classifier, payload["parameters"])

    def save(self, spark: SparkSession, model_dir: str) -> DataFrame:
        """Write the model as JSON to the `model` table in `model_dir` and return that table."""
        steps = self.classifier.to_plain()
        model_json = json.dumps(
            {"parameters": self.parameters, "levels": self.levels, "steps": steps}
        )
        return Store(spark, model_dir).save(
            MODEL, create_single_partition_df(spark, [(model_json,)], "json string")
        )

    def transform(
        self, payments: DataFrame, passthrough_columns: Sequence[str] = ("txid",)
    ) -> DataFrame:
        """Score payments, returning `passthrough_columns`, `probability` and `prediction`.

        Rows with missing numeric features are dropped, and unseen categories are encoded as all
        zeros. The outcome column is not required. Supports streaming DataFrames.
        """
        valid_df = payments.withColumns(calendar_parts("creationdate")).dropna(
            subset=NUMERIC_FEATURES
        )
        features_df = valid_df.select(
            *passthrough_columns,
            one_hot_vector(NUMERIC_FEATURES, self.levels).alias("features"),
        )
        return with_prediction(self.classifier.transform(features_df)).drop("log_odds")


def fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = False,
) -> DataFrame:
    """Score all payments, including refused ones, with the model stored in `output_dir`.

    If no `model` is stored or `refit` is set, one is first trained on these payments and saved.
    """
    payments = read_transactions(spark, data_dir)
    store = Store(spark, output_dir)
    if refit or not store.has(MODEL):
        FraudModel.fit(payments).save(spark, store.folder)
    return FraudModel.load(spark, store.folder).transform(payments).distinct()


def fit_fraud_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    loss: str = "exponential",
    min_samples_split: int = 2,
) -> DataFrame:
    """Train gradient-boosted trees on LDA-projected historical payments and save to `model_dir`.

    `loss` is `exponential` or `logistic`, and a node needs `min_samples_split` rows to be split.
    """
    classifier = GradientBoosting(trees, depth, rate, loss, min_samples_split)
    return FraudModel.fit(read_transactions(spark, data_dir), classifier).save(
        spark, model_dir
    )


def _missing_feature_reason() -> Column:
    required_columns = [*MEASURE_COLUMNS, "creationdate", *CATEGORICAL_FEATURES]
    return coalesce(
        *(when(col(name).isNull(), f"missing {name}") for name in required_columns)
    )


def score_payment_exports(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Score the payment CSV exports with the model in `model_dir`, without reading training data.

    Duplicate and refused payments are also scored, and the outcome does not affect the score.
    Writes `scored_payments`, and `unscored_lines` with the reason each malformed or incomplete
    line was rejected. If `text_files` is set, raw CSV files are read from `data_dir`.
    """
    model = FraudModel.load(spark, model_dir)
    store = Store(spark, output_dir)
    parsed_df = parse_payment_lines(
        read_lines(spark, data_dir, "transaction_csv_lines", text_files)
    )
    validated_df = parsed_df.withColumn(
        "reason", coalesce("reason", _missing_feature_reason())
    )
    scores = model.transform(
        get_valid_records(validated_df), ["line_id", "txid", "simple_journal"]
    )
    saved_df, _ = run_concurrently(
        lambda: store.save("scored_payments", scores),
        lambda: store.save("unscored_lines", rejected(validated_df)),
    )
    return saved_df


def fraud_score_new_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    loss: str = "exponential",
    min_samples_split: int = 2,
) -> DataFrame:
    """Train and save a fraud model on historical payments, then load it to score the new exports.

    Runs `fit_fraud_model` followed by `score_payment_exports`, both writing to `output_dir`.
    """
    output_path = Store(spark, output_dir).folder
    fit_fraud_model(
        spark, data_dir, output_path, trees, depth, rate, loss, min_samples_split
    )
    return score_payment_exports(spark, data_dir, output_path, output_path)
