"""Evaluation of out-of-fold predictions and logging of run metrics."""

import json
from collections.abc import Sequence
from dataclasses import fields
from functools import reduce
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tripline.functions.labels import threshold_flag
from tripline.models.folds import Classifier
from tripline.operators.metrics import evaluate
from tripline.runtime import materialize
from tripline.sources.store import Store

RUN_LOG = "run_log"


class PreprocessingConfig(NamedTuple):
    """A run's preprocessing settings: encoding, number of folds and whether SMOTE was applied."""

    encoding: str
    folds: int
    oversampled: bool = False


class Run(NamedTuple):
    """A classifier's predictions for all folds."""

    classifier: Classifier
    predictions: DataFrame
    setting: PreprocessingConfig


def score_column(predictions: DataFrame) -> str:
    """Return the column to rank by: log odds if present, as probabilities saturate at 0 and 1."""
    return "log_odds" if "log_odds" in predictions.columns else "probability"


def with_prediction(predictions: DataFrame) -> DataFrame:
    """Add `prediction`: 1 if the positive class probability exceeds 0.5, otherwise 0."""
    score_col = score_column(predictions)
    threshold = 0.0 if score_col == "log_odds" else 0.5
    return predictions.withColumn(
        "prediction", threshold_flag(col(score_col), threshold)
    )


def _get_model_params(model: Any) -> Any:
    if isinstance(model, Estimator):
        params = {
            param.name: str(value) for param, value in model.extractParamMap().items()
        }
        return {type(model).__name__: params}
    return {field.name: getattr(model, field.name) for field in fields(model)}


def _with_run_tags(run: Run) -> DataFrame:
    scored = with_prediction(run.predictions).select(
        "label", "prediction", col(score_column(run.predictions)).alias("score")
    )
    # Add an unlabelled row so runs with no predictions are still logged. It does not affect metrics.
    placeholder_df = scored.sparkSession.range(1, numPartitions=1).select()
    tags = {
        "classifier": run.classifier.name,
        "parameters": json.dumps(run.classifier, default=_get_model_params),
        **run.setting._asdict(),
    }
    combined_df = scored.unionByName(placeholder_df, allowMissingColumns=True)
    return combined_df.withColumns({name: lit(value) for name, value in tags.items()})


def log_runs(store: Store, runs: Sequence[Run]) -> DataFrame:
    """Evaluate each run, append the metrics to the store's run log and return them.

    Predictions from all folds are pooled and evaluated once. With few positives per fold, this
    is more stable than averaging per-fold metrics.
    """
    pooled = reduce(DataFrame.unionByName, map(_with_run_tags, runs))
    tag_cols = ["classifier", "parameters", *PreprocessingConfig._fields]
    metrics = materialize(evaluate(pooled, "label", "score", "prediction", tag_cols))
    store.log(
        RUN_LOG, metrics.withColumn("logged_at", current_timestamp()), by="classifier"
    )
    return metrics


def read_run_log(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """Read the run log in `output_dir`, or the default log shared by jobs run without one."""
    return Store(spark, Store(spark, output_dir).log_folder).load(RUN_LOG)
