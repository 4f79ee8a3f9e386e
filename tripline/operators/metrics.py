"""Evaluation metrics for binary predictions and ranking scores against 0/1 labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from tripline.functions.numeric import ratio_or_zero, snap_to_zero
from tripline.functions.vectors import constant_array
from tripline.operators.ordering import OrderedGroups
from tripline.runtime import materialize_with_metrics

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
RATES = ["accuracy", "precision", "recall", "f1"]


def _confusion_aggregates(label: str, prediction: str, weight: Column) -> list[Column]:
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        coalesce(
            F.sum(when((col(label) == actual) & (col(prediction) == pred), weight)),
            lit(0),
        ).alias(name)
        for name, (actual, pred) in outcomes.items()
    ]


def confusion_counts(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group, optionally weighted by the `weight` column."""
    return df.groupBy(*by).agg(
        *_confusion_aggregates(label, prediction, col(weight) if weight else lit(1))
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; division by zero gives 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def with_pr_auc(rates: DataFrame) -> DataFrame:
    """Add `pr_area`, the trapezoidal area under a binary prediction's three-point PR curve."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    precision = col("precision")
    recall = col("recall")
    prevalence = ratio_or_zero(tp + fn, tp + fp + fn + tn)
    area = recall * (1 + precision) / 2 + (1 - recall) * (precision + prevalence) / 2
    return rates.withColumn("pr_area", area)


def with_class_sizes(counts: DataFrame) -> DataFrame:
    """Add the class totals `positives` and `negatives` to confusion counts."""
    return counts.withColumns(
        {"positives": expr("tp + fn"), "negatives": expr("fp + tn")}
    )


def with_diagnostic_metrics(counts: DataFrame) -> DataFrame:
    """Add diagnostic test metrics to confusion counts; undefined metrics are null."""
    tp, fp, fn, tn = (col(name).cast("double") for name in CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    sensitivity = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    metrics = {
        "accuracy": try_divide(tp + tn, total),
        "kappa": try_divide(
            2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
        "no_information_rate": try_divide(greatest(tp + fn, fp + tn), total),
        "mcnemar": try_divide((F.abs(fp - fn) - 1) ** 2, fp + fn),
        "sensitivity": sensitivity,
        "specificity": specificity,
        "ppv": try_divide(tp, tp + fp),
        "npv": try_divide(tn, tn + fn),
        "prevalence": try_divide(tp + fn, total),
        "detection_rate": try_divide(tp, total),
        "detection_prevalence": try_divide(tp + fp, total),
        "balanced_accuracy": (sensitivity + specificity) / 2,
    }
    return counts.withColumns(
        {name: snap_to_zero(value) for name, value in metrics.items()}
    )


def _cumulative_counts_by_score(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return class counts per distinct score, with totals and running sums by descending score."""
    has_score = col(score).isNotNull()
    score_counts, num_rows = materialize_with_metrics(
        df.groupBy(*by, col(score).alias("threshold"))
        .agg(
            count_if(has_score & (col(label) == 1)).alias("positives"),
            count_if(has_score & (col(label) == 0)).alias("negatives"),
            *extra_aggs,
        )
        .withColumn("_falling", -col("threshold"))
    )
    ordered = OrderedGroups.of(score_counts, ["_falling"], by, num_rows)
    return ordered.running_totals("positives", "negatives").result()


def curve_points(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC and PR curve points, flagging the rows at or above each distinct score."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return _cumulative_counts_by_score(
        df.dropna(subset=score), label, score, by
    ).select(
        *by,
        "threshold",
        (tp + fp).alias("flagged"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_positives").alias("tpr"),
        try_divide(fp, "total_negatives").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
        ratio_or_zero(tp, col("total_positives")).alias("recall"),
    )


def _auc_aggregates() -> list[Column]:
    """Return ROC and PR AUC aggregates over the output of `_cumulative_counts_by_score`.

    Both are null unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    tp = col("running_positives")
    flagged = expr("running_positives + running_negatives")
    prev_precision = coalesce(
        try_divide(tp - positives, flagged - positives - negatives), lit(1.0)
    )
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    trapezoid_sum = F.sum(positives * (try_divide(tp, flagged) + prev_precision) / 2)
    return [
        try_divide(F.sum(negatives * (tp - positives / 2)), num_pairs).alias("roc_auc"),
        when(num_pairs > 0, trapezoid_sum / F.sum(positives)).alias("pr_area"),
    ]


def compute_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class sizes and exact ROC and PR AUC per group; tied scores get half credit."""
    sizes = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return (
        _cumulative_counts_by_score(df, label, score, by)
        .groupBy(*by)
        .agg(*sizes, *_auc_aggregates())
    )


def evaluate(
    df: DataFrame, label: str, score: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and rates from predictions, and ROC and PR AUC from scores."""
    score_counts = _cumulative_counts_by_score(
        df, label, score, by, _confusion_aggregates(label, prediction, lit(1))
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in CONFUSION_COLUMNS)
    return with_rates(score_counts.groupBy(*by).agg(*totals, *_auc_aggregates()))


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: str,
    thresholds: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Compute confusion counts, TPR, FPR, FNR and TNR at each `threshold`.

    Scores at or above a threshold are predicted positive. Rows are bucketed once by the number
    of thresholds they meet, so a group is reduced to one row per threshold before any window runs.
    """
    grid = constant_array(sorted(thresholds), "double")
    bucket = size(F.filter(grid, lambda threshold: threshold <= col(score)))
    bucket_counts = df.groupBy(*by, bucket.alias("step")).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    window = Window.partitionBy(*by).orderBy("step")
    predicted_positive = window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    predicted_negative = window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_counts.select(
        *by, explode(sequence(lit(0), lit(len(thresholds)))).alias("step")
    )
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return (
        bucket_counts.unionByName(all_buckets, allowMissingColumns=True)
        .fillna(0, ["positives", "negatives"])
        .groupBy(*by, "step")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .select(
            *by,
            get(grid, col("step") - 1).alias("threshold"),
            F.sum("positives").over(predicted_positive).alias("tp"),
            F.sum("negatives").over(predicted_positive).alias("fp"),
            F.sum("positives").over(predicted_negative).alias("fn"),
            F.sum("negatives").over(predicted_negative).alias("tn"),
        )
        .filter(col("threshold").isNotNull())
        .withColumns(
            {
                "tpr": try_divide(tp, tp + fn),
                "fpr": try_divide(fp, fp + tn),
                "fnr": try_divide(fn, tp + fn),
                "tnr": try_divide(tn, fp + tn),
            }
        )
    )
