"""Attack detection by forecasting each signal from its training blocks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, count, lit, size

from tripline.functions.labels import threshold_flag
from tripline.models.arma import (
    evaluate_ar_orders,
    describe_series,
    fit_arma,
    with_forecast,
    with_forecast_list,
)
from tripline.operators.lookups import lookup_join
from tripline.operators.metrics import (
    confusion_counts,
    with_diagnostic_metrics,
    with_rates,
)
from tripline.operators.series import decompose
from tripline.plans.sensors.residuals import residual_alarm_flag, self_scaled_residuals
from tripline.plans.sensors.sets import (
    BLOCK_EXPORT,
    PLANT_KEYS,
    PLANT_SIGNAL_KEYS,
    TEST,
    TRAIN,
    SensorSets,
    unpivot_blocks,
)
from tripline.runtime import run_concurrently, materialize
from tripline.sources.store import Store

# Readings per block, blocks per plant cycle, and the alarm threshold in standard deviations.
BLOCK_ROWS = 900
BLOCKS_PER_HOUR = 4
ALARM_DEVIATIONS = 2

# A vote raises an alarm when flagged signals outnumber unflagged ones by more than its margin.
MAJORITY_MARGIN, LENIENT_MARGIN = 0, -16

PLANT_BLOCK_KEYS = ["plant_id", "block"]


def _read_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_blocks(SensorSets.read(spark, data_dir).blocks(BLOCK_ROWS, TRAIN))


def _split_train_test(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    series = materialize(unpivot_blocks(blocks))
    return series.filter(col("split") == TRAIN), series.filter(col("split") == TEST)


def _describe_valid_series(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return training statistics for the series that are complete in both splits.

    At least two training blocks are required to compute a standard deviation.
    """
    test_stats = describe_series(test, PLANT_SIGNAL_KEYS).filter("complete")
    train_stats = describe_series(train, PLANT_SIGNAL_KEYS).filter(
        "complete AND blocks >= 2"
    )
    return materialize(train_stats.join(test_stats, PLANT_SIGNAL_KEYS, "left_semi"))


def _with_threshold(test: DataFrame, train_stats: DataFrame) -> DataFrame:
    threshold = (ALARM_DEVIATIONS * col("deviation")).alias("threshold")
    return lookup_join(
        test,
        train_stats.select(*PLANT_SIGNAL_KEYS, "mean", threshold),
        PLANT_SIGNAL_KEYS,
    )


def _forecast_error_flag(forecast_col: str) -> Column:
    return threshold_flag(F.abs(col(forecast_col) - col("value")), col("threshold"))


def _signal_alarms(
    train: DataFrame, test: DataFrame, train_stats: DataFrame
) -> DataFrame:
    models = fit_arma(train, train_stats, PLANT_SIGNAL_KEYS)
    forecasts = with_forecast(
        _with_threshold(test, train_stats), models, PLANT_SIGNAL_KEYS
    )
    return forecasts.withColumn("signal_alarm", _forecast_error_flag("forecast"))


def _majority_vote(alarm_count: Column, signal_count: Column, margin: int) -> Column:
    return threshold_flag(2 * alarm_count - signal_count, margin)


def _evaluate_detectors(alarms: DataFrame, detector_cols: list[str]) -> DataFrame:
    predictions = alarms.unpivot(
        ["plant_id", "attack"], detector_cols, "detector", "alarm"
    )
    counts = confusion_counts(predictions, "attack", "alarm", ["plant_id", "detector"])
    return with_diagnostic_metrics(with_rates(counts))


def arma_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exported_blocks: bool = False,
    lenient_margin: int = LENIENT_MARGIN,
) -> DataFrame:
    """Fit an ARMA model per signal and detect attacks by voting on forecast-error alarms.

    With `exported_blocks`, `data_dir` is an output directory of `sensor_block_export`. Writes
    `signal_alarms`, `block_alarms`, and their metrics as `signal_scores` and `vote_scores`.
    """
    store = Store(spark, output_dir)
    if exported_blocks:
        blocks = BLOCK_EXPORT.load(Store(spark, data_dir))
    else:
        blocks = SensorSets.read(spark, data_dir, store).blocks(BLOCK_ROWS)
    train, test = _split_train_test(blocks)
    block_window = Window.partitionBy(*PLANT_BLOCK_KEYS)
    vote_counts = F.sum("signal_alarm").over(block_window), count("*").over(
        block_window
    )
    predictions = _signal_alarms(
        train, test, _describe_valid_series(train, test)
    ).select(
        *PLANT_SIGNAL_KEYS,
        *("block", "attack", col("value").alias("actual")),
        *("threshold", "forecast", "signal_alarm"),
        _majority_vote(*vote_counts, MAJORITY_MARGIN).alias("majority_alarm"),
        _majority_vote(*vote_counts, lenient_margin).alias("lenient_alarm"),
    )
    alarms = store.save("signal_alarms", predictions)
    vote_cols = ["majority_alarm", "lenient_alarm"]
    block_alarms = alarms.select(*PLANT_BLOCK_KEYS, "attack", *vote_cols).distinct()
    signal_confusion = confusion_counts(
        alarms, "attack", "signal_alarm", PLANT_SIGNAL_KEYS
    )
    run_concurrently(
        lambda: store.save("block_alarms", block_alarms),
        lambda: store.save("signal_scores", with_diagnostic_metrics(signal_confusion)),
        lambda: store.save("vote_scores", _evaluate_detectors(block_alarms, vote_cols)),
    )
    return alarms


def detector_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    margin: int = LENIENT_MARGIN,
) -> DataFrame:
    """Compare the PCA and ARMA detectors on the same 15-minute test blocks.

    A signal that cannot be scored in a block counts as unflagged. Writes `detector_scores` against
    the labels, and `detector_agreement`, which treats the ARMA alarms as ground truth.
    """
    store = Store(spark, output_dir)
    datasets = SensorSets.read(spark, data_dir, store).sorted_once()
    blocks = datasets.blocks(BLOCK_ROWS)

    def compute_pca_residuals() -> DataFrame:
        signal_count = size(array_remove("kept", False)).alias("voters")
        test_blocks = blocks.filter(col("split") == TEST)
        return self_scaled_residuals(
            datasets,
            test_blocks.select(*PLANT_BLOCK_KEYS, "attack", signal_count, "signals"),
        )

    def count_arma_alarms() -> DataFrame:
        train, test = _split_train_test(blocks)
        train_stats = describe_series(train, PLANT_SIGNAL_KEYS).dropna(
            subset="deviation"
        )
        alarms = _signal_alarms(train, test, train_stats)
        return alarms.groupBy(*PLANT_BLOCK_KEYS).agg(
            F.sum("signal_alarm").alias("alarming")
        )

    residuals, alarm_counts = run_concurrently(compute_pca_residuals, count_arma_alarms)
    predictions = residuals.join(alarm_counts, PLANT_BLOCK_KEYS, "left").select(
        *PLANT_BLOCK_KEYS,
        "attack",
        "residual",
        residual_alarm_flag().alias("pca_alarm"),
        _majority_vote(coalesce("alarming", lit(0)), col("voters"), margin).alias(
            "arma_alarm"
        ),
    )
    alarms = materialize(predictions)
    agreement = with_diagnostic_metrics(
        confusion_counts(alarms, "arma_alarm", "pca_alarm", PLANT_KEYS)
    )
    scores = _evaluate_detectors(alarms, ["pca_alarm", "arma_alarm"])
    run_concurrently(
        lambda: store.save("detector_agreement", agreement),
        lambda: store.save("detector_scores", scores),
    )
    return alarms


def arma_fit_forecast(
    spark: SparkSession, data_dir: str, criterion: str = "aicc"
) -> DataFrame:
    """Select and fit an ARMA model per signal, then forecast all test blocks.

    The forecast origin is the last training block.
    """
    train, test = _split_train_test(SensorSets.read(spark, data_dir).blocks(BLOCK_ROWS))
    train_stats = describe_series(train, PLANT_SIGNAL_KEYS).filter(
        "complete AND varies AND blocks >= 4"
    )
    horizons = test.groupBy(*PLANT_SIGNAL_KEYS).agg(count("*").alias("horizon"))
    models = fit_arma(train, train_stats, PLANT_SIGNAL_KEYS, criterion)
    models = models.join(horizons, PLANT_SIGNAL_KEYS, "left").fillna(0, "horizon")
    return with_forecast_list(models, "horizon").select(
        *PLANT_SIGNAL_KEYS, "blocks", "mean", "ar", "ma", "sigma2", "aicc", "forecast"
    )


def ar_order_sweep(
    spark: SparkSession, data_dir: str, max_order: int = 10
) -> DataFrame:
    """Compare autoregressive models up to `max_order` by AIC for each signal."""
    train = _read_training_series(spark, data_dir)
    train_stats = describe_series(train, PLANT_SIGNAL_KEYS).filter("complete")
    return evaluate_ar_orders(train, train_stats, PLANT_SIGNAL_KEYS, max_order).select(
        *PLANT_SIGNAL_KEYS, "ar_order", "blocks", "sigma2", "aic", "best"
    )


def signal_alarm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each signal as a detector with a two-sigma threshold around its training mean."""
    train, test = _split_train_test(SensorSets.read(spark, data_dir).blocks(BLOCK_ROWS))
    alarms = _with_threshold(test, _describe_valid_series(train, test)).withColumn(
        "alarm", _forecast_error_flag("mean")
    )
    return with_diagnostic_metrics(
        confusion_counts(alarms, "attack", "alarm", PLANT_SIGNAL_KEYS)
    )


def seasonal_decompose(
    spark: SparkSession, data_dir: str, period: int = BLOCKS_PER_HOUR
) -> DataFrame:
    """Decompose each training series into trend, seasonality (hourly by default) and residual."""
    series = _read_training_series(spark, data_dir).select(
        *PLANT_SIGNAL_KEYS, "block", "value"
    )
    return decompose(series, "block", period, PLANT_SIGNAL_KEYS)
