"""Descriptive statistics of the plants' signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    posexplode,
)

from tripline.functions.numeric import snap_to_zero
from tripline.operators.moments import correlations
from tripline.operators.profiling import normality, value_summary
from tripline.plans.sensors.sets import (
    PLANT_KEYS,
    PLANT_SPLIT_KEYS,
    SensorSets,
    read_readings,
    signal_name,
)


def _explode_signals(readings_df: DataFrame, key_cols: list[str]) -> DataFrame:
    return readings_df.select(*key_cols, posexplode("signals").alias("entry", "value"))


def summarise_splits(readings_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last readings' timestamps per plant and split."""
    return readings_df.groupBy(*PLANT_SPLIT_KEYS).agg(
        count("*").alias("readings"),
        min_by("ts", "reading_id").alias("first_ts"),
        max_by("ts", "reading_id").alias("last_ts"),
    )


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile signals per plant and split: time span, range, and row, null and distinct counts."""
    readings_df = SensorSets.read(spark, data_dir).rows()
    split_stats_df = summarise_splits(readings_df)
    signal_stats_df = value_summary(
        _explode_signals(readings_df, PLANT_SPLIT_KEYS),
        "value",
        [*PLANT_SPLIT_KEYS, "entry"],
    )
    return signal_stats_df.join(split_stats_df, PLANT_SPLIT_KEYS).select(
        *PLANT_SPLIT_KEYS,
        signal_name(),
        *("readings", "first_ts", "last_ts"),
        *("missing", "distinct_values", "minimum", "maximum"),
    )


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise signal correlations per plant, using readings where both are non-null."""
    pair_names = signal_name("first"), signal_name("second")
    return correlations(read_readings(spark, data_dir), "signals", PLANT_KEYS).select(
        "plant_id",
        least(*pair_names).alias("signal_a"),
        greatest(*pair_names).alias("signal_b"),
        col("size").alias("readings"),
        snap_to_zero(col("correlation")).alias("correlation"),
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each signal of each recording for normality, using skewness and kurtosis."""
    recording_keys = ["plant_id", "recording"]
    values_df = _explode_signals(read_readings(spark, data_dir), recording_keys)
    return normality(values_df, "value", [*recording_keys, "entry"]).select(
        *recording_keys,
        signal_name(),
        col("size").alias("readings"),
        *("skewness", "kurtosis", "k2", "p_value"),
    )
