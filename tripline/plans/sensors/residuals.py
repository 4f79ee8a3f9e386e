"""Attack detection using each reading's PCA residual from the normal-operation subspace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    posexplode,
)

from tripline.functions.labels import threshold_flag
from tripline.functions.numeric import integer_divide, snap_to_zero
from tripline.functions.vectors import apply_mask
from tripline.models.subspace import (
    fit_subspaces,
    prepare_residual_models,
    with_residuals,
)
from tripline.operators.lookups import lookup_join
from tripline.operators.metrics import (
    confusion_counts,
    threshold_sweep,
    with_pr_auc,
    with_rates,
)
from tripline.operators.quantiles import Distribution
from tripline.operators.sampling import random_split
from tripline.operators.scaling import fit_scales
from tripline.operators.series import flagged_runs
from tripline.plans.sensors.preparation import sensor_load, source_line_id
from tripline.plans.sensors.sets import (
    PLANT_KEYS,
    TEST,
    TRAIN,
    SensorSets,
    signal_names,
)
from tripline.runtime import run_concurrently, materialize, materialize_with_metrics
from tripline.sources.store import Store

# Readings per training block, warm-up blocks per plant, and the residual alarm threshold.
BLOCK_ROWS = 120
WARM_UP_BLOCKS = 35
RESIDUAL_THRESHOLD = 7.0


def training_blocks(sets: SensorSets) -> DataFrame:
    """Return two-minute training means, flagging the initial blocks (at most half) as `warm_up`."""
    block_count = integer_divide(col("split_rows") + BLOCK_ROWS - 1, BLOCK_ROWS)
    is_warm_up = col("block") < least(
        integer_divide(block_count, 2), lit(WARM_UP_BLOCKS)
    )
    means_df = sets.blocks(BLOCK_ROWS, TRAIN)
    return means_df.select(
        "plant_id", "block", "readings", is_warm_up.alias("warm_up"), "signals"
    )


def fit_plant_models(sets: SensorSets) -> DataFrame:
    """Fit a subspace model for each plant whose training blocks have non-zero variance."""
    return fit_subspaces(training_blocks(sets), "signals", PLANT_KEYS)


def residual_alarm_flag(threshold: float = RESIDUAL_THRESHOLD) -> Column:
    """Return a flag that is 1 when `residual` is at or above the threshold."""
    return threshold_flag(col("residual"), threshold, inclusive=True)


def self_scaled_residuals(sets: SensorSets, test_df: DataFrame) -> DataFrame:
    """Add `residual` to test rows or blocks, standardising them by their plant's test statistics."""
    models_df, scales_df = run_concurrently(
        lambda: fit_plant_models(sets),
        lambda: materialize(fit_scales(test_df, "signals", PLANT_KEYS)),
    )
    return with_residuals(
        test_df,
        "signals",
        prepare_residual_models(models_df, PLANT_KEYS, scales_df),
        PLANT_KEYS,
    )


def _test_residuals(sets: SensorSets, test_share: float = 1.0) -> DataFrame:
    test_df = sets.rows(TEST).select("reading_id", "plant_id", "attack", "signals")
    if test_share < 1:
        test_df = random_split(test_df, test_share, "reading_id", PLANT_KEYS).filter(
            "held_out"
        )
    scored_df = self_scaled_residuals(sets, test_df)
    return scored_df.select("reading_id", "plant_id", "attack", "residual")


def _save_alarms(
    store: Store, scored_df: DataFrame, threshold: float, plant_col: str
) -> DataFrame:
    alarms_df = store.save(
        "residuals", scored_df.withColumn("alarm", residual_alarm_flag(threshold))
    )
    counts_df = confusion_counts(alarms_df, "attack", "alarm", [plant_col])
    store.save("subspace_scores", with_pr_auc(with_rates(counts_df)))
    return alarms_df


def pca_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = RESIDUAL_THRESHOLD,
    test_share: float = 1.0,
) -> DataFrame:
    """Flag test readings whose residual from their plant's normal subspace reaches `threshold`.

    Test readings are standardised by their own statistics; a `test_share` below 1 scores a
    random sample for a quick check. Reuses any train/test sets that `sensor_prepare` wrote to
    `output_dir`. Writes `residuals` and per-plant `subspace_scores`.
    """
    store = Store(spark, output_dir)
    scored_df = _test_residuals(SensorSets.read(spark, data_dir, store), test_share)
    return _save_alarms(store, scored_df, threshold, "plant_id")


def pca_detector_from_recordings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
    threshold: float = RESIDUAL_THRESHOLD,
) -> DataFrame:
    """Load the plants' CSV recordings and run the PCA detector end to end.

    Writes the outputs of `sensor_load` and `pca_detector`, but identifies readings by `line_id` and
    plants by directory name, `site`. Reuses any train/test sets that `sensor_prepare` wrote to
    `output_dir`. With `text_files`, `data_dir` contains one directory per plant.
    """
    store = Store(spark, output_dir)
    sensor_load(spark, data_dir, store.folder, text_files)
    sites_df = store.load("sensor_readings.parquet").select("plant_id", "site")
    scored_df = _test_residuals(SensorSets.read(spark, store.folder, store))
    site_residuals_df = lookup_join(
        scored_df, sites_df.distinct(), PLANT_KEYS, "left"
    ).select(source_line_id().alias("line_id"), "site", "attack", "residual")
    return _save_alarms(store, site_residuals_df, threshold, "site")


def alarm_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = RESIDUAL_THRESHOLD,
) -> DataFrame:
    """Merge consecutive subspace alarms into incidents, numbered from 0 in each plant.

    Only a non-alarm reading ends an incident; a gap in ids or timestamps does not. Writes
    `incidents` and `incident_counts`, each scored plant's incidents with and without an attack.
    """
    store = Store(spark, output_dir)
    scored_df, row_count = materialize_with_metrics(
        _test_residuals(SensorSets.read(spark, data_dir, store))
    )
    aggregations = [
        count("*").alias("readings"),
        F.sum("attack").alias("attack_readings"),
        F.max("residual").alias("peak_residual"),
    ]
    runs_df = flagged_runs(
        scored_df,
        residual_alarm_flag(threshold) == 1,
        "reading_id",
        PLANT_KEYS,
        aggregations,
        row_count,
    )
    incidents_df = store.save("incidents", runs_df.withColumnRenamed("run", "incident"))
    all_plants_df = incidents_df.unionByName(
        scored_df.select(PLANT_KEYS), allowMissingColumns=True
    )
    counts_df = all_plants_df.groupBy(PLANT_KEYS).agg(
        count_if(col("attack_readings") > 0).alias("with_attack"),
        count_if(col("attack_readings") == 0).alias("without_attack"),
    )
    store.save("incident_counts", counts_df)
    return incidents_df


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's explained variance per component, flagging those in its subspace."""

    def sum_variances(variances: Column) -> Column:
        return aggregate(variances, lit(0.0), lambda acc, variance: acc + variance)

    variances = col("variances")
    component = col("component")
    models_df = fit_plant_models(SensorSets.read(spark, data_dir))
    return models_df.select(
        "*", posexplode(variances).alias("component", "variance")
    ).select(
        "plant_id",
        "component",
        "variance",
        (col("variance") / sum_variances(variances)).alias("share"),
        (
            sum_variances(F.slice(variances, 1, component + 1))
            / sum_variances(variances)
        ).alias("cumulative_share"),
        (component < col("components")).alias("in_subspace"),
    )


def pca_projectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each plant's normal and residual projection matrices and return their entries.

    Writes `subspace_models`, with both matrices and the signals' means and standard deviations.
    """
    store = Store(spark, output_dir)
    models_df = store.save(
        "subspace_models", fit_plant_models(SensorSets.read(spark, data_dir, store))
    )
    selected_names = apply_mask(signal_names(), col("kept"))
    return (
        models_df.select("*", posexplode(selected_names).alias("a", "signal_a"))
        .select("*", posexplode(selected_names).alias("b", "signal_b"))
        .select(
            "plant_id",
            "signal_a",
            "signal_b",
            "components",
            snap_to_zero(expr("normal_projector[a][b]")).alias("normal_weight"),
            snap_to_zero(expr("residual_projector[a][b]")).alias("residual_weight"),
        )
    )


def pca_training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals for the training blocks to show each plant's warm-up period."""
    blocks_df = training_blocks(SensorSets.read(spark, data_dir))
    models = prepare_residual_models(
        fit_subspaces(blocks_df, "signals", PLANT_KEYS), PLANT_KEYS
    )
    return with_residuals(blocks_df, "signals", models, PLANT_KEYS)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the residuals of normal and attack readings per plant, to help choose a threshold."""
    residuals_df = _test_residuals(SensorSets.read(spark, data_dir))
    histogram_df = Distribution(
        residuals_df, "residual", ["plant_id", "attack"]
    ).histogram()
    return histogram_df.withColumnRenamed("rows", "readings")


def residual_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-plant true and false positive rates at thresholds 1.0 to 9.9, in steps of 0.1."""
    residuals_df = _test_residuals(SensorSets.read(spark, data_dir))
    thresholds = [tenths / 10 for tenths in range(10, 100)]
    return (
        threshold_sweep(residuals_df, "attack", "residual", thresholds, PLANT_KEYS)
        .withColumn("threshold", F.round(col("threshold") * 10).cast("int"))
        .withColumnRenamed("threshold", "tenths")
    )
