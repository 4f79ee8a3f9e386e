"""Jobs that load plant recordings and split them into training and test sets."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from tripline.functions.labels import flag
from tripline.functions.vectors import assemble_vector, apply_mask
from tripline.operators.lookups import Lookup, lookup_join
from tripline.operators.ordering import with_position
from tripline.operators.sampling import sample_n, filter_to_sample_cutoff
from tripline.operators.scaling import z_scores
from tripline.plans.sensors.sets import (
    ATTACK_LABELS,
    BLOCK_EXPORT,
    PLANT_KEYS,
    PLANT_SPLIT_KEYS,
    SET_EXPORT,
    SPLITS,
    TRAIN,
    SensorSets,
    unpivot_blocks,
    mask_dropped_signals,
    signal_names,
)
from tripline.plans.sensors.statistics import summarise_splits
from tripline.runtime import run_concurrently, materialize
from tripline.sources.exports import get_valid_records, parse_recordings, rejected
from tripline.sources.schemas import SIGNALS
from tripline.sources.store import Store
from tripline.sources.tables import read_lines

# Added to the line IDs of an attack recording so that its readings sort after the normal ones.
LATER_RECORDING_OFFSET = 2**62


def source_line_id() -> Column:
    """Recover the source `line_id` from a `reading_id` generated by `sensor_load`."""
    reading_id = col("reading_id")
    return (
        reading_id
        - flag(reading_id >= LATER_RECORDING_OFFSET // 2) * LATER_RECORDING_OFFSET
    )


def _with_keys(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add `reading_id`, `plant_id`, `site` and `recording` to lines of `SITE/RECORDING.csv`."""
    site = regexp_extract("file_path", r"([^/]*)/[^/]*\z", 1)
    recording = regexp_extract("file_path", r"([^/.]*)[^/]*\z", 1)
    site_number = regexp_extract(site, r"([0-9]+)\z", 1).try_cast("long")
    id_window = Window.partitionBy(coalesce(site_number, xxhash64(site)))
    unique_site_number = when(
        F.min(site).over(id_window) == F.max(site).over(id_window), site_number
    )
    plant_id = coalesce(unique_site_number, xxhash64(site))
    key_exprs = {"plant_id": plant_id, "site": site, "recording": recording}
    reading_id = flag(col("recording") != "normal") * LATER_RECORDING_OFFSET + col(
        "line_id"
    )
    keyed_lines = lookup_join(lines, files.withColumns(key_exprs), ["file_path"])
    return keyed_lines.withColumn("reading_id", reading_id)


def sensor_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Validate the plants' CSV recordings and store them as one typed, labelled table.

    Writes `sensor_readings.parquet`, so `output_dir` can be used as input to the sensor jobs, and
    `rejected_lines`, which includes every line of files with mismatched columns. `plant_id` is the
    numeric suffix of the plant's directory name, or a hash of the name if the suffix is missing or
    not unique. Each plant's `normal` recording sorts first. With `text_files`, `data_dir` holds
    the CSV files.
    """
    parsed = parse_recordings(
        read_lines(spark, data_dir, "sensor_csv_lines", text_files)
    )
    store = Store(spark, output_dir)
    metadata_cols = ["line_id", "file_path", "position", "ts"]
    attack = flag(col("normal_attack").isin(ATTACK_LABELS)).alias("attack")
    indexed_readings = with_position(
        get_valid_records(parsed), ["line_id"], ["file_path"]
    )
    readings = _with_keys(
        indexed_readings, parsed.select("file_path").distinct()
    ).select(
        "reading_id",
        "plant_id",
        "site",
        "recording",
        *metadata_cols,
        *SIGNALS,
        "normal_attack",
        attack,
    )
    saved_readings, _ = run_concurrently(
        lambda: store.save("sensor_readings.parquet", readings),
        lambda: store.save("rejected_lines", rejected(parsed)),
    )
    return saved_readings.select(
        *metadata_cols, assemble_vector(SIGNALS).alias("signals"), "attack"
    )


def sensor_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each plant's series at its first attack and drop its binary signals.

    Writes the CSV exports `train_set` and `test_set`, in which dropped signals are empty, and
    their `set_extents`. Complete exports are reused and only missing ones are rebuilt.
    """
    store = Store(spark, output_dir)
    missing_splits = SET_EXPORT.missing(store)
    datasets = SensorSets.read(spark, data_dir, store)
    indexed_readings, signal_masks = run_concurrently(
        lambda: (
            materialize(datasets.positioned()) if missing_splits else datasets.readings
        ),
        lambda: datasets.kept,
    )
    selected_names = concat_ws(",", apply_mask(signal_names(), col("kept")))
    readings = signal_masks.part(
        lambda df: df.withColumn("names", selected_names)
    ).attach(indexed_readings, PLANT_KEYS, "left")
    masked_readings = readings.withColumn("signals", mask_dropped_signals())
    run_concurrently(
        lambda: store.save("set_extents", summarise_splits(indexed_readings)),
        *(
            partial(SET_EXPORT.save, store, masked_readings, split)
            for split in missing_splits
        ),
    )
    return readings.select(
        "reading_id",
        *PLANT_SPLIT_KEYS,
        "position",
        "ts",
        "attack",
        coalesce("names", lit("")).alias("signal_names"),
        apply_mask(col("signals"), col("kept")).alias("signals"),
    )


def sensor_block_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_rows: int = 900,
) -> DataFrame:
    """Downsample both splits to block means (15-minute blocks by default) and export them.

    Writes the CSV exports `train_blocks` and `test_blocks`, which `arma_detector` can read.
    """
    store = Store(spark, output_dir)
    blocks = SensorSets.read(spark, data_dir, store).blocks(block_rows)
    run_concurrently(
        *(partial(BLOCK_EXPORT.save, store, blocks, split) for split in SPLITS)
    )
    return unpivot_blocks(blocks).withColumnRenamed("value", "mean")


def sensor_sample(
    spark: SparkSession, data_dir: str, size: int = 50_000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of each plant's training readings."""
    datasets = SensorSets.read(spark, data_dir)
    columns = ["reading_id", "plant_id", "position"]
    positions = materialize(datasets.positioned(TRAIN).select(columns))
    sample = Lookup.of(sample_n(positions, size, "reading_id", PLANT_KEYS, seed))
    candidates = filter_to_sample_cutoff(
        datasets.rows(TRAIN), sample.table, "reading_id", PLANT_KEYS, seed
    )
    signals = candidates.select("reading_id", "signals")
    return sample.attach(signals, ["reading_id"], same_keys=sample.table).select(
        *columns, "signals"
    )


def sensor_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each signal to z-scores within its plant and split, preserving nulls."""
    readings = (
        SensorSets.read(spark, data_dir)
        .rows()
        .select("reading_id", *PLANT_SPLIT_KEYS, "signals")
    )
    scores = z_scores(readings, "signals", PLANT_SPLIT_KEYS)
    return scores.select(
        "reading_id", *PLANT_SPLIT_KEYS, col("signals").alias("z_scores")
    )
