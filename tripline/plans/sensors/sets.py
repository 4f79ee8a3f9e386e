"""Per-plant train/test splits and the block means used to train the detectors."""

from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from tripline.functions.labels import flag
from tripline.functions.vectors import assemble_vector, constant_array
from tripline.operators.lookups import Lookup
from tripline.operators.ordering import with_position
from tripline.operators.scaling import variable_feature_mask
from tripline.operators.series import compute_block_means, split_at_first_event
from tripline.runtime import run_concurrently, materialize, materialize_with_metrics
from tripline.sources.schemas import SIGNALS, to_ddl
from tripline.sources.store import Store
from tripline.sources.tables import read_table

# Labels that mark an attack reading; the second is a typo in the source recordings.
ATTACK_LABELS = ["Attack", "A ttack"]

TRAIN, TEST = SPLITS = "train", "test"
PLANT_KEYS = ["plant_id"]
PLANT_SPLIT_KEYS = ["plant_id", "split"]
PLANT_SIGNAL_KEYS = ["plant_id", "signal"]


def label_readings(readings_df: DataFrame) -> DataFrame:
    """Return the readings with a 0/1 `attack` flag and their values in a `signals` vector."""
    attack = flag(col("normal_attack").isin(ATTACK_LABELS)).alias("attack")
    signals = assemble_vector(SIGNALS).alias("signals")
    return readings_df.select(
        "reading_id", "plant_id", "recording", "ts", attack, signals
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readings from `data_dir` and apply `label_readings`."""
    return label_readings(read_table(spark, data_dir, "sensor_readings"))


def signal_names() -> Column:
    """Return the signal names as an array column, in the same order as `signals`."""
    return constant_array(SIGNALS, "string")


def signal_name(index_col: str = "entry") -> Column:
    """Return the signal name for the index in `index_col`, aliased as `signal`."""
    return signal_names()[col(index_col)].alias("signal")


def mask_dropped_signals() -> Column:
    """Return `signals` with the values excluded by the plant's `kept` mask set to null."""
    return expr("zip_with(signals, kept, (value, keep) -> if(keep, value, NULL))")


def unpivot_blocks(blocks_df: DataFrame) -> DataFrame:
    """Unpivot blocks to one `value` per `signal`, applying the `kept` mask if present."""
    exploded_df = blocks_df.select("*", posexplode("signals").alias("entry", "value"))
    if "kept" in blocks_df.columns:
        exploded_df = exploded_df.filter(col("kept")[col("entry")])
    return exploded_df.select(
        *PLANT_SPLIT_KEYS, "block", signal_name(), "readings", "value", "attack"
    )


@dataclass(frozen=True)
class SplitExport:
    """A pair of train/test CSV exports with the leading columns, the signals, then the label."""

    suffix: str
    leading: dict[str, str]

    def name(self, split: str) -> str:
        """Return the output name for a split."""
        return f"{split}_{self.suffix}"

    def missing(self, store: Store) -> list[str]:
        """Return the splits whose output is missing or incomplete."""
        return [split for split in SPLITS if not store.has(self.name(split))]

    def save(self, store: Store, df: DataFrame, split: str) -> None:
        """Write one split as CSV, with a column per signal."""
        signal_exprs = (
            f"signals[{index}] AS {name}" for index, name in enumerate(SIGNALS)
        )
        flattened_df = df.filter(col("split") == split).selectExpr(
            *self.leading, *signal_exprs, "attack"
        )
        store.save_csv(self.name(split), flattened_df)

    def load(self, store: Store) -> DataFrame:
        """Load and union both saved splits."""
        schema = to_ddl(
            self.leading | dict.fromkeys(SIGNALS, "double") | {"attack": "int"}
        )
        split_dfs = (
            store.load_csv(self.name(split), schema).withColumn("split", lit(split))
            for split in SPLITS
        )
        signals = assemble_vector(SIGNALS).alias("signals")
        return reduce(DataFrame.union, split_dfs).select(
            *self.leading, "split", "attack", signals
        )


SET_EXPORT = SplitExport(
    "set",
    {
        "reading_id": "long",
        "plant_id": "long",
        "position": "long",
        "ts": "timestamp_ntz",
    },
)
BLOCK_EXPORT = SplitExport(
    "blocks", {"plant_id": "long", "block": "long", "readings": "long"}
)


@dataclass(frozen=True)
class SensorSets:
    """Labelled readings with a `split` column. `reading_id` defines their order within a plant.

    `size` is the row count, if known.
    """

    readings: DataFrame
    size: int | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, store: Store | None = None
    ) -> Self:
        """Split each plant's readings at its first attack, or reuse the sets saved in `store`."""
        if store and not SET_EXPORT.missing(store):
            return cls(*materialize_with_metrics(SET_EXPORT.load(store)))
        readings_df = read_readings(spark, data_dir)
        return cls(
            *split_at_first_event(
                readings_df, col("attack") == 1, "reading_id", PLANT_KEYS
            )
        )

    def sorted_once(self) -> Self:
        """Return a copy with row positions materialized, for reuse across several block lengths."""
        return replace(self, readings=materialize(self.positioned()))

    @cached_property
    def kept(self) -> Lookup:
        """Per-plant feature mask selecting signals with more than two distinct training values."""
        return Lookup.of(variable_feature_mask(self.rows(TRAIN), "signals", PLANT_KEYS))

    def rows(self, split: str | None = None) -> DataFrame:
        """Return the readings of one split, or of both by default."""
        return self.readings.filter(col("split") == split) if split else self.readings

    def positioned(self, split: str | None = None) -> DataFrame:
        """Return `rows` with their `position` in the plant's split and its size, `split_rows`."""
        if "split_rows" in self.readings.columns:
            return self.rows(split)
        return with_position(
            self.rows(split), ["reading_id"], PLANT_SPLIT_KEYS, "split_rows", self.size
        )

    def blocks(self, block_length: int, split: str | None = None) -> DataFrame:
        """Average the `kept` signals over blocks of `block_length` readings; the others are null.

        A block is labelled as an `attack` if any of its readings is.
        """
        aggregations = [F.max(name).alias(name) for name in ("attack", "split_rows")]

        def materialize_means() -> DataFrame:
            positioned_df = self.positioned(split)
            signal_count = len(SIGNALS)
            return materialize(
                compute_block_means(
                    positioned_df,
                    "signals",
                    signal_count,
                    block_length,
                    PLANT_SPLIT_KEYS,
                    *aggregations,
                )
            )

        blocks_df, mask_lookup = run_concurrently(materialize_means, lambda: self.kept)
        return mask_lookup.attach(blocks_df, PLANT_KEYS).withColumn(
            "signals", mask_dropped_signals()
        )
