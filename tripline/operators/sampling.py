"""Exact-size samples, splits and folds that are independent of partitioning and row order."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tripline.functions.draws import uniform
from tripline.functions.numeric import integer_divide
from tripline.operators.lookups import lookup_join
from tripline.operators.ordering import OrderedGroups, with_position


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def _with_random_position(
    df: DataFrame, key: str, by: Sequence[str], seed: int
) -> DataFrame:
    hashed_df = df.withColumn("_draw", _seeded_hash(key, seed))
    return (
        OrderedGroups.of(hashed_df, ["_draw", key], by)
        .position("_place", "_size")
        .result()
    )


def _fraction_of_group_size(fraction: float) -> Column:
    """Compute floor(fraction * _size) in integer arithmetic to avoid floating-point error."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return integer_divide(col("_size") * ratio.numerator, ratio.denominator)


def sample_n(
    df: DataFrame, n: int, key: str, by: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample `n` rows uniformly per group (all rows of smaller groups); `key` must be unique."""
    return (
        _with_random_position(df, key, by, seed)
        .filter(col("_place") < n)
        .select(df.columns)
    )


def filter_to_sample_cutoff(
    df: DataFrame, sample_df: DataFrame, key: str, by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Keep rows whose `sample_n` hash is at most the maximum for their group in `sample_df`.

    This needs only one cutoff per group, so wide rows can be dropped before a join shuffles them.
    """
    group_key = struct(*by).alias("_group")
    cutoffs_df = sample_df.groupBy(group_key).agg(
        F.max(_seeded_hash(key, seed)).alias("_last")
    )
    joined_df = lookup_join(df.select("*", group_key), cutoffs_df, ["_group"])
    return joined_df.filter(_seeded_hash(key, seed) <= col("_last")).select(df.columns)


def random_split(
    df: DataFrame,
    holdout_fraction: float,
    key: str,
    by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add `held_out`, true for ceil(holdout_fraction * size) randomly chosen rows of each group."""
    held_out = col("_place") >= _fraction_of_group_size(1 - holdout_fraction)
    return _with_random_position(df, key, by, seed).select(
        *df.columns, held_out.alias("held_out")
    )


def split_in_order(
    df: DataFrame, train_fraction: float, order_by: Sequence[str]
) -> DataFrame:
    """Add `held_out`, false for the first floor(train_fraction * size) rows, true for the rest."""
    indexed_df = OrderedGroups.of(df, order_by).position("_place", "_size").result()
    return indexed_df.select(
        *df.columns,
        (col("_place") >= _fraction_of_group_size(train_fraction)).alias("held_out"),
    )


def assign_folds(
    df: DataFrame,
    num_folds: int,
    order_by: Sequence[str],
    by: Sequence[str],
    rows: int | None = None,
) -> DataFrame:
    """Add `position` and `fold`, splitting each group into contiguous folds, larger folds first.

    Include the label in `by` for stratified folds that preserve the overall class balance.
    """
    position = col("position")
    group_size = col("_size")
    base_size = integer_divide(group_size, num_folds)
    remainder = group_size % num_folds
    fold = when(
        position < remainder * (base_size + 1), integer_divide(position, base_size + 1)
    ).otherwise(integer_divide(position - remainder, base_size))
    indexed_df = with_position(df, order_by, by, size="_size", rows=rows)
    return indexed_df.withColumn("fold", fold.cast("int")).drop("_size")


def collect_sample(
    df: DataFrame, fraction: Column | float, keys: Sequence[str]
) -> pa.Table:
    """Collect rows sampled with probability `fraction`, for choosing cell or bin boundaries.

    The caller derives `fraction` from a row count to control the sample size.
    """
    sample_table = df.filter(uniform(*keys, seed="boundaries") < fraction).toArrow()
    return sample_table.sort_by([(name, "ascending") for name in keys])


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned keys to deterministic pseudorandom 64-bit integers, for use inside tasks."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)
