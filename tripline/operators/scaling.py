"""Feature scaling and detection of low-cardinality features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tripline.functions.numeric import EPSILON
from tripline.operators.batches import apply_models, to_matrix, reduce_groups
from tripline.operators.lookups import Lookup
from tripline.operators.moments import CONSTANT_TOLERANCE


def scale_to_unit_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale each column to [0, 1]. Nulls are preserved and constant columns become 0."""
    bounds_df = df.agg(
        *(array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    )
    scaled_columns = {
        name: (col(name) - (low or 0.0)) / (high - low if high != low else 1.0)
        for name, (low, high) in zip(columns, bounds_df.first())
    }
    return df.withColumns(scaled_columns)


def fit_scales(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute a vector column's element-wise `mean` and population standard `deviation` per group."""
    mean = coalesce(avg("_value"), lit(0.0))
    stddev = stddev_pop("_value")
    deviation = when(stddev > CONSTANT_TOLERANCE * F.abs(mean), stddev).otherwise(0.0)
    feature_stats = sort_array(collect_list(struct("_entry", "mean", "deviation")))
    return (
        df.select(*by, posexplode(column).alias("_entry", "_value"))
        .groupBy(*by, "_entry")
        .agg(mean.alias("mean"), deviation.alias("deviation"))
        .groupBy(*by)
        .agg(
            feature_stats["mean"].alias("mean"),
            feature_stats["deviation"].alias("deviation"),
        )
    )


def standardise(values: np.ndarray, scales: dict) -> np.ndarray:
    """Z-score a matrix using one row of `fit_scales`. Constants become 0 and NaN is preserved."""
    stddev = np.asarray(scales["deviation"])
    return (values - np.asarray(scales["mean"])) / np.where(stddev > 0, stddev, np.inf)


def z_scores(
    df: DataFrame, column: str, by: Sequence[str], scales: DataFrame | None = None
) -> DataFrame:
    """Standardise a vector column using each group's own statistics, or `scales` if given."""

    def scale_batch(model, batch):
        scores = standardise(to_matrix(batch[column]), model)
        return {column: np.where(np.abs(scores) < EPSILON, 0.0, scores)}

    models = Lookup.of(fit_scales(df, column, by) if scales is None else scales)
    passthrough_columns = [name for name in df.columns if name not in (column, *by)]
    return apply_models(
        df, models, by, scale_batch, f"`{column}` array<double>", passthrough_columns
    )


def _representative_values(values: np.ndarray) -> np.ndarray:
    """Reduce a matrix to four rows that preserve whether each column has 3+ distinct values.

    The rows hold each column's minimum, maximum, an intermediate value and NaN. The minimum is
    substituted if the column has no intermediate value or no NaN.
    """
    low = np.fmin.reduce(values)
    high = np.fmax.reduce(values)
    intermediate = np.fmax.reduce(np.where(values < high, values, low))
    return np.stack(
        [low, high, intermediate, np.where(np.isnan(values).any(axis=0), np.nan, low)]
    )


def variable_feature_mask(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return a per-group mask, `kept`, of features with 3+ distinct values, counting null as one."""

    def build_mask(representatives):
        yield {
            "kept": [[len(np.unique(feature)) >= 3 for feature in representatives.T]]
        }

    return reduce_groups(
        df.select(*by, column),
        by,
        lambda batch: _representative_values(to_matrix(batch[column])),
        lambda left, right: _representative_values(np.vstack([left, right])),
        build_mask,
        "kept array<boolean>",
    )
