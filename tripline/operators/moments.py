"""Means, variances and covariances of vector columns that may contain nulls."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tripline.operators.batches import to_matrix, reduce_groups

# Variation this small relative to the values is rounding error from summing a constant.
CONSTANT_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Centred sums for each feature pair (i, j), over the rows where both are non-null.

    `mean` and `squares` describe feature i on those rows. Without nulls, the first three arrays
    are identical for every j and are stored as a single column, which NumPy broadcasts.
    """

    size: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def diagonal(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's non-null count, mean and centred sum of squares."""
        shape = self.products.shape
        return tuple(
            np.broadcast_to(field, shape).diagonal().copy() for field in self[:3]
        )

    def scale(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and population standard deviation (exactly 0 if constant)."""
        size, mean, squares = self.diagonal()
        stddev = np.sqrt(squares / np.maximum(size, 1))
        return mean, np.where(stddev > CONSTANT_TOLERANCE * np.abs(mean), stddev, 0.0)


def compute_moments(values: np.ndarray, pairwise: bool = True) -> tuple:
    """Compute the `Moments` fields over the rows of a matrix, treating NaN as missing.

    If `pairwise` is false, `products` is None, keeping the result small for long null-free vectors.
    """
    present = ~np.isnan(values)
    num_features = values.shape[1]
    # Shift by an observed value so that the sums for a constant column are exactly zero.
    shift = np.zeros(num_features)
    if len(values):
        shift = np.nan_to_num(values[present.argmax(axis=0), np.arange(num_features)])
    shifted = np.where(present, values - shift, 0.0)
    mask = np.ones((len(values), 1)) if present.all() else present.astype(float)
    size = mask.T @ mask
    shifted_mean = shifted.T @ mask / np.maximum(size, 1)
    raw_squares = (shifted * shifted).T @ mask
    squares = raw_squares - size * shifted_mean**2
    squares[squares <= CONSTANT_TOLERANCE * raw_squares] = 0.0
    products = (
        shifted.T @ shifted - size * shifted_mean * shifted_mean.T if pairwise else None
    )
    return size, shift[:, None] + shifted_mean, squares, products


def merge_moments(first: tuple, second: tuple) -> tuple:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    a, b = Moments(*first), Moments(*second)
    size = a.size + b.size
    weight = b.size / np.maximum(size, 1)
    delta = b.mean - a.mean
    return (
        size,
        a.mean + delta * weight,
        a.squares + b.squares + a.size * weight * delta**2,
        (
            None
            if a.products is None
            else a.products + b.products + a.size * weight * delta * delta.T
        ),
    )


def correlations(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` for each pair of feature indices `first` < `second`.

    It uses the `size` rows where both are non-null, and is null if either is constant on them.
    """

    def finalise(summary):
        moments = Moments(*summary)
        size, squares = (
            np.broadcast_to(moments[i], moments.products.shape) for i in (0, 2)
        )
        mean, stddev = moments.scale()
        noise_floor = (
            size * (CONSTANT_TOLERANCE * (np.abs(mean) + stddev))[:, None] ** 2
        )
        norms = np.sqrt(np.where(squares > noise_floor, squares, np.nan))
        pairs = np.triu_indices(len(mean), 1)
        yield {
            "first": pairs[0],
            "second": pairs[1],
            "size": size[pairs],
            "correlation": np.clip(moments.products / (norms * norms.T), -1, 1)[pairs],
        }

    return reduce_groups(
        df.select(*by, column),
        by,
        lambda batch: compute_moments(to_matrix(batch[column])),
        merge_moments,
        finalise,
        "first int, second int, size long, correlation double",
    )
