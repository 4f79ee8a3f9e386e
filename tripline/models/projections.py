"""Dimensionality reduction with Fisher's linear discriminant or PCA."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from tripline.functions.numeric import EPSILON
from tripline.models.folds import TEST_COLUMNS, Folds, fold_bit
from tripline.models.gaussian import (
    fisher_discriminant,
    fit_per_fold,
    scaled_eigendecomposition,
)
from tripline.models.scorers import Linear
from tripline.operators.batches import to_matrix, numpy_udf, reduce_batches
from tripline.operators.moments import Moments, merge_moments, compute_moments


def _fit_fisher_direction(negative: Moments, positive: Moments) -> tuple | None:
    direction, covariance = fisher_discriminant(negative, positive)
    variance = direction @ covariance @ direction
    if variance < EPSILON**2:
        return None
    return (
        direction / np.sqrt(variance),
        Moments(*merge_moments(negative, positive)).mean.ravel(),
    )


def fit_discriminants(folds: Folds) -> dict[int, Linear]:
    """Fit Fisher's discriminant for each fold, skipping folds where it is undefined.

    Scores have mean 0 and within-class variance 1 on the fold's training rows.
    """
    return {
        fold: Linear(*params)
        for fold, params in fit_per_fold(folds, _fit_fisher_direction).items()
    }


def discriminant_scores(
    folds: Folds, discriminants: dict[int, Linear] | None = None
) -> Column:
    """Return an array of per-fold discriminant scores for `features`, null for unfitted folds."""
    discriminants, num_folds = (
        fit_discriminants(folds) if discriminants is None else discriminants
    ), folds.count

    def project(features):
        scores = np.full((len(features), num_folds), np.nan)
        for fold, scorer in discriminants.items():
            scores[:, fold] = scorer(features)
        return scores

    return numpy_udf(project, "array<double>")("features")


def project_on_discriminant(
    folds: Folds, discriminants: dict[int, Linear] | None = None
) -> Folds:
    """Reduce the features to a single discriminant score, fitted on each fold's training rows.

    Fitting it once on all rows would leak the test labels into the feature.
    """
    scored = folds.with_features(discriminant_scores(folds, discriminants))
    feature = array(coalesce(col("features")[col("fold")], lit(0.0))).alias("features")
    fold_mask = fold_bit(col("fold")).alias("trains")
    train = scored.train_by_fold().select("id", "label", fold_mask, feature)
    return Folds(train, scored.test.select(*TEST_COLUMNS, feature), folds.count)


def project_on_principal_components(folds: Folds, num_components: int = 100) -> Folds:
    """Project the folds' features onto the leading principal components. No labels are used."""
    return folds.with_features(
        principal_components(folds.train, "features", num_components)
    )


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances in descending order and the matching eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude element is positive.
    """
    variances, axes = np.linalg.eigh(covariance)
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return np.maximum(variances[::-1], 0.0), (axes * signs)[:, ::-1]


def principal_components(df: DataFrame, column: str, num_components: int) -> Column:
    """Centre a vector column and project it onto its top `num_components` principal axes in `df`."""
    summary = reduce_batches(
        df.select(column),
        lambda batch: compute_moments(to_matrix(batch[0])),
        merge_moments,
    )
    if summary is None:
        return col(column)
    moments = Moments(*summary)
    centre = moments.mean.ravel()
    axes = principal_axes(moments.products)[1][:, :num_components]
    # Zero out components beyond the rank: they are rounding noise that a downstream model might fit.
    axes[:, np.count_nonzero(scaled_eigendecomposition(moments.products)[0]) :] = 0.0
    return numpy_udf(lambda vectors: (vectors - centre) @ axes, "array<double>")(column)
