"""Classifiers fitted from per-class means and covariances, computed in one pass for all folds."""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from tripline.models.folds import Folds
from tripline.models.scorers import IndependentGaussians, Linear, score_folds
from tripline.operators.batches import map_groups, to_matrix, reduce_groups
from tripline.operators.moments import Moments, merge_moments, compute_moments

# Correlation matrix eigenvalues below this fraction of the largest are treated as zero.
SINGULAR_TOLERANCE = 1e-11


def _label_moments(folds: Folds, paired: bool) -> DataFrame:
    """Aggregate the training rows into pickled `moments` per fold bitmask and label."""
    return reduce_groups(
        folds.train.drop("id"),
        ["trains", "label"],
        lambda batch: compute_moments(to_matrix(batch["features"]), paired),
        merge_moments,
        lambda moments: [{"moments": pickle.dumps(moments)}],
        "moments binary",
    )


def fit_per_fold(
    folds: Folds,
    fit_fn: Callable[[Moments, Moments], tuple | None],
    paired: bool = True,
) -> dict[int, tuple]:
    """Run `fit_fn(label 0 moments, label 1 moments)` for each fold on the executors.

    Folds that lack either label, or for which `fit_fn` returns None, are omitted.
    """

    def fit_fold(group):
        moments_by_label = {0: [], 1: []}
        for row in group.sort_by("moments").to_pylist():
            moments_by_label[row["label"]].append(pickle.loads(row["moments"]))
        if all(moments_by_label.values()):
            if params := fit_fn(
                *(
                    Moments(*reduce(merge_moments, partials))
                    for partials in moments_by_label.values()
                )
            ):
                yield {"fitted": pickle.dumps(params)}

    moments_df = folds.train_by_fold(_label_moments(folds, paired))
    fitted_rows = map_groups(
        moments_df, ["fold"], fit_fold, "fitted binary", folds.count
    ).collect()
    return {fold: pickle.loads(pickled) for fold, pickled in fitted_rows}


def scaled_eigendecomposition(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return variances (exactly 0 if negligible) and their uncorrelated directions (as columns).

    Indicator features make the covariance matrix singular, and mixing them with amounts spreads
    its eigenvalues over too many orders of magnitude to tell which are zero. Decomposing the
    correlation matrix avoids this.
    """
    scale = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1.0))
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(scale, scale))
    return (
        np.where(eigvals > SINGULAR_TOLERANCE * max(eigvals[-1], 1.0), eigvals, 0.0),
        eigvecs / scale[:, None],
    )


def fisher_discriminant(
    negative: Moments, positive: Moments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights `pinv(covariance) @ mean_diff` and the pooled covariance."""
    dof = max(negative.size.item() + positive.size.item() - 2, 1)
    covariance = (negative.products + positive.products) / dof
    variances, axes = scaled_eigendecomposition(covariance)
    has_variance = variances > 0
    null_basis = np.linalg.qr(axes[:, ~has_variance]).Q

    def project_onto_range(vector: np.ndarray) -> np.ndarray:
        return vector - null_basis @ (null_basis.T @ vector)

    mean_diff = project_onto_range((positive.mean - negative.mean).ravel())
    axis_weights = axes[:, has_variance].T @ mean_diff / variances[has_variance]
    return project_onto_range(axes[:, has_variance] @ axis_weights), covariance


def _fit_lda(negative: Moments, positive: Moments) -> tuple | None:
    if negative.size + positive.size < 3:
        return None
    midpoint = (negative.mean + positive.mean).ravel() / 2
    prior_log_odds = np.log(positive.size / negative.size).item()
    return fisher_discriminant(negative, positive)[0], midpoint, prior_log_odds


def _fit_naive_bayes(
    negative: Moments, positive: Moments, smoothing: float
) -> tuple | None:
    combined = Moments(*merge_moments(negative, positive))
    epsilon = smoothing * (combined.squares / combined.size).max()
    if epsilon == 0:
        return None
    counts, means, sum_squares = (
        np.hstack(parts).T for parts in zip(negative[:3], positive[:3])
    )
    return counts.ravel(), means, sum_squares / counts + epsilon


@dataclass(frozen=True)
class LinearDiscriminant:
    """LDA: Gaussian classes with a shared covariance. Predictions also include `log_odds`."""

    name: ClassVar[str] = "lda"

    def fit(self, folds: Folds) -> dict[int, Linear]:
        """Fit a model for each fold that has both labels."""
        params_by_fold = fit_per_fold(folds, _fit_lda)
        return {fold: Linear(*params) for fold, params in params_by_fold.items()}

    def predict(self, folds: Folds) -> DataFrame:
        return score_folds(folds, self.fit(folds))


@dataclass(frozen=True)
class NaiveBayes:
    """Gaussian naive Bayes classifier. Predictions also include `log_odds`.

    Each variance is increased by `smoothing` times the largest feature variance.
    """

    smoothing: float = 1e-9
    name: ClassVar[str] = "bayes"

    def fit(self, folds: Folds) -> dict[int, IndependentGaussians]:
        """Fit a model for each fold that has both labels and a non-constant feature."""
        fit_fn = partial(_fit_naive_bayes, smoothing=self.smoothing)
        params_by_fold = fit_per_fold(folds, fit_fn, paired=False)
        return {
            fold: IndependentGaussians(*params)
            for fold, params in params_by_fold.items()
        }

    def predict(self, folds: Folds) -> DataFrame:
        return score_folds(folds, self.fit(folds))
