"""PCA anomaly detection, scoring rows by their distance from the subspace of normal operation.

Follows Lakhina, Crovella and Diot (2004), with one model per group.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tripline.functions.numeric import EPSILON
from tripline.models.projections import principal_axes
from tripline.operators.batches import (
    Columns,
    apply_models,
    to_matrix,
    reduce_groups,
    to_vector,
)
from tripline.operators.lookups import Lookup
from tripline.operators.moments import Moments, merge_moments, compute_moments
from tripline.operators.scaling import standardise

MODEL_SCHEMA = """
    kept array<boolean>, mean array<double>, deviation array<double>, centre array<double>,
    variances array<double>, components int,
    normal_projector array<array<double>>, residual_projector array<array<double>>
"""


def num_components_for_variance(variances: np.ndarray, variance_ratio: float) -> int:
    """Return the fewest leading components that explain more than `variance_ratio` of the variance."""
    num_within_ratio = np.count_nonzero(
        np.cumsum(variances / variances.sum()) <= variance_ratio
    )
    return int(min(num_within_ratio + 1, len(variances)))


def fit_subspaces(
    df: DataFrame, column: str, by: Sequence[str], variance_ratio: float = 0.99
) -> DataFrame:
    """Fit one subspace model per group from a vector column and a boolean `warm_up` column.

    Vectors are standardised using the `mean` and `deviation` of all rows, and nulls become 0.
    The components are fitted on the rows after the warm-up. Features that are always null are
    excluded: `kept` is a mask of the rest, and the `variances`, the `centre` of the standardised
    rows and both projectors cover only those. Groups with no variance get no model.
    """

    def summarise(batch):
        values = to_matrix(batch[column])
        is_steady = ~to_vector(batch["warm_up"])
        return (
            compute_moments(values),
            compute_moments(values[is_steady]),
            is_steady.sum(),
        )

    def merge(first, second):
        return *map(merge_moments, first[:2], second[:2]), first[2] + second[2]

    def finalise(summary):
        overall, steady, num_steady_rows = summary
        return _build_subspace_model(
            Moments(*overall), Moments(*steady), num_steady_rows, variance_ratio
        )

    input_df = df.select(*by, "warm_up", column)
    return reduce_groups(input_df, by, summarise, merge, finalise, MODEL_SCHEMA)


def _build_subspace_model(
    overall: Moments, steady: Moments, num_rows: int, variance_ratio: float
) -> Iterator[Columns]:
    feature_mask = overall.diagonal()[0] > 0
    mean, stddev = overall.scale()
    centre, covariance = _standardised_moments(steady, num_rows, mean, stddev)
    if covariance.trace() < EPSILON:
        return
    variances, axes = principal_axes(covariance[np.ix_(feature_mask, feature_mask)])
    variances[variances < EPSILON] = 0.0
    basis = axes[:, : num_components_for_variance(variances, variance_ratio)]
    projector = basis @ basis.T
    yield {
        "kept": [feature_mask],
        "mean": [mean],
        "deviation": [stddev],
        "centre": [centre[feature_mask]],
        "variances": [variances],
        "components": basis.shape[1],
        "normal_projector": [projector.tolist()],
        "residual_projector": [(np.eye(len(projector)) - projector).tolist()],
    }


def _standardised_moments(
    moments: Moments, num_rows: int, mean: np.ndarray, stddev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample covariance of the standardised rows, treating nulls as 0."""
    scale = np.where(stddev > 0, stddev, np.inf)
    offset = moments.mean - mean[:, None]
    products = (moments.products + moments.size * offset * offset.T) / np.outer(
        scale, scale
    )
    non_null_counts, sample_mean, _ = moments.diagonal()
    centre = non_null_counts * (sample_mean - mean) / scale / max(num_rows, 1)
    return centre, (products - num_rows * np.outer(centre, centre)) / max(
        num_rows - 1, 1
    )


def prepare_residual_models(
    models: DataFrame, by: Sequence[str], scales: DataFrame | None = None
) -> Lookup:
    """Build the model lookup for `with_residuals`, computed once and reusable across calls.

    Vectors are standardised with the training statistics, or with `scales` (the output of
    `fit_scales`) if given.
    """
    if scales is not None:
        models = models.drop("mean", "deviation").join(scales, list(by))
    return Lookup.of(models.drop("variances", "components", "normal_projector"))


def with_residuals(
    df: DataFrame, column: str, models: Lookup, by: Sequence[str], centred: bool = False
) -> DataFrame:
    """Replace the vector column with `residual`, its squared distance from the group's subspace.

    The subspace passes through the origin or, if `centred`, through the training rows' centre. Rows
    in groups without a model are dropped.
    """

    def compute_residuals(model, batch):
        z_scores = np.nan_to_num(standardise(to_matrix(batch[column]), model))[
            :, model["kept"]
        ]
        if centred:
            z_scores -= model["centre"]
        residual = ((z_scores @ np.array(model["residual_projector"])) ** 2).sum(axis=1)
        return {"residual": np.where(residual < EPSILON, 0.0, residual)}

    passthrough_cols = [name for name in df.columns if name not in (column, *by)]
    return apply_models(
        df, models, by, compute_residuals, "residual double", passthrough_cols
    )
