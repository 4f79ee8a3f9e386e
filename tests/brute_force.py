"""Brute-force reference implementations for validating results on small datasets."""

import numpy as np
import pandas as pd

from tests.helpers import to_sorted_pandas, query_duckdb
from tripline.plans.fraud.sql import ONE_HOT_FEATURES
from tripline.sources.schemas import SIGNALS


def load_payments(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the model input rows, sorted by txid with folds assigned, and their feature matrix."""
    fold_expr = "ntile(10) OVER (PARTITION BY label ORDER BY txid) - 1 AS fold"
    rows = to_sorted_pandas(
        query_duckdb(data_dir, f"SELECT *, {fold_expr} FROM ({ONE_HOT_FEATURES})"),
        "txid",
    )
    return rows, np.stack(rows.features)


def nearest(
    points: np.ndarray, query: np.ndarray, mask: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the k nearest points within `mask`, breaking ties by lowest index."""
    candidates = np.flatnonzero(mask)
    return candidates[
        np.argsort(((points[candidates] - query) ** 2).sum(axis=1), kind="stable")[:k]
    ]


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fisher_discriminant(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the Fisher direction (via SVD of centred rows), pooled covariance and class means."""
    means = np.array([points[labels == y].mean(axis=0) for y in (0, 1)])
    centred = (points - means[labels]) / np.sqrt(len(points) - 2)
    inverse = np.linalg.pinv(centred, rcond=1e-11)
    return inverse @ (inverse.T @ (means[1] - means[0])), centred.T @ centred, *means


def tree_probabilities(
    points, labels, weights, test_points, depth, min_rows=2
) -> np.ndarray:
    """Fit a greedy Gini tree and return the weighted positive rate of each test point's leaf."""
    probs = np.full(len(test_points), weights[labels == 1].sum() / weights.sum())
    if depth == 0 or len(set(labels)) == 1 or len(labels) < min_rows:
        return probs

    def gini_impurity(split):
        right_mask = points[:, split[0]] > split[1]
        class_weights = (
            np.bincount(labels[mask], weights[mask], 2)
            for mask in (right_mask, ~right_mask)
        )
        return sum(totals.prod() / totals.sum() for totals in class_weights)

    splits = [
        (f, threshold)
        for f in range(points.shape[1])
        for threshold in np.unique(points[:, f])[:-1]
    ]
    if splits:
        feature, threshold = min(splits, key=gini_impurity)
        for compare in (np.greater, np.less_equal):
            train_mask = compare(points[:, feature], threshold)
            test_mask = compare(test_points[:, feature], threshold)
            subset = points[train_mask], labels[train_mask], weights[train_mask]
            probs[test_mask] = tree_probabilities(
                *subset, test_points[test_mask], depth - 1, min_rows
            )
    return probs


def boosted_probabilities(
    points,
    labels,
    test_points,
    trees,
    depth,
    rate,
    loss="exponential",
    min_samples_split=2,
) -> np.ndarray:
    all_points = np.vstack([points, test_points])
    margin = np.full(len(all_points), np.log(labels.sum() / (1 - labels).sum()) / 2)
    for _ in range(trees):
        weights = np.exp(-(2 * labels - 1) * margin[: len(points)])
        step_size = rate
        if loss == "logistic":
            weights = weights**2 / (1 + weights**2)
            step_size = rate / 2
        probs = tree_probabilities(
            points, labels, weights, all_points, depth, min_samples_split
        )
        margin += step_size * (2 * probs - 1)
    return 1 / (1 + np.exp(-2 * margin[len(points) :]))


def arma_errors_and_forecasts(
    values, mean, ar, ma, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute an ARMA model's residuals and forecasts directly from its recurrence."""
    history, errors = [0.0] * 5, [0.0] * 5
    for step in range(len(values) + horizon):
        predicted = np.dot(ar, history[: -len(ar) - 1 : -1]) + np.dot(
            ma, errors[: -len(ma) - 1 : -1]
        )
        history.append(values[step] - mean if step < len(values) else predicted)
        errors.append(history[-1] - predicted)
    return np.array(errors[5 : 5 + len(values)]), mean + np.array(
        history[5 + len(values) :]
    )


def kmeans_cost(points: np.ndarray, centroids: np.ndarray) -> float:
    return squared_distances(points, centroids).min(axis=1).sum()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, starts: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = points[rng.integers(len(points), size=1)]
        while (
            len(centroids) < k
            and (min_sq_dists := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
        for _ in range(15):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(kmeans_cost(points, centroids))
    return min(costs)


def block_means(values: pd.DataFrame, block_size: int) -> pd.DataFrame:
    return values.groupby(np.arange(len(values)) // block_size).mean()


def standardise(values: pd.DataFrame, reference: pd.DataFrame) -> np.ndarray:
    stddev = reference.std(ddof=0).where(reference.max() - reference.min() > 1e-12)
    return ((values - reference.mean()) / stddev).fillna(0).to_numpy()


class PlantModel:
    """Train/test split and PCA subspace model for a single plant."""

    def __init__(self, rows: pd.DataFrame, train_mask: pd.Series):
        self.train = rows[train_mask]
        self.test = rows[~train_mask]
        self.kept = [
            name for name in SIGNALS if self.train[name].nunique(dropna=False) >= 3
        ]
        self.blocks = block_means(self.train[self.kept], 120)
        self.warm_up = min(35, len(self.blocks) // 2)
        steady_state = standardise(self.blocks, self.blocks)[self.warm_up :]
        self.modelled = len(steady_state) > 1 and steady_state.var(axis=0).sum() > 0
        if self.modelled:
            axes, self.variances, _ = np.linalg.svd(np.cov(steady_state.T))
            self.components = 1 + np.argmax(
                self.variances.cumsum() / self.variances.sum() > 0.99
            )
            self.projector = axes[:, : self.components] @ axes[:, : self.components].T

    def residuals(self, values: pd.DataFrame, reference: pd.DataFrame) -> np.ndarray:
        z_scores = standardise(values[self.kept], reference[self.kept])
        return ((z_scores - z_scores @ self.projector) ** 2).sum(axis=1)


def build_plant_models(
    data_dir: str, by_recording: bool = False
) -> dict[int, PlantModel]:
    readings = to_sorted_pandas(
        query_duckdb(data_dir, "SELECT * FROM sensor_readings"), "reading_id"
    )
    readings["attack"] = readings.normal_attack.isin(["Attack", "A ttack"]).astype(int)
    attack_seen = readings.groupby("plant_id").attack.cummax() == 1
    train_mask = readings.recording == "normal" if by_recording else ~attack_seen
    return {
        plant_id: PlantModel(rows, train_mask[rows.index])
        for plant_id, rows in readings.groupby("plant_id")
    }
