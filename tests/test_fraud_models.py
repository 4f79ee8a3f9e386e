"""Test the fraud model jobs against brute-force references or by held-out accuracy."""

import json

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.helpers import to_sorted_pandas
from tripline.plans import fraud
from tripline.plans.fraud.sql import FRAUD_FEATURE_EXPORT


@pytest.fixture(scope="module")
def odd_payments(odd_dir):
    return brute_force.load_payments(odd_dir)


def knn_probabilities(payments, points, k):
    labels = payments.label.to_numpy()
    folds = payments.fold.to_numpy()
    neighbours = (
        brute_force.nearest(points, point, folds != fold, k)
        for point, fold in zip(points, folds)
    )
    return [labels[indices].mean() for indices in neighbours]


def assert_out_of_fold(predictions, payments):
    assert np.array_equal(
        predictions[["txid", "fold", "label"]], payments[["txid", "fold", "label"]]
    )
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    by_fold_and_features = predictions.groupby(
        [payments.fold, payments.features.map(tuple)]
    )
    assert by_fold_and_features.probability.nunique().max() == 1


def test_approximate_neighbours_have_high_recall(spark, data_dir):
    payments, points = brute_force.load_payments(data_dir)
    result = to_sorted_pandas(
        fraud.approx_fraud_neighbours(spark, data_dir), "txid", "rank"
    )
    assert result["rank"].tolist() == [1, 2, 3, 4, 5] * len(payments)
    assert (result.txid != result.neighbour_txid).all()
    query_idx, neighbour_idx = (
        np.searchsorted(payments.txid, result[name])
        for name in ("txid", "neighbour_txid")
    )
    assert np.allclose(
        result.distance,
        np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1),
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
    )
    assert (result.distance <= kth_distances[query_idx] + 1e-9).mean() > 0.95


def test_lda_projection_matches_brute_force(spark, data_dir):
    payments, points = brute_force.load_payments(data_dir)
    direction, covariance, *_ = brute_force.fisher_discriminant(
        points, payments.label.to_numpy()
    )
    scaled_direction = direction / np.sqrt(direction @ covariance @ direction)
    result = to_sorted_pandas(fraud.lda_project(spark, data_dir), "txid")
    assert np.allclose(
        result.score, (points - points.mean(axis=0)) @ scaled_direction, atol=1e-7
    )


def test_principal_components_are_uncorrelated_and_ordered(
    spark, data_dir, as_if_large
):
    _, points = brute_force.load_payments(data_dir)
    components = np.stack(
        to_sorted_pandas(fraud.pca_project(spark, data_dir), "txid").components
    )
    variances = np.linalg.eigvalsh(np.cov(points.T))[::-1][:100]
    assert np.allclose(components.mean(axis=0), 0, atol=1e-6)
    assert np.allclose(
        np.cov(components.T), np.diag(variances), atol=1e-12 * variances[0]
    )


def test_smote_interpolates_between_minority_neighbours(
    spark, odd_dir, odd_payments, both_paths
):
    payments, points = odd_payments
    result = to_sorted_pandas(fraud.smote_oversample(spark, odd_dir), "synthetic_id")
    is_minority = (payments.label == 1).to_numpy()
    assert result.synthetic_id.tolist() == list(
        range(len(payments) - 2 * is_minority.sum())
    )
    base_idx, neighbour_idx = (
        np.searchsorted(payments.txid, result[f"{prefix}_txid"])
        for prefix in ("base", "neighbour")
    )
    for i, j in set(zip(base_idx, neighbour_idx)):
        is_candidate = is_minority & (np.arange(len(payments)) != i)
        assert is_minority[i] and j in brute_force.nearest(
            points, points[i], is_candidate, 5
        )
    gap = result.gap.to_numpy()
    interpolated = points[base_idx] + gap[:, None] * (
        points[neighbour_idx] - points[base_idx]
    )
    assert np.array_equal(np.stack(result.features), interpolated)
    assert (
        abs(gap.mean() - 0.5) < 1 / np.sqrt(len(gap))
        and 0 <= gap.min()
        and gap.max() < 1
    )
    assert np.ptp(np.bincount(base_idx, minlength=len(payments))[is_minority]) <= 1


def test_scores_new_payments_without_labels(spark, tmp_path):
    rows = made_up.transactions()
    output_dir = str(tmp_path / "output")
    unlabelled = [
        row | {"simple_journal": None, "currencycode": "XNEW"} for row in rows[400:600]
    ]
    for name, payments in {"earlier": rows[:400], "later": unlabelled}.items():
        input_dir = made_up.write_tables(
            tmp_path / name, {"card_transactions": payments}
        )
        result = to_sorted_pandas(
            fraud.fraud_scores(spark, input_dir, output_dir), "txid"
        )
    labels = {
        row["txid"]: row["simple_journal"] == "Chargeback" for row in rows[400:600]
    }
    assert (
        len(result) > 190
        and brute_force.roc_auc(result.txid.map(labels), result.probability) > 0.75
    )
