"""Test the classifiers and the nearest-neighbour join on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.helpers import to_sorted_pandas
from tripline.models.folds import Folds
from tripline.models.gaussian import LinearDiscriminant, NaiveBayes
from tripline.operators.neighbours import _plan_join_layout, nearest_neighbours


def make_folds(spark, points, labels, count=2, num_partitions=3) -> Folds:
    ids = np.arange(len(points))
    columns = {"id": ids, "fold": np.int32(ids % count), "label": np.int32(labels)}
    df = spark.createDataFrame(
        pa.table(columns | {"features": points.astype(float).tolist()})
    )
    return Folds.of(df.repartition(num_partitions).checkpoint(), count)


def make_noisy_dataset(rows=600, width=3):
    """Generate noisy data with low-cardinality features, so every possible split is a candidate."""
    rng = np.random.default_rng(5)
    points = rng.integers(0, 6, size=(rows, width))
    probabilities = np.where((points[:, 0] > 3) ^ (points[:, 1] < 2), 0.85, 0.1)
    return points, (rng.random(rows) < probabilities).astype(int)


@pytest.mark.parametrize("shape", ["cloud", "lattice", "far_from_zero", "mostly_equal"])
def test_neighbour_join_matches_brute_force(spark, both_paths, shape):
    rng = np.random.default_rng(6)
    points = {
        "cloud": rng.normal(size=(400, 5)) * [100, 10, 1, 1, 1],
        "lattice": rng.integers(0, 8, size=(400, 3)),
        "far_from_zero": 1e9 + rng.integers(0, 9, size=(400, 2)) * [1e7, 1 / 8],
        "mostly_equal": rng.normal(size=(400, 2)) * (rng.random((400, 1)) < 0.4),
    }[shape]
    folds = make_folds(spark, points, np.zeros(400), count=3)
    result = to_sorted_pandas(nearest_neighbours(folds.test, folds.train, 5), "id")
    for i, neighbours in enumerate(result.neighbours):
        expected = brute_force.nearest(
            points, points[i], np.arange(400) % 3 != i % 3, 5
        )
        assert [neighbour["id"] for neighbour in neighbours] == expected.tolist()


def test_finds_neighbours_for_queries_far_from_all_candidates(spark):
    points = np.arange(600.0)[:, None] + np.arange(600)[:, None] % 2 * 1e6
    folds = make_folds(spark, points, np.zeros(600))
    result = to_sorted_pandas(nearest_neighbours(folds.test, folds.train, 2), "id")
    ids = [
        [neighbour["id"] for neighbour in neighbours]
        for neighbours in result.neighbours
    ]
    assert ids == [[1, 3], [598, 596]] * 300


def test_cells_hold_fewer_rows_for_high_dimensional_vectors(spark, monkeypatch):
    monkeypatch.setattr("tripline.operators.neighbours.VALUES_PER_CELL", 2_000)
    points = np.random.default_rng(3).normal(size=(2_000, 50))
    folds = make_folds(spark, points, np.zeros(2_000))
    cells = _plan_join_layout(folds.test, folds.train, 4, 1.0).cells
    # Each point counts twice in its cell: once as a query and once as a candidate.
    assert 2 * 50 * np.bincount(cells.home(points)).max() <= 2.5 * 2_000


@pytest.mark.parametrize(
    ("classifier", "probability"),
    [
        (LinearDiscriminant(), np.nan),
        (NaiveBayes(), np.nan),
    ],
)
def test_handles_single_class_training_data(spark, classifier, probability):
    points, _ = make_noisy_dataset(rows=5, width=20)
    result = to_sorted_pandas(
        classifier.predict(make_folds(spark, points, np.zeros(5))), "id"
    )
    assert np.allclose(result.probability, [probability] * 5, atol=1e-6, equal_nan=True)
