"""Test that task memory, shuffle size and data sent to the driver do not grow with table size."""

import tracemalloc
from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tripline.models import svm
from tripline.operators import batches, lookups
from tripline.operators.cell_search import PointSet, search
from tripline.operators.lookups import Lookup
from tripline.plans.sensors import sensor_sample


def measure_peak_memory(func: Callable[[], Any]) -> tuple[Any, int]:
    """Call `func` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def summaries_received(spark, monkeypatch) -> list[int]:
    """Record the number of summaries collected to the driver in each pass over a table."""
    summary_counts = []
    dataframe_cls = type(spark.range(1))
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df) -> pa.Table:
        table = to_arrow(df)
        if table.column_names == ["_packed"]:
            summary_counts.append(len(table))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return summary_counts


def test_newton_step_emits_one_hessian_per_task_and_model(spark, monkeypatch):
    output_dfs = []
    dataframe_cls = type(spark.range(1))
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        output_dfs.append(map_in_arrow(df, *args))
        return output_dfs[-1]

    train_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id % 3 AS site",
        "array(log2(id + 1)) AS point",
        "array(id % 2D, 1 - id % 2D) AS costs",
    )
    fit_initial = partial(svm._fit_initial_model, 4, 0.25)
    sample_df = svm._importance_sample(train_df, ["site"])
    models = Lookup.of(
        batches.map_groups(sample_df, ["site"], fit_initial, svm._MODEL_STATE_SCHEMA, 3)
    )
    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    assert svm._step_on_all_rows(train_df, models, ["site"]).count() == 3
    assert [df.count() for df in output_dfs] == [2 * 3]


def test_kernel_and_loss_have_low_memory_overhead():
    points = np.random.default_rng(0).normal(size=(20_000, 4))
    kernel, peak_bytes = measure_peak_memory(
        lambda: svm._kernel_matrix(points, points[:100], 0.25)
    )
    assert peak_bytes < 1.3 * kernel.nbytes
    assert np.allclose(
        kernel[:, 7], np.exp(-0.25 * ((points - points[7]) ** 2).sum(axis=1))
    )
    costs = np.tile([0.0, 1.0], (len(points), 1))
    terms, peak_bytes = measure_peak_memory(
        lambda: svm._loss_terms(kernel, costs, np.zeros(101))
    )
    assert peak_bytes < 0.3 * kernel.nbytes
    assert all(
        map(
            np.allclose, terms, [20_000, -2 * kernel.sum(axis=0), 2 * kernel.T @ kernel]
        )
    )


def test_sample_too_large_to_broadcast_shuffles_only_sampled_signals(
    spark, odd_dir, monkeypatch
):
    shuffled_counts, salted = [], Lookup.salted

    def spy_salted(lookup, df, *args):
        shuffled_counts.append(df.select("signals").count())
        return salted(lookup, df, *args)

    expected = sensor_sample(spark, odd_dir, size=20).toArrow()
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 400)
    monkeypatch.setattr(Lookup, "salted", spy_salted)
    assert_same_rows(sensor_sample(spark, odd_dir, size=20), expected)
    assert shuffled_counts == [len(expected)]


def test_neighbour_search_with_ties_uses_bounded_memory():
    queries, candidates = (
        PointSet(np.ones((size, 110)), np.ones(size, int)) for size in (256, 512)
    )
    matches, peak_bytes = measure_peak_memory(lambda: search(queries, candidates, 2))
    assert (
        matches["candidate"].tolist() == [0, 1] * 256 and not matches["squared"].any()
    )
    assert peak_bytes < 30_000_000
