"""Test the PCA subspace and forecasting jobs against pandas reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.brute_force import arma_errors_and_forecasts, block_means
from tests.helpers import assert_same_rows, to_sorted_pandas
from tripline.models.arma import describe_series, fit_arma, with_forecast
from tripline.models.subspace import (
    fit_subspaces,
    prepare_residual_models,
    with_residuals,
)
from tripline.operators import series
from tripline.plans import sensors
from tripline.plans.sensors.residuals import training_blocks
from tripline.plans.sensors.sets import SensorSets
from tripline.sources.schemas import SIGNALS


@pytest.fixture(scope="module")
def plants(odd_dir):
    return brute_force.build_plant_models(odd_dir)


@pytest.fixture(scope="module")
def modelled(plants):
    return {plant_id: plant for plant_id, plant in plants.items() if plant.modelled}


def expected_residuals(plants) -> pd.DataFrame:
    return pd.concat(
        plant.test[["reading_id", "plant_id", "attack"]].assign(
            residual=plant.residuals(plant.test, plant.test)
        )
        for plant in plants.values()
        if plant.modelled
    )


def training_series(plants):
    for plant_id, plant in plants.items():
        for signal, values in block_means(plant.train[plant.kept], 900).items():
            if values.notna().all():
                yield (plant_id, signal), values.to_numpy()


def test_pca_detector_matches_reference_on_sample_tables(spark, sample_dir):
    expected = expected_residuals(brute_force.build_plant_models(sample_dir))
    expected["alarm"] = (expected.residual >= 7).astype(int)
    assert_same_rows(sensors.pca_detector(spark, sample_dir), expected)


def test_pca_detector_matches_reference_on_edge_cases(
    spark, odd_dir, plants, as_if_large, tmp_path
):
    expected = expected_residuals(plants)
    actual = sensors.pca_detector(spark, odd_dir, str(tmp_path))
    assert_same_rows(actual.drop("alarm"), expected)
    scores = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "subspace_scores")), "plant_id"
    )
    attacks = expected[expected.attack == 1]
    assert scores.plant_id.tolist() == [1, 5]
    assert np.array_equal(
        scores.recall, (attacks.residual >= 7).groupby(attacks.plant_id).mean()
    )


def test_pca_detector_scores_random_sample(spark, odd_dir, plants):
    actual = sensors.pca_detector(spark, odd_dir, test_share=0.1).where("plant_id = 1")
    assert actual.count() == -(-len(plants[1].test) // 10)


def test_pca_spectrum_matches_reference(spark, odd_dir, modelled):
    expected = pd.concat(
        pd.DataFrame({"plant_id": plant_id, "variance": plant.variances}).assign(
            component=lambda pdf: pdf.index,
            share=plant.variances / plant.variances.sum(),
            cumulative_share=lambda pdf: pdf.share.cumsum(),
            in_subspace=np.arange(len(plant.kept)) < plant.components,
        )
        for plant_id, plant in modelled.items()
    )
    assert_same_rows(sensors.pca_spectrum(spark, odd_dir), expected)


def test_pca_projectors_match_reference(spark, odd_dir, modelled):
    expected = pd.DataFrame(
        {
            "plant_id": plant_id,
            "signal_a": plant.kept[a],
            "signal_b": plant.kept[b],
            "components": plant.components,
            "normal_weight": weight,
            "residual_weight": (a == b) - weight,
        }
        for plant_id, plant in modelled.items()
        for (a, b), weight in np.ndenumerate(plant.projector)
    )
    assert_same_rows(sensors.pca_projectors(spark, odd_dir), expected)


def test_pca_training_residuals_match_reference(spark, odd_dir, modelled):
    expected = pd.concat(
        pd.DataFrame({"plant_id": plant_id, "block": plant.blocks.index}).assign(
            readings=np.bincount(np.arange(len(plant.train)) // 120),
            warm_up=plant.blocks.index < plant.warm_up,
            residual=plant.residuals(plant.blocks, plant.blocks),
        )
        for plant_id, plant in modelled.items()
    )
    assert_same_rows(sensors.pca_training_residuals(spark, odd_dir), expected)


def test_residual_histogram_matches_numpy(spark, odd_dir, plants):
    actual = to_sorted_pandas(
        sensors.residual_histogram(spark, odd_dir), "plant_id", "attack", "bin"
    )
    for key, residuals in (
        expected_residuals(plants).groupby(["plant_id", "attack"]).residual
    ):
        num_bins = max(
            len(np.histogram_bin_edges(residuals, rule)) - 1
            for rule in ("fd", "sturges")
        )
        counts, edges = np.histogram(residuals, num_bins)
        group = actual[(actual[["plant_id", "attack"]] == key).all(axis=1)]
        assert group.bin.tolist() == np.flatnonzero(counts).tolist()
        assert group.readings.tolist() == counts[group.bin].tolist()
        assert np.allclose(group.upper_edge, edges[group.bin + 1])


def test_threshold_sweep_matches_reference(spark, odd_dir, plants):
    residuals = expected_residuals(plants)
    actual = to_sorted_pandas(
        sensors.residual_threshold_sweep(spark, odd_dir), "plant_id", "tenths"
    )
    assert actual.tenths.tolist() == list(range(10, 100)) * 2
    for row in actual.itertuples():
        plant_rows = residuals[residuals.plant_id == row.plant_id]
        counts = np.bincount(
            2 * plant_rows.attack + (plant_rows.residual >= row.tenths / 10),
            minlength=4,
        )
        assert [row.tn, row.fp, row.fn, row.tp] == counts.tolist()
    assert actual[actual.plant_id == 5].fpr.isna().all() and np.allclose(
        actual.tpr + actual.fnr, 1
    )


def test_centred_training_residuals_match_unexplained_variance(spark, odd_dir, plants):
    blocks_df = training_blocks(SensorSets.read(spark, odd_dir)).where("plant_id = 1")
    models = fit_subspaces(blocks_df, "signals", ["plant_id"])
    residual_models = prepare_residual_models(models, ["plant_id"])
    scored_df = with_residuals(
        blocks_df, "signals", residual_models, ["plant_id"], centred=True
    )
    residuals = to_sorted_pandas(scored_df.where("NOT warm_up"), "block").residual
    unexplained_variance = plants[1].variances[plants[1].components :].sum()
    assert residuals.sum() / (len(residuals) - 1) == pytest.approx(unexplained_variance)


def test_sensor_sample_is_uniform_and_deterministic(spark, odd_dir, plants):
    actual = to_sorted_pandas(
        sensors.sensor_sample(spark, odd_dir, size=5_000), "reading_id"
    )
    for plant_id, sample in actual.groupby("plant_id"):
        source_rows = plants[plant_id].train.iloc[sample.position]
        assert len(sample) == min(5_000, len(plants[plant_id].train))
        assert sample.reading_id.tolist() == source_rows.reading_id.tolist()
        assert np.array_equal(
            np.stack(sample.signals), source_rows[SIGNALS], equal_nan=True
        )
    decile_counts = np.bincount(
        actual.position[actual.plant_id == 1] * 10 // len(plants[1].train)
    )
    assert decile_counts.min() > 450 and decile_counts.max() < 550
    rerun = to_sorted_pandas(
        sensors.sensor_sample(spark, odd_dir, size=5_000), "reading_id"
    )
    assert rerun.reading_id.equals(actual.reading_id)


def yule_walker(values, order):
    centred = values - values.mean()
    autocovariances = np.correlate(centred, centred, "full")[len(values) - 1 :] / len(
        values
    )
    toeplitz_matrix = autocovariances[
        np.abs(np.subtract.outer(range(order), range(order)))
    ]
    coefficients = np.linalg.solve(toeplitz_matrix, autocovariances[1 : order + 1])
    return (
        coefficients,
        autocovariances[0] - coefficients @ autocovariances[1 : order + 1],
    )


def aicc(values, ar=(), ma=()):
    n, k = len(values), len(ar) + len(ma) + 2
    errors, _ = arma_errors_and_forecasts(values, values.mean(), ar, ma, 0)
    return n * np.log(np.mean(errors**2)) + (
        2 * k * n / (n - k - 1) if k < n - 1 else np.inf
    )


def test_ar_order_sweep_matches_yule_walker(spark, odd_dir, plants, as_if_large):
    rows = []
    for (plant_id, signal), values in training_series(plants):
        n = len(values)
        for order in range(1, min(10, n - 1) + 1):
            sigma2 = yule_walker(values, order)[1]
            aic = n * np.log(2 * np.pi * sigma2) + n + 2 * (order + 2)
            rows.append((plant_id, signal, order, n, sigma2, aic))
    expected = pd.DataFrame(
        rows, columns="plant_id signal ar_order blocks sigma2 aic".split()
    )
    expected["best"] = expected.aic == expected.groupby(
        ["plant_id", "signal"]
    ).aic.transform("min")
    assert_same_rows(sensors.ar_order_sweep(spark, odd_dir), expected)


def test_fitted_arma_models_match_reference_recursion(
    spark, odd_dir, plants, both_paths
):
    series_by_key = {
        key: values for key, values in training_series(plants) if len(values) >= 4
    }
    actual = to_sorted_pandas(
        sensors.arma_fit_forecast(spark, odd_dir), "plant_id", "signal"
    )
    assert list(zip(actual.plant_id, actual.signal)) == sorted(series_by_key)
    for model in actual.itertuples():
        values = series_by_key[model.plant_id, model.signal]
        horizon = -(-len(plants[model.plant_id].test) // 900)
        errors, forecast = arma_errors_and_forecasts(
            values, model.mean, model.ar, model.ma, horizon
        )
        assert model.sigma2 == pytest.approx(np.mean(errors**2))
        assert model.aicc == pytest.approx(aicc(values, model.ar, model.ma))
        assert (
            model.aicc
            <= min(aicc(values), aicc(values, yule_walker(values, 1)[0])) + 1e-6
        )
        assert len(model.forecast) == horizon and np.allclose(
            model.forecast, forecast, rtol=1e-10
        )


def test_fit_arma_recovers_process_from_long_series(spark, monkeypatch):
    monkeypatch.setattr(series, "CHUNK_STEPS", 700)
    shocks = np.random.default_rng(7).normal(size=6_000)
    values = np.zeros(6_000)
    for step in range(1, 6_000):
        values[step] = 0.8 * values[step - 1] + shocks[step] + 0.5 * shocks[step - 1]
    table = pa.table(
        {"name": ["a"] * 6_000, "block": np.arange(6_000), "value": values + 10}
    )
    df = spark.createDataFrame(table)
    models = fit_arma(df, describe_series(df, ["name"]), ["name"])
    model = models.first()
    errors, forecast = arma_errors_and_forecasts(
        values + 10, model.mean, model.ar, model.ma, 40
    )
    assert np.corrcoef(errors, shocks)[0, 1] > 0.995
    assert model.sigma2 == pytest.approx(np.mean(errors**2), rel=1e-9)
    actual = to_sorted_pandas(with_forecast(df, models, ["name"]), "block")
    assert np.allclose(actual.forecast[:40], forecast)


def test_arma_variance_is_exact_for_slowly_decaying_errors(spark, monkeypatch):
    monkeypatch.setattr("tripline.operators.series.CHUNK_STEPS", 700)
    shocks = np.random.default_rng(0).normal(size=3_000)
    values = shocks - 0.98 * np.append(0, shocks[:-1])
    table = pa.table({"name": ["a"] * 3_000, "block": range(3_000), "value": values})
    df = spark.createDataFrame(table)
    series_stats = describe_series(df, ["name"])
    assert fit_arma(df, series_stats, ["name"]).first().sigma2 < 1.05 * shocks.var()

    def get_true_coefficients(blocks, products, orders):
        coefficients = np.zeros((len(orders), 2, 5))
        coefficients[orders.index((0, 1)), 1, 0] = -0.98
        return coefficients

    monkeypatch.setattr("tripline.models.arma._estimates", get_true_coefficients)
    model = fit_arma(df, series_stats, ["name"]).first()
    errors, _ = arma_errors_and_forecasts(values, model.mean, [], [-0.98], 0)
    assert model.ma == [-0.98] and model.sigma2 == pytest.approx(
        np.mean(errors**2), rel=1e-9
    )


def test_arma_alarm_voting_matches_reference_for_readings_and_exported_blocks(
    spark, odd_dir, plants, tmp_path
):
    alarms_df = sensors.arma_detector(spark, odd_dir)
    actual = to_sorted_pandas(alarms_df, "signal", "block")
    models = to_sorted_pandas(
        sensors.arma_fit_forecast(spark, odd_dir).where("plant_id = 1"), "signal"
    )
    train_means = block_means(plants[1].train[models.signal], 900)
    test_means = block_means(plants[1].test[models.signal], 900)
    assert np.allclose(actual.forecast, np.concatenate(models.forecast))
    assert np.allclose(actual.actual, test_means.T.to_numpy().ravel())
    assert np.allclose(actual.threshold, 2 * train_means.std()[actual.signal])
    assert (
        actual.signal_alarm
        == ((actual.forecast - actual.actual).abs() > actual.threshold)
    ).all()
    vote_margin = (2 * actual.signal_alarm - 1).groupby(actual.block).transform("sum")
    assert (actual.majority_alarm == (vote_margin > 0)).all()
    assert (actual.lenient_alarm == (vote_margin > -16)).all()

    sensors.sensor_block_export(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        sensors.arma_detector(spark, str(tmp_path), exported_blocks=True), alarms_df
    )


def test_detectors_are_compared_on_the_same_blocks(spark, odd_dir, plants, tmp_path):
    comparison_df = sensors.detector_comparison(
        spark, odd_dir, str(tmp_path), margin=-4
    )
    actual = to_sorted_pandas(comparison_df, "plant_id", "block")
    assert actual.plant_id.tolist() == [1, 1, 1, 1, 5]
    blocks = block_means(plants[1].test[plants[1].kept], 900)
    assert np.allclose(actual.residual, [*plants[1].residuals(blocks, blocks), 0])
    assert actual.attack.tolist() == [1, 0, 1, 0, 1]
    # Plant 1 has ten selected signals, but arma_detector skips the one with missing training data.
    signal_alarms = (
        to_sorted_pandas(sensors.arma_detector(spark, odd_dir), "block")
        .groupby("block")
        .signal_alarm
    )
    lower_bound, upper_bound = (
        2 * (signal_alarms.sum() + extra_vote) - 10 > -4 for extra_vote in (0, 1)
    )
    assert (
        lower_bound.any()
        and actual.arma_alarm[:4].between(lower_bound, upper_bound).all()
    )
    assert actual.arma_alarm[4] == 0
    agreement = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "detector_agreement")), "plant_id"
    )
    assert agreement.tp.sum() == (actual.pca_alarm & actual.arma_alarm).sum()
