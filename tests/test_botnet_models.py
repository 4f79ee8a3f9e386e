"""Test the botnet jobs that train models or compute approximations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests import made_up
from tests.brute_force import best_kmeans_cost, kmeans_cost, squared_distances
from tests.helpers import assert_same_rows, to_sorted_pandas, query_duckdb
from tripline.models import kmeans, svm
from tripline.plans import botnet
from tripline.plans.botnet.inputs import ENDPOINT_COLUMNS, VOLUME_COLUMNS
from tripline.plans.botnet.sql import FLOW_COUNT_FEATURES


def load_labelled_flows(data_dir, required_columns) -> pd.DataFrame:
    label_filter = "regexp_matches(label, '^flow=From-(Botnet|Normal)')"
    sql = f"SELECT *, (label LIKE '%From-Botnet%')::INT AS infected FROM netflows WHERE {label_filter}"
    return (
        to_sorted_pandas(query_duckdb(data_dir, sql), "flow_id")
        .dropna(subset=required_columns)
        .reset_index(drop=True)
    )


def to_feature_matrix(flows: pd.DataFrame) -> np.ndarray:
    return pd.get_dummies(flows[[*VOLUME_COLUMNS, "proto", "dir"]]).to_numpy(float)


@pytest.fixture(scope="module")
def host_flows(odd_dir):
    return load_labelled_flows(odd_dir, ["starttime", "srcaddr", *VOLUME_COLUMNS])


def test_svm_predictions_are_accurate_out_of_fold(spark, sample_dir):
    result = botnet.svm_flow_predictions(spark, sample_dir)
    fold_expr = "(ntile(3) OVER (PARTITION BY scenario, infected ORDER BY flow_id) - 1)::INT AS fold"
    sql = f"SELECT flow_id, scenario, srcaddr, {fold_expr}, infected FROM ({FLOW_COUNT_FEATURES})"
    assert_same_rows(result.drop("prediction"), query_duckdb(sample_dir, sql))
    predictions = to_sorted_pandas(result, "flow_id")
    assert (predictions.prediction == predictions.infected).mean() > 0.9


def test_single_scenario_predictions_match_full_run(spark, sample_dir):
    scenario_df = botnet.svm_flow_predictions(spark, sample_dir, [1])
    assert_same_rows(
        scenario_df,
        botnet.svm_flow_predictions(spark, sample_dir).where("scenario = 1"),
    )


def test_training_on_all_partitions_improves_on_sample_fit(
    spark, monkeypatch, both_paths
):
    monkeypatch.setattr(svm, "SAMPLE_ROWS", 25)
    counts = np.random.default_rng(0).integers(1, 200, size=(2, 3_000))
    labels = np.int32(abs(np.log2(counts[0] / counts[1])) < 1)
    folds = np.int32(np.arange(3_000) % 2)
    columns = {"a": counts[0], "b": counts[1], "label": labels, "fold": folds}
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(5)

    def compute_accuracy():
        predictions = svm.out_of_fold_predictions(df, ["a", "b"], "label", [], 2)
        return predictions.where("prediction = label").count() / 3_000

    full_data_accuracy = compute_accuracy()
    converged = {"settled": lit(True)}
    monkeypatch.setattr(
        svm, "_step_on_all_rows", lambda _, m, keys: m.table.withColumns(converged)
    )
    assert full_data_accuracy > max(0.985, compute_accuracy() + 0.02)


def test_raises_when_models_do_not_converge(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(svm, "MAX_STEPS", 1)
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    for module, job in {
        svm: botnet.svm_flow_predictions,
        kmeans: botnet.kmeans_symbols,
    }.items():
        monkeypatch.setattr(module, "TOLERANCE", -1)
        with pytest.raises(RuntimeError, match="has not settled"):
            job(spark, odd_dir)


def test_confusion_matrices_match_predictions(spark, odd_dir, as_if_large):
    predictions = to_sorted_pandas(
        botnet.svm_flow_predictions(spark, odd_dir), "flow_id"
    )
    assert not predictions[predictions.scenario.isin([3, 9])].prediction.any()
    metrics = to_sorted_pandas(
        botnet.botnet_classifier(spark, odd_dir), "scenario", "level"
    )
    assert metrics.scenario.tolist() == [1, 1, 2, 2, 3, 3, 9, 9]
    for row in metrics.itertuples():
        scenario_rows = predictions[predictions.scenario == row.scenario]
        if row.level == "host":
            scenario_rows = scenario_rows.groupby("srcaddr").transform("max")
        confusion = np.bincount(
            2 * scenario_rows.infected + scenario_rows.prediction, minlength=4
        )
        assert [row.tn, row.fp, row.fn, row.tp] == confusion.tolist()


def test_kmeans_symbols_are_converged_and_near_optimal(
    spark, odd_dir, host_flows, both_paths
):
    result = to_sorted_pandas(botnet.kmeans_symbols(spark, odd_dir), "flow_id")
    assert result.flow_id.equals(host_flows.flow_id)
    points = to_feature_matrix(host_flows)
    centroids = pd.DataFrame(points).groupby(result.symbol).mean().to_numpy()
    cost = ((points - centroids[result.symbol]) ** 2).sum()
    assert len(centroids) == 6 and (np.diff(centroids[:, 2]) > 0).all()
    assert 0.99 * cost < kmeans_cost(
        points, centroids
    ) and cost < 1.1 * best_kmeans_cost(points, 6)


def test_elbow_costs_match_reported_centroids(spark, odd_dir, host_flows):
    result = to_sorted_pandas(botnet.elbow_curve(spark, odd_dir), "k")
    points = to_feature_matrix(host_flows)
    assert result.k.tolist() == result.centres.map(len).tolist() == list(range(2, 20))
    assert (result.flows == len(points)).all()
    for row in result.itertuples():
        assert row.cost == pytest.approx(kmeans_cost(points, np.stack(row.centres)))
        assert row.cost < 1.1 * best_kmeans_cost(points, row.k, starts=5)


def test_normal_flows_are_assigned_to_nearest_cluster_of_first_bot(
    spark, odd_dir, both_paths
):
    result = to_sorted_pandas(
        botnet.infected_host_clusters(spark, odd_dir), "scenario", "cluster"
    )
    assert result.scenario.tolist() == [1] * 6 + [2] * 6 + [9]
    flows = load_labelled_flows(odd_dir, [*ENDPOINT_COLUMNS, *VOLUME_COLUMNS])
    for scenario, clusters in result.groupby("scenario"):
        scenario_flows = flows[flows.scenario == scenario]
        points = to_feature_matrix(scenario_flows)
        centroids = np.stack(clusters.centre)
        host = scenario_flows.srcaddr[scenario_flows.infected == 1].min()
        bot_points = points[
            (scenario_flows.srcaddr == host) & (scenario_flows.infected == 1)
        ]
        assert set(clusters.host) == {host} and centroids.tolist() == sorted(
            centroids.tolist()
        )
        assert kmeans_cost(bot_points, centroids) <= 1.1 * best_kmeans_cost(
            bot_points, 6
        )
        for column, members in [
            ("host_flows", bot_points),
            ("normal_flows", points[scenario_flows.infected == 0]),
        ]:
            nearest = squared_distances(members, centroids).argmin(axis=1)
            assert np.array_equal(
                clusters[column], np.bincount(nearest, minlength=len(centroids))
            )


def test_fingerprints_match_bigram_frequencies(spark, odd_dir, tmp_path):
    symbols = to_sorted_pandas(botnet.kmeans_symbols(spark, odd_dir), "flow_id")
    host_sequences = symbols.groupby(["infected", "srcaddr"]).symbol.agg(list).to_dict()

    def score(model, sequence):
        bigram_counts = Counter(pairwise(model))
        probabilities = [
            bigram_counts[bigram] / max(bigram_counts.total(), 1)
            for bigram in pairwise(sequence)
        ]
        return np.mean(probabilities) if probabilities else 0.0

    expected = pd.DataFrame(
        {
            "model_host": model[1],
            "host": host[1],
            "infected": host[0],
            "model_flows": len(host_sequences[model]),
            "host_flows": len(host_sequences[host]),
            "score": score(host_sequences[model], host_sequences[host]),
        }
        for model in host_sequences
        for host in host_sequences
        if model[0] == 1 and model != host
    )
    expected["matched"] = (expected.score > 0.99).astype(int)
    assert expected.matched.any()
    assert_same_rows(botnet.botnet_fingerprint(spark, odd_dir, str(tmp_path)), expected)
    confusion = spark.read.parquet(str(tmp_path / "match_confusion")).first()
    assert confusion.tp == (expected.matched & expected.infected).sum()

    bins = to_sorted_pandas(
        botnet.fingerprint_score_histograms(spark, odd_dir), "infected", "bin"
    )
    assert (
        bins.groupby("infected").pairs.sum().equals(expected.groupby("infected").size())
    )
    for row in bins.itertuples():
        scores = (
            expected.score[expected.infected == row.infected].round(12).clip(lower=1e-9)
        )
        assert (
            row.pairs == scores.between(row.lower_edge, row.upper_edge, "right").sum()
        )
        assert (row.lower_edge, row.upper_edge) == (row.bin / 100, (row.bin + 1) / 100)

    def cosine_similarity(left, right):
        return score(left, right) / (
            np.sqrt(score(left, left) * score(right, right)) or 1
        )

    expected["cosine"] = [
        cosine_similarity(
            host_sequences[1, row.model_host], host_sequences[row.infected, row.host]
        )
        for row in expected.itertuples()
    ]
    best_matches = to_sorted_pandas(
        botnet.fingerprint_best_matches(spark, odd_dir), "host", "infected"
    )
    assert np.allclose(
        best_matches.score, expected.groupby(["host", "infected"]).cosine.max()
    )


def test_each_bot_family_matches_its_own_bot(spark, tmp_path):
    # Flow sizes per synthetic host; an unnormalized dot product would favour the steady bot.
    bots = {"steady": [1] * 30, "bursty": [1, 1, 1, 1, 9] * 6}
    candidates = {
        "like steady": [1] * 20,
        "like bursty": [1, 1, 1, 1, 9] * 4,
        "one flow": [1],
    }
    template = made_up.flows()[0]
    rows = [
        template
        | {"srcaddr": host, "totbytes": 1_000 * size, "label": f"flow=From-{kind}"}
        for kind, hosts in {"Botnet": bots, "Normal": candidates}.items()
        for host, sizes in hosts.items()
        for size in sizes
    ]
    flows = [row | {"flow_id": flow_id} for flow_id, row in enumerate(rows)]
    input_dir = made_up.write_tables(tmp_path, {"netflows": flows})
    result = botnet.fingerprint_best_matches(spark, input_dir)
    matches = {
        row.host: row.model_host for row in result.where("infected = 0").collect()
    }
    assert matches == {
        "like steady": "steady",
        "like bursty": "bursty",
        "one flow": None,
    }


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    flows = to_sorted_pandas(
        query_duckdb(data_dir, "SELECT * FROM netflows"), "flow_id"
    )
    result = to_sorted_pandas(
        botnet.approx_flow_cuts(spark, data_dir), "scenario", "feature", "percent"
    )
    assert len(result) == flows.scenario.nunique() * 16
    for row in result.itertuples():
        values = flows[flows.scenario == row.scenario][row.feature].dropna()
        rank = row.percent * len(values) // 100
        tolerance = 1 + len(values) / 1_000
        assert row.flows == len(values) and (values == row.cut).any()
        assert (
            (values < row.cut).sum() - tolerance
            <= rank
            <= (values <= row.cut).sum() - 1 + tolerance
        )
