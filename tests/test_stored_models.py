"""Test scoring new data with saved models. The modified rows are synthetic."""

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.helpers import (
    assert_same_rows,
    to_csv_lines,
    to_sorted_pandas,
    list_part_files,
    query_duckdb,
    write_files,
)
from tripline.cli import main
from tripline.plans import botnet, fraud
from tripline.plans.botnet.screening import fit_botnet_models, screen_flows
from tripline.plans.fraud.scoring import (
    FraudModel,
    fit_fraud_model,
    score_payment_exports,
)
from tripline.sources.exports import TRANSACTION_CSV
from tripline.sources.store import Store


def test_new_payment_scores_exceed_minimum_roc_auc(spark, sample_dir):
    actual = to_sorted_pandas(
        fraud.fraud_score_new_payments(spark, sample_dir), "line_id"
    )
    assert list(actual) == [
        "line_id",
        "txid",
        "simple_journal",
        "probability",
        "prediction",
    ]
    assert (
        actual.line_id.is_unique
        and (actual.prediction == (actual.probability > 0.5)).all()
    )
    labelled = actual[actual.simple_journal.isin(["Chargeback", "Settled"])]
    assert (
        brute_force.roc_auc(
            labelled.simple_journal == "Chargeback", labelled.probability
        )
        > 0.75
    )


def test_saved_fraud_model_scores_or_rejects_every_line_without_training_data(
    spark, odd_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    fit_fraud_model(
        spark, odd_dir, model_dir, trees=7, loss="logistic", min_samples_split=9
    )
    params = FraudModel.load(spark, model_dir).parameters
    assert (params["trees"], params["loss"], params["min_samples_split"]) == (
        7,
        "logistic",
        9,
    )

    overrides = [
        {},
        {},
        {"simple_journal": "Refused"},
        {"txid": None, "simple_journal": None},
    ]
    overrides += [{"currencycode": "XNEW"}, {"currencycode": "XOTHER"}]
    overrides += [{"accountcode": None}, {"creationdate": None}, {"amount": "#ERR"}]
    rows = [made_up.transactions()[0] | override for override in overrides]
    lines = to_csv_lines(rows, TRANSACTION_CSV, "%Y-%m-%d %H:%M:%S")
    raw_dir = write_files(tmp_path / "raw", {"no_header.csv": lines})
    actual = to_sorted_pandas(
        score_payment_exports(spark, raw_dir, model_dir, model_dir, text_files=True),
        "line_id",
    )
    assert actual.line_id.tolist() == list(range(6))
    assert actual.probability[:4].nunique() == actual.probability[4:].nunique() == 1
    reasons = to_sorted_pandas(
        Store(spark, model_dir).load("unscored_lines"), "line_id"
    ).reason
    assert reasons.tolist() == [
        "missing accountcode",
        "missing creationdate",
        "unreadable amount",
    ]


def test_model_trained_without_fraud_predicts_no_fraud(spark, tmp_path):
    settled_rows = [
        row | {"simple_journal": "Settled"} for row in made_up.transactions()
    ]
    lines = made_up.file_lines(made_up.payment_files())
    tables = {"card_transactions": settled_rows, "transaction_csv_lines": lines}
    actual = fraud.fraud_score_new_payments(
        spark, made_up.write_tables(tmp_path, tables), trees=3
    )
    assert {row.prediction for row in actual.collect()} == {0}


def test_screening_scores_all_flows_and_flags_hosts(spark, sample_dir, tmp_path):
    actual = to_sorted_pandas(
        botnet.botnet_screen_background(spark, sample_dir, str(tmp_path)), "flow_id"
    )
    valid_flows_sql = "SELECT flow_id FROM netflows WHERE srcaddr || dstaddr || sport || dport IS NOT NULL"
    assert actual.flow_id.equals(
        to_sorted_pandas(query_duckdb(sample_dir, valid_flows_sql), "flow_id").flow_id
    )
    labelled = actual[actual.flow_class < 2]
    assert (
        len(labelled) < len(actual)
        and (labelled.prediction == labelled.flow_class).mean() > 0.8
    )
    predictions_by_host = actual.groupby(["scenario", "srcaddr"]).prediction
    assert np.array_equal(actual.host_flagged, predictions_by_host.transform("max"))
    host_counts = predictions_by_host.agg(
        flows="size", flagged_flows="sum"
    ).reset_index()
    flagged_hosts_df = Store(spark, str(tmp_path)).load("flagged_hosts")
    assert_same_rows(flagged_hosts_df, host_counts[host_counts.flagged_flows > 0])


def test_saved_botnet_models_score_unlabelled_flows_and_are_overwritten_per_scenario(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "output"
    baseline = to_sorted_pandas(
        botnet.botnet_screen_background(spark, odd_dir, str(output_dir)), "flow_id"
    )
    assert set(baseline.prediction[baseline.scenario == 3]) == {0}
    assert set(baseline.prediction[baseline.scenario == 9]) == {1}

    rows = [row | {"label": None} for row in made_up.flows()]
    unlabelled_dir = made_up.write_tables(tmp_path / "unlabelled", {"netflows": rows})
    original_files = list_part_files(output_dir / "botnet_models" / "scenario=1")
    fit_botnet_models(spark, odd_dir, str(output_dir), [2])
    fit_botnet_models(spark, unlabelled_dir, str(output_dir), [9])
    assert (
        list_part_files(output_dir / "botnet_models" / "scenario=1") == original_files
    )
    rescored = to_sorted_pandas(
        screen_flows(spark, unlabelled_dir, str(output_dir)), "flow_id"
    )
    assert np.array_equal(
        rescored.prediction, baseline.prediction.where(baseline.scenario != 9, 0)
    )


def test_single_scenario_screening_with_large_data_plans_matches_full_run(
    spark, odd_dir, request
):
    expected = (
        botnet.botnet_screen_background(spark, odd_dir).where("scenario = 2").toArrow()
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        botnet.botnet_screen_background(spark, odd_dir, scenarios=[2]), expected
    )


def test_cli_requires_model_dir(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["screen_flows", odd_dir])
    assert "model_dir" in capsys.readouterr().err
