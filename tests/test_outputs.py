"""Test file ingestion and persisted job outputs, including reruns."""

import numpy as np
import pytest

from tests import made_up
from tests.helpers import (
    assert_same_rows,
    to_csv_lines,
    to_sorted_pandas,
    list_part_files,
    read_text_lines,
    write_files,
)
from tripline.cli import main
from tripline.plans import botnet, fraud, honeypot, sensors
from tripline.plans.botnet.classification import read_scenario_scores
from tripline.plans.honeypot.addresses import read_addresses
from tripline.sources import exports
from tripline.sources.schemas import SIGNALS
from tripline.sources.store import Store


@pytest.mark.parametrize(
    ("job", "files", "reasons"),
    [
        (
            fraud.transactions_load,
            made_up.payment_files(),
            {"unreadable bin", "unreadable txid"},
        ),
        (
            sensors.sensor_load,
            made_up.recording_files(),
            {"unexpected columns in the header"},
        ),
        (botnet.netflow_load, made_up.capture_files(), {"16 fields instead of 15"}),
    ],
)
def test_loading_text_files_matches_loading_lines_table(
    spark, odd_dir, tmp_path, job, files, reasons
):
    output_dir = str(tmp_path / "output")
    from_table = job(spark, odd_dir, output_dir).drop("line_id", "file_path").toArrow()
    from_files = job(
        spark, write_files(tmp_path / "raw", files), output_dir, text_files=True
    )
    assert_same_rows(from_files.drop("line_id", "file_path"), from_table)
    assert reasons <= {
        row.reason for row in Store(spark, output_dir).load("rejected_lines").collect()
    }


def test_reloading_scenario_overwrites_only_its_partition(spark, tmp_path):
    files = made_up.capture_files()
    output_dir = tmp_path / "output"
    botnet.netflow_load(
        spark, write_files(tmp_path / "raw", files), str(output_dir), text_files=True
    )
    original_files = list_part_files(output_dir / "netflows.parquet" / "scenario=12")
    files["1/capture_0.binetflow"] = files["12/capture_0.binetflow"]
    raw_dir = write_files(tmp_path / "raw", files)
    flows_df = botnet.netflow_load(
        spark, raw_dir, str(output_dir), [1], text_files=True
    )
    assert sorted(row.scenario for row in flows_df.collect()) == [1, 12]
    assert (
        list_part_files(output_dir / "netflows.parquet" / "scenario=12")
        == original_files
    )
    assert spark.read.parquet(str(output_dir / "rejected_lines")).count() == 0


def test_fraud_jobs_read_ingested_payment_exports(spark, tmp_path):
    rows = [row for row in made_up.transactions() if row["issuercountrycode"] != ""]
    lines = to_csv_lines(rows, exports.TRANSACTION_CSV, "%Y-%m-%d %H:%M:%S")
    raw_dir = write_files(tmp_path / "raw", {"a.csv": ["header", *lines]})
    loaded_dir = str(tmp_path / "loaded")
    fraud.transactions_load(spark, raw_dir, loaded_dir, text_files=True)
    typed_dir = made_up.write_tables(tmp_path / "typed", {"card_transactions": rows})
    assert_same_rows(
        fraud.fraud_profile(spark, loaded_dir), fraud.fraud_profile(spark, typed_dir)
    )


def test_sensor_jobs_read_ingested_recordings(spark, odd_dir, tmp_path):
    rows = [row for row in made_up.readings() if row["plant_id"] == 5]
    files = {}
    for recording in ("attack", "normal"):
        recording_rows = [row for row in rows if row["recording"] == recording]
        lines = to_csv_lines(recording_rows, exports.SENSOR_CSV, "%d/%m/%Y %I:%M:%S %p")
        files[f"site_5/{recording}.csv"] = [",", exports.SENSOR_HEADER, *lines]
    files["site_6/normal.csv"] = [",", "only,a,strange,header"]
    loaded_dir = str(tmp_path / "loaded")
    sensors.sensor_load(
        spark, write_files(tmp_path / "raw", files), loaded_dir, text_files=True
    )
    alarm_dfs = (
        sensors.pca_detector(spark, data_dir) for data_dir in (loaded_dir, odd_dir)
    )
    actual, expected = (df.drop("reading_id") for df in alarm_dfs)
    assert actual.count() == 50
    assert_same_rows(actual, expected.where("plant_id = 5"))
    assert (
        Store(spark, loaded_dir).load("rejected_lines").first().line
        == "only,a,strange,header"
    )


def test_botnet_jobs_read_ingested_captures(spark, odd_dir, tmp_path):
    files, loaded_dir = {}, str(tmp_path / "loaded")
    for row in made_up.flows():
        lines = files.setdefault(f"{row['scenario']}/capture.binetflow", ["header"])
        lines += to_csv_lines([row], exports.FLOW_CSV, "%Y/%m/%d %H:%M:%S.%f")
    botnet.netflow_load(
        spark, write_files(tmp_path / "raw", files), loaded_dir, text_files=True
    )
    assert_same_rows(
        *(
            botnet.botnet_classifier(spark, data_dir)
            for data_dir in (loaded_dir, odd_dir)
        )
    )


def test_feature_export_overwrites_stale_files_and_round_trips(
    spark, odd_dir, tmp_path
):
    write_files(tmp_path, {"features/part-of-an-earlier-run.txt": ["1 2 3"]})
    rows = fraud.fraud_feature_export(spark, odd_dir, str(tmp_path)).collect()
    parsed_rows = [
        list(map(float, line.split(" ")))
        for line in read_text_lines(tmp_path / "features")
    ]
    assert sorted(parsed_rows) == sorted([*row.features, row.label] for row in rows)


def test_extracted_addresses_round_trip_in_order(spark, odd_dir, tmp_path, as_if_large):
    extracted = to_sorted_pandas(
        honeypot.source_ip_extract(spark, odd_dir, str(tmp_path)), "position"
    )
    lines = to_sorted_pandas(
        read_addresses(spark, str(tmp_path / "addresses"), text_files=True), "line_id"
    )
    assert np.array_equal(lines.key, extracted.src_addr)


def test_saved_datasets_are_reused_and_incomplete_ones_rebuilt(
    spark, odd_dir, tmp_path
):
    expected = sensors.sensor_prepare(spark, odd_dir, str(tmp_path)).toArrow()
    train_files = list_part_files(tmp_path / "train_set")
    test_files = list_part_files(tmp_path / "test_set")
    assert read_text_lines(tmp_path / "test_set")[0].split(",")[4:] == [
        *SIGNALS,
        "attack",
    ]
    (tmp_path / "test_set" / "_SUCCESS").unlink()
    sensors.sensor_prepare(spark, odd_dir, str(tmp_path))
    assert (
        list_part_files(tmp_path / "train_set") == train_files
        and not list_part_files(tmp_path / "test_set") & test_files
    )

    missing_dir = str(tmp_path / "nowhere")
    assert_same_rows(
        sensors.sensor_prepare(spark, missing_dir, str(tmp_path)), expected
    )
    from_saved = sensors.pca_detector(spark, missing_dir, str(tmp_path))
    assert_same_rows(from_saved, sensors.pca_detector(spark, odd_dir))


def test_botnet_classifier_resumes_from_saved_stages(spark, odd_dir, tmp_path):
    botnet.botnet_classifier(spark, odd_dir, str(tmp_path), scenarios=[1, 2])
    stage_dir = tmp_path / "count_features" / "scenario=2"
    scores_dir = tmp_path / "scores" / "scenario=1"
    original_files = list_part_files(stage_dir), list_part_files(scores_dir)
    rerun_df = botnet.botnet_classifier(
        spark, odd_dir, str(tmp_path), [2, 3], count_hosts=True
    )
    assert sorted(row.scenario for row in rerun_df.collect()) == [2, 2, 3, 3]
    assert (list_part_files(stage_dir), list_part_files(scores_dir)) == original_files
    flow_scores, host_scores = (
        read_scenario_scores(spark, str(tmp_path), 2).orderBy("level").collect()
    )
    assert host_scores.positives == 4 < flow_scores.positives


def test_cli_runs_job_and_saves_output_tables(spark, odd_dir, tmp_path, capsys):
    main(
        ["fraud_profile", odd_dir, "--output", str(tmp_path), "--set", "keep_zero=true"]
    )
    assert "fraud_rate" in capsys.readouterr().out
    store = Store(spark, str(tmp_path))
    assert sorted(store.complete("*")) == ["amount_spread", "fraud_rates", "outcomes"]
    assert store.load("results/fraud_profile").where("chargebacks = 0").count() > 0


def test_cli_rejects_unknown_parameters(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["top_sources", odd_dir, "--set", "size=3"])
    assert "['k', 'text_files']" in capsys.readouterr().err
