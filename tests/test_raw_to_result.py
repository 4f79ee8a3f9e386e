"""Test the end-to-end jobs that turn raw exports into results. All exports are synthetic."""

import numpy as np

from tests import brute_force, made_up
from tests.helpers import (
    assert_same_rows,
    to_csv_lines,
    to_sorted_pandas,
    list_part_files,
    write_files,
)
from tripline.plans import botnet, sensors
from tripline.sources import exports
from tripline.sources.store import Store


def test_sites_with_same_number_are_separate_plants(spark, odd_dir, tmp_path):
    rows = [row for row in made_up.readings() if row["plant_id"] == 5]
    files = {}
    for site in ("north_5", "south_05"):
        for recording in ("attack", "normal"):
            site_rows = [row for row in rows if row["recording"] == recording]
            lines = to_csv_lines(site_rows, exports.SENSOR_CSV, "%d/%m/%Y %I:%M:%S %p")
            files[f"{site}/{recording}.csv"] = [
                ",",
                exports.SENSOR_HEADER,
                "cut,line",
                *lines,
            ]
    line_records = made_up.file_lines(files)
    store = Store(spark, str(tmp_path / "output"))
    data_dir = made_up.write_tables(tmp_path, {"sensor_csv_lines": line_records})
    actual = to_sorted_pandas(
        sensors.pca_detector_from_recordings(spark, data_dir, store.folder), "line_id"
    )
    assert list(actual) == ["line_id", "site", "attack", "residual", "alarm"]

    plant = brute_force.build_plant_models(odd_dir)[5]
    for site, site_rows in actual.groupby("site"):
        line_ids = [
            row["line_id"]
            for row in line_records
            if row["file_path"] == f"{site}/attack.csv"
        ]
        assert site_rows.line_id.tolist() == line_ids[-len(plant.test) :]
        assert np.allclose(site_rows.residual, plant.residuals(plant.test, plant.test))
    assert to_sorted_pandas(store.load("subspace_scores"), "site").site.tolist() == [
        "north_5",
        "south_05",
    ]
    assert store.load("rejected_lines").count() == 4


def test_incremental_capture_scoring_matches_full_run(spark, odd_dir, tmp_path):
    files = {"old/capture.binetflow": ["header", "misplaced"]}
    output_dir = tmp_path / "output"
    for row in made_up.flows():
        lines = files.setdefault(
            f"{row['scenario']}/capture.binetflow", ["header", "cut,line"]
        )
        lines += to_csv_lines([row], exports.FLOW_CSV, "%Y/%m/%d %H:%M:%S.%f")
    raw_dir = write_files(tmp_path / "raw", files)
    expected = botnet.botnet_classifier(spark, odd_dir)

    partial_df = botnet.botnet_classifier_from_captures(
        spark, raw_dir, str(output_dir), [2], text_files=True
    )
    assert_same_rows(partial_df, expected.where("scenario = 2"))
    original_files = list_part_files(output_dir / "netflows.parquet" / "scenario=2")
    resumed_df = botnet.botnet_classifier_from_captures(
        spark, raw_dir, str(output_dir), text_files=True
    )
    assert_same_rows(resumed_df, expected)
    assert (
        list_part_files(output_dir / "netflows.parquet" / "scenario=2")
        == original_files
    )
    rejected_rows = Store(spark, str(output_dir)).load("rejected_lines").collect()
    assert sorted(
        row.file_path.partition("/raw/")[2] for row in rejected_rows
    ) == sorted(files)
