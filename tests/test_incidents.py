"""Test the grouping of consecutive alarms into incidents against a sequential scan of each series."""

import pandas as pd
from pyspark.sql.functions import col, count

from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_pandas
from tripline.operators.series import flagged_runs
from tripline.plans import sensors


def test_runs_span_range_partitions_and_key_gaps_but_not_groups(spark, both_paths):
    patterns = {"a": "x" * 90 + ".x..xx", "b": "xx?x", "c": "..."}
    flags = {"x": True, ".": False, "?": None}
    rows = [
        (group, 3 * i, flags[char])
        for group, pattern in patterns.items()
        for i, char in enumerate(pattern)
    ]
    df = spark.createDataFrame(rows, "series string, step long, raised boolean")
    runs = flagged_runs(
        df, col("raised"), "step", ["series"], [count("*").alias("rows")]
    )
    assert sorted(map(tuple, runs.collect())) == [
        ("a", 0, 0, 267, 90),
        ("a", 1, 273, 273, 1),
        ("a", 2, 282, 285, 2),
        ("b", 0, 0, 3, 2),
        ("b", 1, 9, 9, 1),
    ]


def expected_incidents(plant_id, plant):
    readings = plant.test[["reading_id", "attack"]].assign(
        residual=plant.residuals(plant.test, plant.test)
    )
    is_alarm = readings.residual >= 7
    runs = readings[is_alarm].groupby((is_alarm != is_alarm.shift()).cumsum())
    for incident, (_, run) in enumerate(runs):
        yield {
            "plant_id": plant_id,
            "incident": incident,
            "first_reading_id": run.reading_id.iloc[0],
            "last_reading_id": run.reading_id.iloc[-1],
            "readings": len(run),
            "attack_readings": run.attack.sum(),
            "peak_residual": run.residual.max(),
        }


def test_incidents_and_counts_match_brute_force(spark, data_dir, as_if_large, tmp_path):
    plants = {
        n: plant
        for n, plant in brute_force.build_plant_models(data_dir).items()
        if plant.modelled
    }
    expected = pd.DataFrame(
        row for n, plant in plants.items() for row in expected_incidents(n, plant)
    )
    assert len(expected) > 0
    assert_same_rows(sensors.alarm_incidents(spark, data_dir, str(tmp_path)), expected)
    counts = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "incident_counts")), "plant_id"
    )
    assert counts.plant_id.tolist() == sorted(
        n for n, plant in plants.items() if len(plant.test)
    )
    for plant_id, with_attack, without_attack in counts.itertuples(index=False):
        has_attack = expected.attack_readings[expected.plant_id == plant_id] > 0
        assert (with_attack, without_attack) == (has_attack.sum(), (~has_attack).sum())
