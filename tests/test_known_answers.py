"""Test jobs and formulas against hand-calculated or published results. All rows are synthetic."""

import math

import pytest

from tests import made_up
from tests.helpers import to_sorted_pandas
from tripline.operators.metrics import with_pr_auc, with_rates
from tripline.plans import botnet, sensors
from tripline.runtime import create_single_partition_df


def readings(values, attacks=()):
    return [
        {
            "reading_id": index,
            "plant_id": 1,
            "recording": "normal",
            "fit101": float(value),
        }
        | {"normal_attack": "Attack" if index in attacks else "Normal"}
        for index, value in enumerate(values)
    ]


def assert_fields_close(row, expected):
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-11)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        (
            (136, 32_982, 209, 190_515),
            {
                "accuracy": 0.851721303419,
                "f1": 0.00812838059947,
                "pr_area": 0.199621560512,
            },
        ),
        ((0, 95, 345, 223_402), {"recall": 0, "f1": 0, "pr_area": 0.000770632857105}),
        (
            (39_623, 1_510, 380, 30_230),
            {
                "precision": 0.963289815963,
                "recall": 0.990500712447,
                "f1": 0.976705777953,
            },
        ),
    ],
)
def test_metrics_from_logged_confusion_counts(spark, counts, expected):
    counts_df = create_single_partition_df(
        spark, [counts], "tp long, fp long, fn long, tn long"
    )
    assert_fields_close(with_pr_auc(with_rates(counts_df)).first(), expected)


def test_normality_statistics_on_shapiro_wilk_weights_dataset(spark, tmp_path):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    data_dir = made_up.write_tables(tmp_path, {"sensor_readings": readings(weights)})
    actual = sensors.normality_test(spark, data_dir).where("signal = 'fit101'").first()
    assert_fields_close(
        actual, {"readings": 11, "k2": 13.034263121193, "p_value": 0.001477902301}
    )


def test_alarm_report_metrics_for_ten_blocks(spark, tmp_path):
    # Training has mean 10 and standard deviation 1, so 12 is on the threshold and raises no alarm.
    attack_levels = [13, 7, 20, 12]
    normal_levels = [13, 5, 10, 10, 8, 11]
    values = [
        level
        for level in [9, 10, 11, *attack_levels, *normal_levels]
        for _ in range(900)
    ]
    rows = readings(values, attacks=range(3 * 900, 7 * 900))
    data_dir = made_up.write_tables(tmp_path, {"sensor_readings": rows})
    (actual,) = sensors.signal_alarm_report(spark, data_dir).collect()
    assert actual[2:6] == (3, 2, 1, 4)
    assert_fields_close(
        actual,
        {"accuracy": 0.7, "kappa": 0.4, "no_information_rate": 0.6, "mcnemar": 0},
    )
    assert_fields_close(
        actual, {"sensitivity": 0.75, "specificity": 2 / 3, "ppv": 0.6, "npv": 0.8}
    )
    assert_fields_close(
        actual, {"prevalence": 0.4, "detection_rate": 0.3, "detection_prevalence": 0.5}
    )
    assert_fields_close(actual, {"balanced_accuracy": 17 / 24})


def test_flow_codes_match_mixed_radix_encoding(spark, tmp_path):
    # The radixes are 5, 2, 5, 1, 5, 1, 5, 5, 5. With five values, the top four are the bin edges.
    overrides = {
        "dur": [1.0, 2.0, 3.0, 4.0, 5.0],
        "proto": ["udp", "tcp", "tcp", "udp", "tcp"],
        "sport": ["0x0100", "80", "9", "10", "255"],
        "srcbytes": [7, 9, 7, 7, 7],
    }
    base_flow = made_up.flows()[0]
    rows = [
        base_flow | {"flow_id": n} | {k: v[n] for k, v in overrides.items()}
        for n in range(5)
    ]
    data_dir = made_up.write_tables(tmp_path, {"netflows": rows})
    codes = to_sorted_pandas(botnet.flow_code(spark, data_dir), "flow_id").code.tolist()
    assert codes == [3_125 + 3 * 625, 625 + 3, 6_250, 12_500 + 3_125, 18_750 + 2 * 625]
