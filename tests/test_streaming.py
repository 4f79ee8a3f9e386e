"""Streaming results match batch results across micro-batches, a restart and a replayed batch."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, made_up
from tests.helpers import assert_same_rows, to_sorted_pandas, query_duckdb
from tripline import streaming
from tripline.plans.botnet.sql import HOST_BIGRAM_PROFILES, NESTED_COUNTS
from tripline.sources.store import Store
from tripline.streaming.botnet import read_current_host_profiles
from tripline.streaming.sql import DAILY_FRAUD_RATES

NUM_FILES = 5
SESSION_COUNTS = Counter(
    row["src_addr"] for row in made_up.sessions() if row["src_addr"] is not None
)


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch, as_if_large):
    """Run a job, fail it between a batch's write and commit, then restart it with all files."""
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")

    def write_input_files(name, rows, parts):
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in parts:
            path = data_dir / f"{name}.parquet" / f"{part}.parquet"
            chunk = rows[
                part * len(rows) // NUM_FILES : (part + 1) * len(rows) // NUM_FILES
            ]
            pq.write_table(made_up.to_table(name, chunk), path)
            os.utime(path, (1e9 + part, 1e9 + part))

    def save_then_fail(store, name, df, original_save=Store.save):
        saved_df = original_save(store, name, df)
        if "=000000000001-" in name:
            raise ConnectionError("made-up failure before the batch is committed")
        return saved_df

    def run_with_restart(job, name, rows):
        write_input_files(name, rows, range(2))
        expect_failure = pytest.raises(StreamingQueryException, match="made-up failure")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(Store, "save", save_then_fail)
            job(spark, str(data_dir), output_dir, files_per_batch=1)
        write_input_files(name, rows, range(2, NUM_FILES))
        return job(spark, str(data_dir), output_dir, files_per_batch=1)

    return run_with_restart


def test_fraud_rates_drop_late_duplicates(interrupted, odd_dir):
    actual = interrupted(
        streaming.stream_fraud_rates, "card_transactions", made_up.transactions()
    )
    assert_same_rows(actual, query_duckdb(odd_dir, DAILY_FRAUD_RATES))


def test_polling_job_runs_until_query_is_stopped(spark, odd_dir):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_fraud_rates, spark, odd_dir, poll_seconds=0.2
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        still_polling = not future.done()
        state_operators = query.recentProgress[0]["stateOperators"]
        query.stop()
    assert still_polling
    assert all(
        "rocksdbPutCount" in operator["customMetrics"] for operator in state_operators
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert_same_rows(future.result(), query_duckdb(odd_dir, DAILY_FRAUD_RATES))


def test_flow_counts_match_batch_query(interrupted, odd_dir):
    actual = interrupted(
        streaming.stream_flow_counts, "netflows", made_up.flows()[::-1]
    )
    assert_same_rows(actual, query_duckdb(odd_dir, NESTED_COUNTS))


def test_bigrams_spanning_batches_are_counted_once(
    spark, interrupted, odd_dir, tmp_path
):
    actual = interrupted(streaming.stream_host_profiles, "netflows", made_up.flows())
    assert_same_rows(actual, query_duckdb(odd_dir, HOST_BIGRAM_PROFILES))
    assert_same_rows(
        read_current_host_profiles(spark, str(tmp_path / "output")), actual
    )


def test_frequent_sources_stay_within_error_bound(interrupted):
    actual = interrupted(
        streaming.stream_frequent_sources, "honeypot_sessions", made_up.sessions()
    )
    summary = dict(actual.collect())
    assert len(summary) <= 100 < len(SESSION_COUNTS) and min(summary.values()) >= 1
    for address, count in SESSION_COUNTS.items():
        assert count - SESSION_COUNTS.total() / 101 <= summary.get(address, 0) <= count


def test_count_min_is_independent_of_batching(spark, interrupted, odd_dir):
    actual = interrupted(
        streaming.stream_count_min, "honeypot_sessions", made_up.sessions()
    )
    assert_same_rows(actual, streaming.stream_count_min(spark, odd_dir))
    assert dict(actual.collect()) == SESSION_COUNTS


def test_returning_attackers_are_flagged(interrupted, tmp_path):
    lines = made_up.address_lines()
    made_up.write_tables(tmp_path / "data", {"source_ip_lines": lines})
    result = interrupted(
        streaming.stream_bloom, "honeypot_sessions", made_up.sessions()
    )
    actual = to_sorted_pandas(result, "src_addr")
    assert dict(zip(actual.src_addr, actual.sessions)) == SESSION_COUNTS
    known_addresses = {row["line"].removesuffix("\r") for row in lines} - {""}
    assert set(actual.src_addr[actual.probably_seen]) == known_addresses & set(
        SESSION_COUNTS
    )


def test_streaming_alarms_use_frozen_model(interrupted, odd_dir):
    rows = made_up.readings()
    normal = [row for row in rows if row["recording"] == "normal"]
    attack = [row for row in rows if row["recording"] == "attack"]
    # Pad the later files with a third recording so that all training rows are in the first two.
    padding = [rows[0] | {"recording": "maintenance"}] * len(normal)
    actual = interrupted(
        streaming.stream_pca_alarms, "sensor_readings", normal + attack + padding
    )
    expected = pd.concat(
        plant.test[["reading_id", "plant_id", "ts"]].assign(
            residual=plant.residuals(plant.test, plant.blocks),
            alarm=lambda scored: (scored.residual >= 7).astype(int),
        )
        for plant in brute_force.build_plant_models(odd_dir, by_recording=True).values()
        if plant.modelled
    )
    assert_same_rows(actual, expected)
