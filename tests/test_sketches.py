"""Verify the error bounds of the sketches against exact counts."""

from collections import Counter

import pytest

from tests import made_up
from tests.helpers import to_sorted_pandas, query_duckdb
from tripline.operators.lookups import Lookup
from tripline.plans import honeypot
from tripline.sketches.bloom import BloomShape, build_filters, probe_filters
from tripline.sketches.count_min import SketchShape
from tripline.sketches.frequent import find_frequent_keys

ADDRESSES = [
    key for row in made_up.address_lines() if (key := row["line"].removesuffix("\r"))
]
COUNTS = Counter(ADDRESSES)
RANKED_COUNTS = sorted(COUNTS.items(), key=lambda pair: (-pair[1], pair[0]))
EARLIER = set(ADDRESSES[: len(ADDRESSES) // 2])
LATER = set(ADDRESSES[len(ADDRESSES) // 2 :])


def test_bloom_filter_and_count_min_sizing():
    assert BloomShape.for_rate(1_000, 0.01) == (9_585, 7)
    assert BloomShape(9_585, 7).expected_rate(1_000) == pytest.approx(
        0.010042, abs=1e-6
    )
    assert (
        BloomShape.for_rate(0, 1e-6) == (1, 1)
        and BloomShape.for_bits(1_000, 10).hashes == 1
    )
    shapes = [SketchShape.for_error(error, error) for error in (1e-4, 1e-3, 1e-2)]
    assert shapes == [(27_183, 10), (2_719, 7), (272, 5)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_merged_summaries_satisfy_error_bound(spark, partitions):
    keys_df = spark.createDataFrame([(key,) for key in ADDRESSES], "key string")
    actual = to_sorted_pandas(
        find_frequent_keys(keys_df.repartition(partitions), [1, 5, 40]), "counters"
    )
    for num_counters in (1, 5, 40):
        summary = actual[actual.counters == num_counters].set_index("key").estimate
        assert len(summary) <= num_counters and (summary > 0).all()
        for key, count in COUNTS.items():
            assert (
                count - len(ADDRESSES) / (num_counters + 1)
                <= summary.get(key, 0)
                <= count
            )


def test_finds_all_heavy_hitters_with_exact_counts(spark, odd_dir, tmp_path):
    actual = to_sorted_pandas(
        honeypot.frequent_sources(spark, odd_dir, str(tmp_path)), "address"
    )
    assert set(actual.address[actual.heavy]) == {
        k for k, n in RANKED_COUNTS if n > len(ADDRESSES) / 31
    }
    assert actual.true_count.tolist() == [COUNTS[key] for key in actual.address]
    stream_size = spark.read.parquet(str(tmp_path / "stream_size")).first()
    assert stream_size == (len(ADDRESSES), len(COUNTS))


def test_large_summary_matches_exact_top_k(spark, odd_dir):
    actual = to_sorted_pandas(
        honeypot.frequent_top_comparison(spark, odd_dir), "counters", "rank"
    )
    assert list(zip(actual.true_address, actual.true_count)) == RANKED_COUNTS[:10] * 4
    assert (
        list(zip(actual.summary_address, actual.estimate))[-10:] == RANKED_COUNTS[:10]
    )


def test_bloom_filter_finds_exactly_the_returning_addresses(
    spark, odd_dir, both_paths, tmp_path
):
    actual = to_sorted_pandas(
        honeypot.bloom_overlap(spark, odd_dir, str(tmp_path)), "address"
    )
    assert actual.address.tolist() == sorted(LATER)
    assert set(actual.address[actual.seen]) == EARLIER & LATER
    assert actual.probably_seen.equals(actual.seen)
    report = spark.read.parquet(str(tmp_path / "overlap")).first()
    assert (
        report.returning_keys == report.probably_returning_keys == len(EARLIER & LATER)
    )


def test_bloom_false_positives_match_theoretical_rate(spark, odd_dir):
    bit_sizes = [10, 1_000, 2_000, 5_000, 500_000]
    actual = to_sorted_pandas(
        honeypot.bloom_error_sweep(spark, odd_dir, bit_sizes), "bits"
    )
    assert (
        actual.bits.tolist() == bit_sizes
        and (actual.unseen == len(LATER - EARLIER)).all()
    )
    expected = actual.theory * actual.unseen
    assert ((actual.false_positives - expected).abs() <= 2 + 4 * expected**0.5).all()


def test_bloom_probe_shuffles_one_row_per_key(spark, as_if_large):
    keys_df = spark.range(60_000).selectExpr("string(id) AS key", "id < 30000 AS added")
    shapes = [BloomShape.for_rate(30_000, 0.01)]
    filters = Lookup.of(build_filters(keys_df.where("added"), shapes))
    probed_df = probe_filters(keys_df, filters, shapes)
    assert (
        "explode(sequence(1"
        not in probed_df._jdf.queryExecution().optimizedPlan().toString()
    )
    hit_counts = dict(
        probed_df.where("probably_seen").groupBy("added").count().collect()
    )
    assert (
        filters.table.count() == 3
        and hit_counts[True] == 30_000
        and 230 < hit_counts[False] < 370
    )


def test_count_min_never_underestimates(spark, odd_dir, both_paths, tmp_path):
    actual = to_sorted_pandas(
        honeypot.count_min_estimates(spark, odd_dir, str(tmp_path), 0.02), "address"
    )
    assert dict(zip(actual.address, actual.true_count)) == COUNTS
    overcount = actual.estimate - actual.true_count
    assert overcount.min() >= 0 and 0 < overcount.max() <= 0.02 * len(ADDRESSES)
    sketch = to_sorted_pandas(spark.read.parquet(str(tmp_path / "sketch")), "row")
    assert sketch.groupby("row").counter.sum().tolist() == [len(ADDRESSES)] * 7


def test_count_min_error_stays_within_epsilon(spark, odd_dir):
    actual = to_sorted_pandas(
        honeypot.count_min_error_sweep(spark, odd_dir), "width", "depth"
    )
    assert len(actual) == 9
    for row in actual.itertuples():
        assert row.true_top.tolist() == [count for _, count in RANKED_COUNTS[:10]]
        assert (
            row.gap
            == (row.sketch_top - row.true_top).sum()
            <= 10 * row.epsilon * row.total
        )


def test_approx_distinct_sources_are_within_tolerance(spark, odd_dir):
    sql = """
        SELECT coalesce(ts::DATE::VARCHAR, 'all') AS period, count(*) AS sessions,
               count(DISTINCT src_addr) AS sources
        FROM honeypot_sessions WHERE src_addr IS NOT NULL GROUP BY ROLLUP (ts::DATE::VARCHAR)
    """
    exact = to_sorted_pandas(query_duckdb(odd_dir, sql), "period")
    actual = to_sorted_pandas(
        honeypot.approx_distinct_sources(spark, odd_dir), "period"
    )
    assert actual.drop(columns="sources").equals(exact.drop(columns="sources"))
    assert ((actual.sources - exact.sources).abs() <= 0.03 * exact.sources).all()
