"""Test the general-purpose operators against known results and on skewed input."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number, spark_partition_id

from tests.helpers import assert_same_rows, to_sorted_pandas
from tripline.functions.numeric import mixed_radix
from tripline.functions.text import parse_numeric_id, port_number
from tripline.functions.vectors import one_hot_encode
from tripline.models.subspace import num_components_for_variance
from tripline.operators import encoding
from tripline.operators.lookups import SALT, Lookup
from tripline.operators.metrics import with_pr_auc, with_rates
from tripline.operators.ordering import OrderedGroups
from tripline.operators.quantiles import Distribution
from tripline.operators.sampling import random_split
from tripline.operators.scaling import variable_feature_mask, z_scores
from tripline.operators.sequences import count_ngrams, match_profiles
from tripline.operators.series import decompose
from tripline.runtime import get_checkpoint_dir


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows share a hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN 'k' || id % 400 END AS key"
    return spark.range(4_000, numPartitions=8).selectExpr(
        "id", key_expr, "nullif(id % 7, 3) AS value"
    )


def evaluate(spark, values, column_fn):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_ordered_operators_match_window_functions(skewed, both_paths):
    ordered = OrderedGroups.of(skewed, ["id"], ["key"])
    actual = (
        ordered.position(size="size")
        .running_totals("id")
        .successor("value", "next")
        .result()
    )
    window = Window.partitionBy("key")
    expected_columns = {
        "position": row_number().over(window.orderBy("id")) - 1,
        "size": count("*").over(window),
        "running_id": F.sum("id").over(window.orderBy("id")),
        "total_id": F.sum("id").over(window),
        "next": lead("value").over(window.orderBy("id")),
    }
    assert_same_rows(actual, skewed.withColumns(expected_columns))


def test_successor_crosses_range_boundaries_with_timestamp_and_float_keys(
    spark, as_if_large
):
    df = spark.range(500).selectExpr(
        "id",
        "timestamp_micros(id) AS instant",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2024-03-10 02:30:00') AS clock",
        "id / 7 AS fraction",
    )
    ordered = OrderedGroups.of(df, ["instant", "clock", "fraction"]).successor(
        "id", "next"
    )
    assert [row.next for row in ordered.result().orderBy("id").collect()] == [
        *range(1, 500),
        None,
    ]


def test_ordering_splits_hot_key_across_partitions(skewed, as_if_large):
    indexed_df = OrderedGroups.of(skewed, ["id"], ["key"]).position().result()
    assignments = to_sorted_pandas(
        indexed_df.withColumn("task", spark_partition_id()), "id"
    )
    assert assignments.task.value_counts().max() < 0.4 * len(assignments)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookups_match_plain_joins(skewed, as_if_large, how):
    lookup_df = skewed.groupBy("key").count().where("key != 'k5'")
    assert_same_rows(
        Lookup.of(lookup_df).attach(skewed, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salting_distributes_duplicate_rows(skewed, as_if_large):
    keys_df = skewed.select("key")
    salted_df, _ = Lookup.of(keys_df.distinct()).salted(keys_df, ["key"])
    assert (
        to_sorted_pandas(salted_df.groupBy("key", SALT).count(), "count")["count"].max()
        <= 250
    )


def test_lookup_size_is_measured_in_bytes(spark):
    assert Lookup.of(spark.range(40).selectExpr("id", "'x' AS text")).small
    assert not Lookup.of(
        spark.range(40).selectExpr("id", "array(repeat('x', 1000000)) a")
    ).small


def test_z_scores_match_pandas_for_many_interleaved_groups(spark, both_paths):
    values = np.random.default_rng(8).normal(size=(3_000, 2))
    values[::11, 1] = np.nan
    group_keys = np.where(np.arange(3_000) % 3, np.arange(3_000) % 301, -1)
    vectors = pa.array(list(values), from_pandas=True)
    df = spark.createDataFrame(
        pa.table({"id": np.arange(3_000), "key": group_keys, "x": vectors})
    )
    actual = np.stack(to_sorted_pandas(z_scores(df, "x", ["key"]), "id").x)
    grouped = pd.DataFrame(values).groupby(group_keys)
    expected = (values - grouped.transform("mean")) / grouped.transform("std", ddof=0)
    assert np.allclose(actual, expected, equal_nan=True)


def test_variable_feature_mask_treats_null_as_distinct_value(spark):
    vectors = [[1.0, 1.0, 1.0, None], [2.0, 2.0, 3.0, None], [1.0, None, 2.0, 5.0]]
    df = spark.createDataFrame(
        [(1, vector) for vector in vectors], "key int, x array<double>"
    )
    assert variable_feature_mask(df, "x", ["key"]).first().kept == [
        False,
        True,
        True,
        False,
    ]


def test_percentile_bins_include_upper_edge(spark):
    df = spark.range(1, 11).withColumn("key", col("id") > 0)
    bins_df = Distribution(df, "id", ["key"]).percentile_bins(5).orderBy("bin")
    assert bins_df.drop("key", "bin").collect() == [
        (3, 3),
        (5, 2),
        (7, 2),
        (9, 2),
        (None, 1),
    ]


def test_rates_are_zero_when_denominator_is_zero(spark):
    counts_df = spark.createDataFrame(
        [(0, 0, 2, 6), (1, 3, 1, 3)], "tp int, fp int, fn int, tn int"
    )
    rates = [row[4:] for row in with_pr_auc(with_rates(counts_df)).collect()]
    assert rates == [(0.75, 0, 0, 0, 0.125), (0.5, 0.25, 0.5, 1 / 3, 0.4375)]


def test_random_split_has_exact_size_and_is_independent_of_partitioning(spark):
    first_df, second_df = (
        random_split(spark.range(15).repartition(n), 0.2, "id") for n in (1, 6)
    )
    assert first_df.where("held_out").count() == 3
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(("n", "score"), [(2, 8 / 15 * 1 / 5), (3, 0.0), (1, 1 / 6)])
def test_ngram_profile_scores(spark, n, score):
    texts = {"model": "abcdef", "other": "ab" * 8}
    rows = [(name, *step) for name, text in texts.items() for step in enumerate(text)]
    df = spark.createDataFrame(rows, "name string, step int, symbol string")
    counts_df = count_ngrams(df, ["step"], ["name"], n)
    (match,) = match_profiles(counts_df, ["name"], col("name") == "model", n).collect()
    assert match == ("model", 6, "other", 16, pytest.approx(score))


def test_seasonal_decomposition_with_odd_period(spark):
    series_df = spark.range(12).selectExpr(
        "id >= 0 AS key", "id", "2d * id + id % 3 - 1 AS value"
    )
    actual = to_sorted_pandas(decompose(series_df, "id", 3, ["key"]), "id")[1:-1]
    assert np.allclose(actual.trend, 2 * actual.id) and np.allclose(
        actual.seasonal, actual.id % 3 - 1
    )


def test_explained_variance_must_exceed_threshold():
    assert num_components_for_variance(np.array([0.5, 0.25, 0.25]), 0.75) == 3


def test_parses_numeric_ids_and_ports(spark):
    ids = [
        "card1e+05",
        "card7.9",
        "card9007199254740993",
        "card",
        "cardNaN",
        "ip1",
        None,
    ]
    parsed_ids = evaluate(spark, ids, lambda text: parse_numeric_id(text, "card"))
    assert parsed_ids == [100_000, 7, 2**53 + 1, None, None, None, None]
    ports = ["80", "0x0303", "0x0", "0x", "8o", " 80", ""]
    assert evaluate(spark, ports, port_number) == [80, 771, 0, None, None, None, None]


def test_mixed_radix_and_one_hot_encoding(spark):
    assert evaluate(spark, [""], lambda _: mixed_radix([(2, 5), (1, 3), (4, 5)])) == [
        39
    ]
    encoded = evaluate(
        spark, ["a", "b", "c", None], lambda value: one_hot_encode(value, ["a", "b"])
    )
    assert encoded == [[1, 0], [0, 1], [0, 0], [0, 0]]


def test_too_many_categories_raise_instead_of_truncating(skewed, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INDICATORS", 50)
    with pytest.raises(ValueError, match="more than 50"):
        encoding.category_levels(skewed, ["key"])


def test_checkpoint_dir_uses_config_and_is_required_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
