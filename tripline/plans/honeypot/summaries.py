"""Sketches of the source address stream, compared against exact results."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    zip_with,
)

from tripline.functions.numeric import ratio_or_zero
from tripline.functions.vectors import constant_array
from tripline.operators.lookups import Lookup
from tripline.operators.ordering import top_k
from tripline.plans.honeypot.addresses import (
    TOP_K,
    counts_by_half,
    exact_counts,
    top_k_keys,
    summarise_overlap,
    read_addresses,
)
from tripline.runtime import (
    run_concurrently,
    materialize,
    create_single_partition_df,
    compute_task_count,
)
from tripline.sketches.bloom import BloomShape, build_filters, probe_filters
from tripline.sketches.count_min import SketchShape, build_sketches, estimate_counts
from tripline.sketches.frequent import find_frequent_keys
from tripline.sources.store import Store
from tripline.sources.tables import read_table

FALSE_POSITIVE_RATE = 1e-6
SKETCH_ERROR = 1e-3
KEYS_PER_TASK = 200_000

# Sketch sizes for the parameter sweeps.
COUNTER_SIZES = (10, 100, 1_000, 1_000_000)
BLOOM_FILTER_BITS = (
    10,
    100,
    1_000,
    500_000,
    1_000_000,
    2_000_000,
    4_000_000,
    8_000_000,
    10_000_000,
)
MAX_HASHES = 20
SKETCH_ERRORS = (0.0001, 0.001, 0.01)


def frequent_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counters: int = 30,
    text_files: bool = False,
) -> DataFrame:
    """Find heavy-hitter candidates with a frequent-items sketch and verify them by exact count.

    Every address with more than 1 / (`counters` + 1) of the stream is found and marked `heavy`.
    Writes the total and distinct address counts to `stream_size`.
    """
    addresses = read_addresses(spark, data_dir, text_files)
    candidates, (counts, total, num_distinct) = run_concurrently(
        lambda: Lookup.of(find_frequent_keys(addresses, [counters])),
        lambda: exact_counts(addresses),
    )
    stream_size = create_single_partition_df(
        spark, [(total, num_distinct)], "addresses long, distinct_addresses long"
    )
    Store(spark, output_dir).save("stream_size", stream_size)
    return candidates.attach(counts, ["key"]).selectExpr(
        "key AS address",
        "estimate",
        "true_count",
        f"{total}L AS total",
        f"true_count > {total // (counters + 1)}L AS heavy",
    )


def frequent_top_comparison(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = COUNTER_SIZES,
    k: int = TOP_K,
    text_files: bool = False,
) -> DataFrame:
    """Compare the estimated and exact top `k` addresses by rank for each sketch size."""
    addresses = read_addresses(spark, data_dir, text_files)
    counts = addresses.groupBy("key").agg(count("*").alias("true_count"))
    exact_top = top_k_keys(counts, k).select(
        explode(constant_array(sizes, "int")).alias("counters"),
        *("rank", col("key").alias("true_address"), "true_count"),
    )
    estimated_top = top_k(
        find_frequent_keys(addresses, sizes), k, [desc("estimate"), "key"], ["counters"]
    )
    estimated_top = estimated_top.withColumnRenamed("key", "summary_address")
    return exact_top.join(estimated_top, ["counters", "rank"], "left")


def _prepare_half_counts(addresses: DataFrame) -> tuple[DataFrame, Row]:
    """Return the repartitioned output of `counts_by_half` and its overlap statistics.

    Partitions are kept small because each key is hashed many times.
    """
    half_counts = materialize(counts_by_half(addresses))
    overlap = summarise_overlap(half_counts).first()
    num_partitions = compute_task_count(
        half_counts.sparkSession, overlap.train_keys + overlap.new_keys, KEYS_PER_TASK
    )
    return half_counts.repartition(num_partitions, "key"), overlap


def bloom_overlap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = FALSE_POSITIVE_RATE,
    text_files: bool = False,
) -> DataFrame:
    """Test the later half's addresses against a Bloom filter of the earlier half.

    Writes `overlap`, which contains the sizes of both halves and the exact and estimated counts
    of returning addresses.
    """
    half_counts, overlap = _prepare_half_counts(
        read_addresses(spark, data_dir, text_files)
    )
    shapes = [BloomShape.for_rate(overlap.train_keys, rate)]
    filter_words = Lookup.of(build_filters(half_counts.filter("earlier > 0"), shapes))
    test_keys = half_counts.filter("later > 0").selectExpr("key", "earlier > 0 AS seen")
    probe_results = materialize(probe_filters(test_keys, filter_words, shapes))
    report = probe_results.selectExpr(
        *(f"{value}L AS {name}" for name, value in overlap.asDict().items()),
        "count_if(probably_seen) AS probably_returning_keys",
    )
    Store(spark, output_dir).save("overlap", report)
    return probe_results.selectExpr(
        "key AS address", "seen", "probably_seen", "bits", "hashes"
    )


def bloom_error_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = BLOOM_FILTER_BITS,
    text_files: bool = False,
) -> DataFrame:
    """Compare measured and theoretical false-positive rates for each Bloom filter size."""
    half_counts, overlap = _prepare_half_counts(
        read_addresses(spark, data_dir, text_files)
    )
    num_keys = overlap.train_keys
    shapes = [
        BloomShape.for_bits(num_keys, bits, MAX_HASHES) for bits in sizes if num_keys
    ]
    filter_words = Lookup.of(build_filters(half_counts.filter("earlier > 0"), shapes))
    false_positives = (
        probe_filters(
            half_counts.filter("earlier = 0").select("key"), filter_words, shapes
        )
        .groupBy("bits")
        .agg(count_if("probably_seen").alias("false_positives"))
    )
    settings = create_single_partition_df(
        spark,
        [
            (*shape, num_keys, overlap.new_keys, shape.expected_rate(num_keys))
            for shape in shapes
        ],
        "bits long, hashes int, train_keys long, unseen long, theory double",
    )
    return (
        settings.join(false_positives, "bits", "left")
        .fillna(0, "false_positives")
        .withColumn("measured", ratio_or_zero(col("false_positives"), col("unseen")))
        .withColumn("gap", F.abs(col("measured") - col("theory")))
    )


def count_min_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epsilon: float = SKETCH_ERROR,
    delta: float = SKETCH_ERROR,
    text_files: bool = False,
) -> DataFrame:
    """Estimate each address's frequency with a Count-Min sketch, which is saved as `sketch`."""
    addresses = read_addresses(spark, data_dir, text_files)
    counts = materialize(addresses.groupBy("key").agg(count("*").alias("true_count")))
    shapes = [SketchShape.for_error(epsilon, delta)]
    sketch = Store(spark, output_dir).save(
        "sketch", build_sketches(counts, shapes, "true_count")
    )
    return estimate_counts(counts, sketch, shapes).selectExpr(
        "key AS address", "true_count", "estimate"
    )


def count_min_error_sweep(
    spark: SparkSession,
    data_dir: str,
    errors: Sequence[float] = SKETCH_ERRORS,
    k: int = TOP_K,
    text_files: bool = False,
) -> DataFrame:
    """Sum the absolute errors of the top `k` counts, matched by rank, for each sketch shape."""
    counts, total, _ = exact_counts(read_addresses(spark, data_dir, text_files))
    shapes = {
        params: SketchShape.for_error(*params) for params in product(errors, repeat=2)
    }
    unique_shapes = sorted(set(shapes.values()))
    estimates, top_rows = run_concurrently(
        lambda: estimate_counts(
            counts, build_sketches(counts, unique_shapes, "true_count"), unique_shapes
        ),
        top_k_keys(counts, k).collect,
    )
    exact_top = sorted((row.true_count for row in top_rows), reverse=True)
    estimated_top = (
        top_k(estimates, k, [desc("estimate")], ["width", "depth"])
        .groupBy("width", "depth")
        .agg(sort_array(collect_list("estimate"), asc=False).alias("sketch_top"))
    )
    settings = create_single_partition_df(
        spark,
        [(*shape, *params, total, exact_top) for params, shape in shapes.items()],
        "width int, depth int, epsilon double, delta double, total long, true_top array<long>",
    )
    abs_errors = zip_with(
        "sketch_top", "true_top", lambda estimate, actual: F.abs(estimate - actual)
    )
    return (
        settings.join(estimated_top, ["width", "depth"], "left")
        .withColumn("sketch_top", coalesce("sketch_top", array()))
        .withColumn(
            "gap", aggregate(abs_errors, lit(0).cast("long"), lambda acc, x: acc + x)
        )
    )


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, error: float = 0.01
) -> DataFrame:
    """Estimate the number of distinct source addresses per day and overall with HyperLogLog."""
    sessions = read_table(spark, data_dir, "honeypot_sessions").filter(
        "src_addr IS NOT NULL"
    )
    periods = sessions.selectExpr(
        "explode(array(string(date(ts)), 'all')) AS period", "src_addr"
    )
    total_placeholder = create_single_partition_df(
        spark, [("all", None)], "period string, src_addr string"
    )
    return (
        periods.union(total_placeholder)
        .groupBy("period")
        .agg(
            count("src_addr").alias("sessions"),
            approx_count_distinct("src_addr", error).alias("sources"),
        )
    )
