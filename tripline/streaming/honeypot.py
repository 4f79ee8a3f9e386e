"""Streaming jobs that maintain sketches of honeypot source addresses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from tripline.operators.lookups import Lookup
from tripline.plans.honeypot.addresses import parse_addresses, read_addresses
from tripline.plans.honeypot.summaries import FALSE_POSITIVE_RATE, SKETCH_ERROR
from tripline.runtime import create_single_partition_df
from tripline.sketches.bloom import (
    FILTER_SCHEMA,
    WORD_KEY_COLUMNS,
    BloomShape,
    assemble_filters,
    probe_filters,
    compute_bitset_words,
)
from tripline.sketches.count_min import (
    SKETCH_SCHEMA,
    SketchShape,
    build_sketches,
    estimate_counts,
)
from tripline.sketches.frequent import (
    SUMMARY_SCHEMA,
    merge_summaries,
    summarize_partitions,
)
from tripline.sources.schemas import SESSION_FIELDS, to_ddl
from tripline.sources.store import Store
from tripline.sources.tables import read_table
from tripline.streaming.runs import StreamRun
from tripline.streaming.sinks import BatchTable

SESSIONS_TABLE = "honeypot_sessions"
FLAGGED_SCHEMA = to_ddl(SESSION_FIELDS | {"probably_seen": "boolean"})


def _key_by_source_address(sessions: DataFrame) -> DataFrame:
    return sessions.filter("src_addr IS NOT NULL").withColumn("key", col("src_addr"))


def stream_frequent_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    counters: int = 100,
) -> DataFrame:
    """Track heavy-hitter source addresses with a fixed number of counters.

    Each batch is merged into the `summary` published by the previous batch.
    """
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    summary = BatchTable(run.store, "summary", SUMMARY_SCHEMA)

    def update_summary(sessions: DataFrame, batch_id: int) -> None:
        partial_summaries = summarize_partitions(sessions, [counters]).unionByName(
            summary.read(before=batch_id)
        )
        summary.publish(merge_summaries(partial_summaries), batch_id)

    stream = _key_by_source_address(run.source(SESSIONS_TABLE)).select("key")
    run.process(stream.writeStream.foreachBatch(update_summary), "summary")
    return summary.read().selectExpr("key AS src_addr", "estimate")


def stream_count_min(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    epsilon: float = SKETCH_ERROR,
    delta: float = SKETCH_ERROR,
) -> DataFrame:
    """Maintain a Count-Min `sketch` of source addresses and return the estimated count of each."""
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    shapes = [SketchShape.for_error(epsilon, delta)]
    sketch = BatchTable(run.store, "sketch", SKETCH_SCHEMA)
    stream = _key_by_source_address(run.source(SESSIONS_TABLE))
    writer = build_sketches(stream, shapes).writeStream.outputMode("complete")
    run.process(writer.foreachBatch(sketch.publish), "sketch")
    addresses = (
        _key_by_source_address(read_table(spark, data_dir, SESSIONS_TABLE))
        .select("key")
        .distinct()
    )
    return estimate_counts(addresses, sketch.read(), shapes).selectExpr(
        "key AS src_addr", "estimate"
    )


def _get_or_build_filter(run: StreamRun, rate: float) -> tuple[Lookup, BloomShape]:
    """Load the Bloom filter of `source_ip_lines` and its shape, computing whichever is missing."""
    store = run.store
    spark = run.store.spark
    shape_schema = "bits long, hashes int"
    if not store.has("filter_shape"):
        num_keys = read_addresses(spark, run.data_dir).select("key").distinct().count()
        shapes = [BloomShape.for_rate(num_keys, rate)]
        store.save(
            "filter_shape", create_single_partition_df(spark, shapes, shape_schema)
        )
    shape = BloomShape(*store.load("filter_shape", shape_schema).first())
    if not store.has("filter"):
        addresses = parse_addresses(run.source("source_ip_lines"))
        words = run.keep_current(
            compute_bitset_words(addresses, [shape]), WORD_KEY_COLUMNS, "filter_words"
        )
        store.save("filter", assemble_filters(words))
    return Lookup.of(store.load("filter", FILTER_SCHEMA)), shape


def stream_bloom(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
    rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Build a Bloom filter from the stream of historical addresses, then flag returning attackers.

    Writes the frozen `filter` and `flagged_sessions`, and returns one row per source address.
    """
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    shards, shape = _get_or_build_filter(replace(run, poll_seconds=None), rate)
    flagged = BatchTable(run.store, "flagged_sessions", FLAGGED_SCHEMA)

    def flag_sessions(sessions: DataFrame, batch_id: int) -> None:
        flagged.append(
            probe_filters(sessions, shards, [shape]).drop("key", "bits", "hashes"),
            batch_id,
        )

    stream = _key_by_source_address(run.source(SESSIONS_TABLE))
    run.process(stream.writeStream.foreachBatch(flag_sessions), "flagged_sessions")
    return (
        flagged.read()
        .groupBy("src_addr")
        .agg(
            count("*").alias("sessions"),
            bool_or("probably_seen").alias("probably_seen"),
        )
    )
