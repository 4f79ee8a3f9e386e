"""Streaming jobs that incrementally update flow counts and host profiles for botnet detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tripline.operators.sequences import count_ngrams, ngram_columns, ngram_profiles
from tripline.plans.botnet.classification import with_address_totals
from tripline.plans.botnet.inputs import (
    HOST_KEYS,
    PAIR_KEYS,
    pair_counts,
    state_symbols,
)
from tripline.runtime import materialize
from tripline.sources.store import Store
from tripline.streaming.runs import StreamRun
from tripline.streaming.sinks import BatchTable, latest_value_aggregates

HOST_SCHEMA = "infected int, srcaddr string"


def stream_flow_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain flow counts per address and port in `live_pair_counts`.

    There is no watermark, so late-arriving flows are always counted.
    """
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    counts = pair_counts(run.source("netflows"))
    stored_counts = run.keep_current(counts, PAIR_KEYS, "live_pair_counts")
    return with_address_totals(stored_counts)


def _bigram_counts_table(store: Store) -> BatchTable:
    return BatchTable(
        store,
        "bigram_counts",
        f"{HOST_SCHEMA}, symbol string, next_symbol string, occurrences long",
        [*HOST_KEYS, *ngram_columns(2)],
        [F.sum("occurrences").alias("occurrences")],
    )


def read_current_host_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read profiles as of the latest batch of `stream_host_profiles`, which may still be running."""
    return ngram_profiles(
        _bigram_counts_table(Store(spark, output_dir)).read(), HOST_KEYS
    )


def stream_host_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain a bigram profile for each host. Batches must arrive in `flow_id` order.

    Writes `bigram_counts` and `last_flows`. A host's last flow is prepended to its next batch,
    so the bigram spanning the batch boundary is counted once. Use `read_current_host_profiles`
    to read the profiles at any time.
    """
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    flow_schema = f"{HOST_SCHEMA}, flow_id long, symbol string"
    last_flows = BatchTable(
        run.store,
        "last_flows",
        flow_schema,
        HOST_KEYS,
        latest_value_aggregates("flow_id", "symbol"),
    )
    bigrams = _bigram_counts_table(run.store)

    def update_profiles(flows: DataFrame, batch_id: int) -> None:
        batch_last_flows = materialize(
            flows.groupBy(*HOST_KEYS).agg(
                F.max("flow_id").alias("flow_id"),
                max_by("symbol", "flow_id").alias("symbol"),
            )
        )
        previous_flows = materialize(
            last_flows.read(before=batch_id).join(
                batch_last_flows, HOST_KEYS, "left_semi"
            )
        )
        counts = count_ngrams(flows.unionByName(previous_flows), ["flow_id"], HOST_KEYS)
        bigrams.upsert(counts.dropna(), batch_id)
        last_flows.upsert(batch_last_flows, batch_id)

    stream = state_symbols(run.source("netflows"))
    run.process(stream.writeStream.foreachBatch(update_profiles), "host_profiles")
    return read_current_host_profiles(spark, run.store.folder)
