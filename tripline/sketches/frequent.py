"""Misra-Gries (1982) frequent-key summaries, merged following Agarwal et al. (2012).

A summary with c counters has at most c rows of (`counters`, `key`, `estimate`). Among N keys, one
that occurs f times has an estimate between f - N / (c + 1) and f; an absent key counts as 0.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit

from tripline.runtime import materialize

SUMMARY_SCHEMA = "key string, estimate long, counters int"


def _merge_and_prune(partial_counts: list[pa.Table], capacity: int) -> pa.Table:
    """Sum counts by key, subtract the (`capacity` + 1)th largest if any, and keep positive counts."""
    grouped = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    totals = grouped.aggregate([("estimate", "sum")])
    counts = totals["estimate_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"key": totals["key"], "estimate": counts}).filter(counts > 0)


def summarize_partitions(keys_df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Summarize the non-null string column `key` per partition and capacity, in a single pass."""

    def summarize_batches(batches):
        buffers = {capacity: [] for capacity in capacities}
        for batch in batches:
            batch_counts = pa.table(
                pc.value_counts(batch["key"]).flatten(), ["key", "estimate"]
            )
            for capacity, partial_counts in buffers.items():
                partial_counts.append(batch_counts)
                if sum(map(len, partial_counts)) > 2 * capacity:
                    partial_counts[:] = [_merge_and_prune(partial_counts, capacity)]
        for capacity, partial_counts in buffers.items():
            if partial_counts:
                summary = _merge_and_prune(partial_counts, capacity)
                capacity_array = pa.repeat(
                    pa.scalar(capacity, pa.int32()), len(summary)
                )
                yield from summary.append_column(
                    "counters", capacity_array
                ).to_batches()

    return keys_df.select("key").mapInArrow(summarize_batches, SUMMARY_SCHEMA)


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge partial summaries into one per capacity, preserving the error bound."""
    totals_df = materialize(
        summaries_df.groupBy("counters", "key").agg(F.sum("estimate").alias("estimate"))
    )
    # Counts that sum to N have fewer than sqrt(2 N) distinct values, so this window is small.
    descending_window = Window.partitionBy("counters").orderBy(desc("estimate"))
    decrements_df = (
        totals_df.groupBy("counters", "estimate")
        .count()
        .withColumn("at_or_above", F.sum("count").over(descending_window))
        .filter(col("at_or_above") > col("counters"))
        .groupBy("counters")
        .agg(F.max("estimate").alias("excess"))
    )
    estimate = col("estimate") - coalesce("excess", lit(0))
    return (
        totals_df.join(broadcast(decrements_df), "counters", "left")
        .select("key", estimate.alias("estimate"), "counters")
        .filter(col("estimate") > 0)
    )


def find_frequent_keys(keys_df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Build a Misra-Gries summary of `key` for each number of counters in `capacities`."""
    return merge_summaries(summarize_partitions(keys_df, capacities))
