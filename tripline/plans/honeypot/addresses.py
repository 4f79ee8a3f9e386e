"""Extraction and exact statistics for the source address stream used by the sketch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tripline.functions.text import strip_carriage_return
from tripline.operators.ordering import OrderedGroups, split_replication_ranges, top_k
from tripline.operators.sampling import split_in_order
from tripline.runtime import materialize, materialize_with_metrics
from tripline.sources.store import Store
from tripline.sources.tables import read_lines, read_table

TOP_K = 10


def parse_addresses(lines: DataFrame) -> DataFrame:
    """Strip line endings and return each non-empty line as `key`. Supports streaming input."""
    key = strip_carriage_return(col("line")).alias("key")
    return lines.select("line_id", key).filter(col("key") != "")


def read_addresses(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Read addresses from the table in `data_dir`, or its text files if `text_files` is set."""
    return parse_addresses(read_lines(spark, data_dir, "source_ip_lines", text_files))


def exact_counts(addresses: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the `true_count` per key, the total row count and the distinct key count."""
    counts = materialize(addresses.groupBy("key").agg(count("*").alias("true_count")))
    total, num_distinct = counts.agg(F.sum("true_count"), count("*")).first()
    return counts, total or 0, num_distinct


def top_k_keys(counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` keys by `true_count` with their `rank`, breaking ties in byte order."""
    return top_k(counts, k, [desc("true_count"), "key"])


def counts_by_half(addresses: DataFrame) -> DataFrame:
    """Count the occurrences of each key in the `earlier` and `later` halves of the stream."""
    return (
        split_in_order(addresses, 0.5, ["line_id"])
        .groupBy("key")
        .agg(
            count_if(~col("held_out")).alias("earlier"),
            count_if("held_out").alias("later"),
        )
    )


def summarise_overlap(half_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `counts_by_half` into one row of overlap statistics."""
    return half_counts.selectExpr(
        "coalesce(sum(earlier), 0) AS train_lines",
        "coalesce(sum(later), 0) AS test_lines",
        "count_if(earlier > 0) AS train_keys",
        "count_if(later > 0) AS test_keys",
        "count_if(later > 0 AND earlier > 0) AS returning_keys",
        "count_if(earlier = 0) AS new_keys",
    )


def source_ip_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the honeypot's source addresses in time order, as text for the sketch jobs.

    Writes `addresses` with one address per line. Sorting the files by name preserves the order.
    """
    sessions = read_table(spark, data_dir, "honeypot_sessions").filter(
        col("src_addr") != ""
    )
    counts, num_rows = materialize_with_metrics(
        sessions.groupBy("ts", "src_addr").count()
    )
    running_counts = (
        OrderedGroups.of(counts, ["ts", "src_addr"], rows=num_rows)
        .running_totals("count")
        .result()
    )
    ranges = materialize(split_replication_ranges(running_counts, col("count")))
    position_expr = (
        "explode(sequence(running_count - stop, running_count - start - 1)) AS position"
    )
    sorted_addresses = ranges.orderBy("running_count").selectExpr(
        position_expr, "src_addr"
    )
    Store(spark, output_dir).save_text("addresses", sorted_addresses, col("src_addr"))
    return ranges.selectExpr(position_expr, "ts", "src_addr")


def top_sources(
    spark: SparkSession, data_dir: str, k: int = TOP_K, text_files: bool = False
) -> DataFrame:
    """Return the exact top `k` source addresses, with the stream's total and distinct counts."""
    counts, total, num_distinct = exact_counts(
        read_addresses(spark, data_dir, text_files)
    )
    return top_k_keys(counts, k).selectExpr(
        "rank",
        "key AS address",
        "true_count AS occurrences",
        f"{total}L AS total",
        f"{num_distinct}L AS distinct_addresses",
    )


def source_overlap(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Compute the exact address overlap between the earlier and later halves of the stream."""
    return summarise_overlap(
        counts_by_half(read_addresses(spark, data_dir, text_files))
    )
