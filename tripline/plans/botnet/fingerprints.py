"""Detect bots from flow sequences by building bigram profiles and matching them across hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripline.functions.labels import INFECTED, threshold_flag
from tripline.operators.metrics import confusion_counts, with_rates
from tripline.operators.ordering import OrderedGroups
from tripline.operators.sequences import (
    best_matches,
    count_ngrams,
    ngram_profiles,
    match_profiles,
    score_histogram,
)
from tripline.plans.botnet.inputs import HOST_KEYS, read_flows, state_symbols
from tripline.plans.botnet.symbols import (
    cluster_symbols,
    percentile_symbols,
    save_symbol_counts,
)
from tripline.runtime import run_concurrently, materialize
from tripline.sources.store import Store

# The score above which a host matches a fingerprint.
MATCH_THRESHOLD = 0.99


def _pair_scores(symbols: DataFrame, n: int) -> DataFrame:
    ngram_counts = count_ngrams(symbols, ["flow_id"], HOST_KEYS, n)
    return match_profiles(
        ngram_counts, HOST_KEYS, col("infected") == INFECTED, n
    ).selectExpr(
        "model_srcaddr AS model_host",
        "srcaddr AS host",
        "infected",
        "model_length AS model_flows",
        "length AS host_flows",
        "score",
    )


def _save_matches(
    store: Store, symbols: DataFrame, threshold: float, n: int
) -> DataFrame:
    match_flag = threshold_flag(col("score"), threshold)
    matches = store.save(
        "matches", _pair_scores(symbols, n).withColumn("matched", match_flag)
    )
    store.save(
        "match_confusion", with_rates(confusion_counts(matches, "infected", "matched"))
    )
    return matches


def host_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's sequence of connection states, pairing each state with the next."""
    ordered = OrderedGroups.of(
        state_symbols(read_flows(spark, data_dir)), ["flow_id"], HOST_KEYS
    )
    sequences = (
        ordered.position(size="host_flows").successor("symbol", "next_symbol").result()
    )
    return sequences.select(
        "flow_id", *HOST_KEYS, "position", "host_flows", "symbol", "next_symbol"
    )


def host_bigram_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connection-state bigram frequencies for each host."""
    bigram_counts = count_ngrams(
        state_symbols(read_flows(spark, data_dir)), ["flow_id"], HOST_KEYS
    )
    return ngram_profiles(materialize(bigram_counts), HOST_KEYS)


def botnet_fingerprint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
    threshold: float = MATCH_THRESHOLD,
    n: int = 2,
) -> DataFrame:
    """Cluster the flows, then match all hosts against each infected host's fingerprint.

    Writes `symbol_counts`, `matches` and `match_confusion` (`matched` versus `infected`).
    """
    symbols = cluster_symbols(read_flows(spark, data_dir, scenarios))
    store = Store(spark, output_dir)
    matches, _ = run_concurrently(
        lambda: _save_matches(store, symbols, threshold, n),
        lambda: save_symbol_counts(store, symbols),
    )
    return matches


def flow_code_pair_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
    threshold: float = MATCH_THRESHOLD,
    n: int = 2,
) -> DataFrame:
    """Match all hosts against each infected host, using percentile codes instead of clusters.

    Writes `matches` and `match_confusion`.
    """
    symbols = percentile_symbols(read_flows(spark, data_dir, scenarios))
    matches = _save_matches(Store(spark, output_dir), symbols, threshold, n)
    return matches.drop("model_flows", "host_flows")


def _count_cluster_ngrams(flows: DataFrame, n: int) -> DataFrame:
    return count_ngrams(cluster_symbols(flows), ["flow_id"], HOST_KEYS, n)


def fingerprint_score_histograms(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[int] | None = None,
    n: int = 2,
    width: float = 0.01,
) -> DataFrame:
    """Compute fingerprint score histograms of infected and normal hosts for threshold tuning.

    Both use the same bins from 0 to 1. Bins are right-inclusive, so a threshold at a bin edge
    matches exactly the pairs in the bins above that edge. Empty bins are omitted.
    """
    ngram_counts = _count_cluster_ngrams(read_flows(spark, data_dir, scenarios), n)
    num_bins = round(1 / width)
    return score_histogram(
        ngram_counts, HOST_KEYS, col("infected") == INFECTED, num_bins, n
    ).select(
        col("is_model").cast("int").alias("infected"),
        "bin",
        (col("bin") / num_bins).alias("lower_edge"),
        ((col("bin") + 1) / num_bins).alias("upper_edge"),
        "pairs",
    )


def fingerprint_best_matches(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[int] | None = None,
    n: int = 2,
) -> DataFrame:
    """Find each host's most similar infected host by fingerprint, excluding self-matches.

    `score` is the cosine similarity of their profiles. A host that shares no n-gram with any
    candidate gets a null `model_host` and a score of 0.
    """
    ngram_counts = _count_cluster_ngrams(read_flows(spark, data_dir, scenarios), n)
    return best_matches(
        ngram_counts, HOST_KEYS, col("infected") == INFECTED, n
    ).selectExpr(
        "srcaddr AS host",
        "infected",
        "length AS host_flows",
        "model_srcaddr AS model_host",
        "similarity AS score",
    )
