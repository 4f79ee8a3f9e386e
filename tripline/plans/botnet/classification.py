"""Classify flows as infected or normal using address and port frequency features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tripline.functions.labels import flag
from tripline.models.svm import NUM_LANDMARKS, out_of_fold_predictions
from tripline.operators.lookups import Lookup, lookup_join
from tripline.operators.metrics import (
    CONFUSION_COLUMNS,
    RATES,
    confusion_counts,
    compute_auc,
    with_class_sizes,
    with_rates,
)
from tripline.operators.sampling import assign_folds
from tripline.plans.botnet.inputs import (
    ENDPOINT_COLUMNS,
    PAIR_KEYS,
    PAIRINGS,
    filter_scenarios,
    get_labelled_flows,
    pair_counts,
    read_flows,
)
from tripline.plans.botnet.loading import load_missing_scenarios, list_scenarios
from tripline.runtime import run_concurrently, materialize
from tripline.sources.store import Store

FOLDS = 3
COUNT_FEATURES = ["nr_src", "nr_dst", "nr_sport", "nr_dport"]

# Ports that bots use for spam (SMTP) and command and control (IRC).
MAIL_PORT, CHAT_PORT = "25", "6697"

SCORES, RULE_SCORES = "scores", "rule_scores"
SCORE_PARTITIONS = ["scenario", "level"]


def with_address_totals(counts: DataFrame) -> DataFrame:
    """Add `address_flows`, each address's flow count across all ports, to `pair_counts` output."""
    address_keys = PAIR_KEYS[:-1]
    totals = counts.groupBy(*address_keys).agg(F.sum("flows").alias("address_flows"))
    return lookup_join(counts, totals, address_keys)


def _build_count_lookup(flows: DataFrame) -> DataFrame:
    return with_address_totals(materialize(pair_counts(flows)))


def with_count_features(flows: DataFrame, counts: DataFrame) -> DataFrame:
    """Join COUNT_FEATURES onto `flows`, using pair counts from `with_address_totals`."""
    count_lookup = Lookup.of(counts)

    def join_counts(
        df: DataFrame, pairing: str, address_count_col: str, pair_count_col: str
    ) -> DataFrame:
        address_col, port_col = PAIRINGS[pairing]
        rename_map = {
            "address": address_col,
            "port": port_col,
            "address_flows": address_count_col,
            "flows": pair_count_col,
        }
        pairing_lookup = count_lookup.part(
            lambda all_counts: all_counts.filter(col("pairing") == pairing)
            .drop("pairing")
            .withColumnsRenamed(rename_map)
        )
        return pairing_lookup.attach(
            df, ["scenario", address_col, port_col], same_keys=flows
        )

    enriched_flows = join_counts(flows, "src_dport", "nr_src", "nr_dport")
    return join_counts(enriched_flows, "dst_sport", "nr_dst", "nr_sport")


def _count_features(flows: DataFrame, counts: DataFrame) -> DataFrame:
    features = with_count_features(get_labelled_flows(flows, ENDPOINT_COLUMNS), counts)
    return features.select(
        "flow_id", "scenario", "srcaddr", *COUNT_FEATURES, "infected"
    )


def _predict_out_of_fold(features: DataFrame, landmarks: int) -> DataFrame:
    features_with_folds = materialize(
        assign_folds(features, FOLDS, ["flow_id"], ["scenario", "infected"])
    )
    predictions = out_of_fold_predictions(
        features_with_folds,
        COUNT_FEATURES,
        "infected",
        ["scenario"],
        FOLDS,
        landmarks=landmarks,
    )
    return predictions.select(
        "flow_id", "scenario", "srcaddr", "fold", "infected", "prediction"
    )


def _apply_port_rule(flows: DataFrame, ports: Sequence[str]) -> DataFrame:
    is_suspicious = col("dport").isin([str(port) for port in ports])
    return get_labelled_flows(flows, ENDPOINT_COLUMNS).withColumn(
        "prediction", flag(is_suspicious)
    )


def _aggregate_by_host(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("scenario", "srcaddr").agg(
        count("*").alias("flows"),
        F.sum("infected").alias("infected_flows"),
        F.sum("prediction").alias("flagged_flows"),
        F.max("infected").alias("infected"),
        F.max("prediction").alias("flagged"),
    )


def score_by_level(predictions: DataFrame, count_hosts: bool = False) -> DataFrame:
    """Compute confusion counts and rates per scenario and `level` (flow or host).

    A host is infected or flagged if any of its flows is. Hosts are weighted by flow count, or
    counted once each if `count_hosts` is set.
    """
    host_confusion = confusion_counts(
        predictions, "infected", "prediction", ["scenario", "srcaddr"]
    )
    weight_expr = "1L" if count_hosts else "tp + fp + fn + tn"
    # Derive both levels from the per-host confusion counts so the flows are scanned only once.
    stack_expr = f"""stack(
        5,
        'flow', 1, 1, tp,
        'flow', 0, 1, fp,
        'flow', 1, 0, fn,
        'flow', 0, 0, tn,
        'host', int(tp + fn > 0), int(tp + fp > 0), {weight_expr}
    ) AS (level, infected, flagged, weight)"""
    weighted = host_confusion.selectExpr("scenario", stack_expr)
    return with_rates(
        confusion_counts(weighted, "infected", "flagged", SCORE_PARTITIONS, "weight")
    )


def read_scenario_scores(
    spark: SparkSession, output_dir: str, scenario: int, table: str = SCORES
) -> DataFrame:
    """Read a scenario's flow and host scores from SCORES or RULE_SCORES, with partition pruning."""
    return filter_scenarios(Store(spark, output_dir).load(table), [scenario])


def botnet_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
    count_hosts: bool = False,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Build count features, cross-validate an SVM classifier and return scores per scenario.

    The counts are computed across all folds and nearly identify a host, so the scores overestimate
    performance on unseen hosts. The `pair_counts` and `count_features` stages are saved per
    scenario and reused by later runs. Only this run's scenarios are overwritten in `scores`.
    The kernel is approximated using `landmarks` training flows per scenario and fold.
    """
    flows = read_flows(spark, data_dir)
    store = Store(spark, output_dir)
    target_scenarios = list_scenarios(flows) if scenarios is None else scenarios
    counts = store.resume_partitions(
        "pair_counts",
        "scenario",
        target_scenarios,
        lambda missing: _build_count_lookup(filter_scenarios(flows, missing)),
    )
    features = store.resume_partitions(
        "count_features",
        "scenario",
        target_scenarios,
        lambda missing: _count_features(
            filter_scenarios(flows, missing), filter_scenarios(counts, missing)
        ),
    )
    scores = with_class_sizes(
        score_by_level(_predict_out_of_fold(features, landmarks), count_hosts)
    ).select(*SCORE_PARTITIONS, "positives", "negatives", *CONFUSION_COLUMNS, *RATES)
    return filter_scenarios(
        store.save_partitions(SCORES, scores, SCORE_PARTITIONS, target_scenarios),
        target_scenarios,
    )


def botnet_classifier_from_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
    text_files: bool = False,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Run the botnet pipeline end to end, from raw flow captures to classifier scores.

    Writes all outputs of `netflow_load` and `botnet_classifier`. Reruns skip each scenario's
    completed stages, including ingestion, so use a new `output_dir` if the captures change.
    If `text_files` is set, `data_dir` must contain the scenario directories.
    """
    store = Store(spark, output_dir)
    target_scenarios = load_missing_scenarios(store, data_dir, scenarios, text_files)
    return botnet_classifier(
        spark, store.folder, store.folder, target_scenarios, landmarks=landmarks
    )


def nested_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count flows by (source address, destination port) and (destination address, source port).

    Writes both sets of counts, with per-address totals, to `pair_counts`, partitioned by scenario.
    """
    counts = _build_count_lookup(read_flows(spark, data_dir))
    return Store(spark, output_dir).save_partitions("pair_counts", counts, ["scenario"])


def flow_count_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the four count features for each labelled flow.

    The features count flows in the same scenario with the same source address, destination
    address, (destination address, source port) and (source address, destination port).
    Writes `count_features`, partitioned by scenario.
    """
    flows = read_flows(spark, data_dir)
    features = _count_features(flows, _build_count_lookup(flows))
    return Store(spark, output_dir).save_partitions(
        "count_features", features, ["scenario"]
    )


def svm_flow_predictions(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[int] | None = None,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Return an out-of-fold prediction for each labelled flow, for analyst review."""
    flows = read_flows(spark, data_dir, scenarios)
    return _predict_out_of_fold(
        materialize(_count_features(flows, _build_count_lookup(flows))), landmarks
    )


def host_rollup(
    spark: SparkSession, data_dir: str, ports: Sequence[str] = (MAIL_PORT,)
) -> DataFrame:
    """Flag hosts that send any flow to `ports`, per scenario, alongside ground-truth labels."""
    return _aggregate_by_host(_apply_port_rule(read_flows(spark, data_dir), ports))


def score_port_rule(
    store: Store, flows: DataFrame, ports: Sequence[str], run: int
) -> DataFrame:
    """Save a port rule's scores for the scenarios in `flows` and return all stored scores."""
    scores = score_by_level(_apply_port_rule(flows, ports)).select(
        "level", "scenario", lit(run).alias("run"), *CONFUSION_COLUMNS, *RATES
    )
    return store.save_partitions(RULE_SCORES, scores, SCORE_PARTITIONS)


def scenario_results_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ports: Sequence[str] = (MAIL_PORT,),
    revised_ports: Sequence[str] = (MAIL_PORT, CHAT_PORT),
) -> DataFrame:
    """Evaluate a port rule on all scenarios, then a revised rule on the latest scenario only.

    The second run overwrites only that scenario's partitions in `rule_scores`.
    """
    flows = read_flows(spark, data_dir)
    store = Store(spark, output_dir)
    _, scored_scenarios = run_concurrently(
        lambda: score_port_rule(store, flows, ports, run=1),
        lambda: list_scenarios(get_labelled_flows(flows, ENDPOINT_COLUMNS)),
    )
    return score_port_rule(
        store, filter_scenarios(flows, scored_scenarios[-1:]), revised_ports, run=2
    )


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and PR AUC per scenario, using the source's byte share as the botnet score."""
    flows = get_labelled_flows(read_flows(spark, data_dir), ["srcbytes"]).filter(
        col("totbytes") > 0
    )
    scored_flows = flows.withColumn("sent_share", try_divide("srcbytes", "totbytes"))
    return compute_auc(scored_flows, "infected", "sent_share", ["scenario"])
