"""Train and save a botnet classifier per scenario, and run batch inference on all traffic.

Count features are computed over all flows in a scenario, labelled or not, to keep them consistent
between training and inference on unlabelled traffic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripline.functions.labels import BACKGROUND, flow_class
from tripline.models.svm import (
    NUM_LANDMARKS,
    MODEL_FIELDS,
    fit_classifiers,
    with_predictions,
)
from tripline.operators.lookups import lookup_join
from tripline.plans.botnet.classification import (
    COUNT_FEATURES,
    with_address_totals,
    with_count_features,
)
from tripline.plans.botnet.inputs import ENDPOINT_COLUMNS, endpoint_counts, read_flows
from tripline.plans.botnet.loading import list_scenarios
from tripline.runtime import materialize
from tripline.sources.store import Store

MODELS_TABLE = "botnet_models"
SCENARIO = ["scenario"]
SENDER = ["scenario", "srcaddr"]


def _build_features(flows: DataFrame) -> DataFrame:
    valid_flows = flows.dropna(subset=ENDPOINT_COLUMNS)
    counts = with_address_totals(materialize(endpoint_counts(valid_flows)))
    return with_count_features(valid_flows, counts).select(
        "flow_id",
        *SENDER,
        flow_class(col("label")).alias("flow_class"),
        *COUNT_FEATURES,
    )


def _fit_and_save_models(
    features: DataFrame, store: Store, target_scenarios: Sequence[int], landmarks: int
) -> DataFrame:
    labelled_features = features.filter(col("flow_class") != BACKGROUND)
    models = fit_classifiers(
        labelled_features, COUNT_FEATURES, "flow_class", SCENARIO, landmarks=landmarks
    )
    return store.save_partitions(MODELS_TABLE, models, SCENARIO, target_scenarios)


def _screen_flows(features: DataFrame, models: DataFrame, store: Store) -> DataFrame:
    predictions = materialize(
        with_predictions(features, COUNT_FEATURES, models, SCENARIO).drop(
            *COUNT_FEATURES
        )
    )
    host_counts = predictions.groupBy(SENDER).agg(
        count("*").alias("flows"), F.sum("prediction").alias("flagged_flows")
    )
    flagged_hosts = store.save(
        "flagged_hosts", host_counts.filter(col("flagged_flows") > 0)
    )
    host_flags = flagged_hosts.select(*SENDER, lit(1).alias("host_flagged"))
    joined = lookup_join(predictions, host_flags, SENDER, "left").fillna(
        {"host_flagged": 0}
    )
    return joined.select(*predictions.columns, "host_flagged")


def fit_botnet_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    scenarios: Sequence[int] | None = None,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Fit an SVM classifier on each scenario's labelled flows and save it.

    Overwrites only this run's scenario partitions of `botnet_models` in `model_dir`. A scenario
    with no labelled flows is left without a model. Returns all stored models.
    """
    flows = read_flows(spark, data_dir, scenarios)
    target_scenarios = list_scenarios(flows) if scenarios is None else scenarios
    return _fit_and_save_models(
        _build_features(flows), Store(spark, model_dir), target_scenarios, landmarks
    )


def screen_flows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
) -> DataFrame:
    """Classify every flow with non-null addresses and ports using the models in `model_dir`.

    Labels are not required. Flows in a scenario with no model are predicted normal. `host_flagged`
    is 1 if any flow from the same source address in that scenario is flagged. Writes this run's
    `flagged_hosts` with their `flows` and `flagged_flows` counts.
    """
    models = Store(spark, model_dir).load(MODELS_TABLE, f"{MODEL_FIELDS}, scenario int")
    features = _build_features(read_flows(spark, data_dir, scenarios))
    return _screen_flows(features, models, Store(spark, output_dir))


def botnet_screen_background(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Fit and save each scenario's classifier, then screen all its traffic for suspicious hosts.

    Equivalent to `fit_botnet_models` followed by `screen_flows`, but computes features only once.
    """
    flows = read_flows(spark, data_dir, scenarios)
    store = Store(spark, output_dir)
    target_scenarios = list_scenarios(flows) if scenarios is None else scenarios
    features = materialize(_build_features(flows))
    return _screen_flows(
        features,
        _fit_and_save_models(features, store, target_scenarios, landmarks),
        store,
    )
