"""Discretise flows into a small alphabet of symbols using percentile binning or clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from tripline.functions.labels import INFECTED, NORMAL
from tripline.functions.numeric import mixed_radix
from tripline.functions.text import port_number
from tripline.functions.vectors import aggregate_elementwise
from tripline.models.kmeans import centres_by_mean, fit_kmeans, assign_nearest_centre
from tripline.operators.encoding import category_levels, one_hot_vector, ordinal_encode
from tripline.operators.lookups import Lookup, lookup_join
from tripline.operators.profiling import unpivot, value_summary
from tripline.operators.quantiles import (
    Distribution,
    approximate_percentiles,
    bin_number,
)
from tripline.plans.botnet.inputs import (
    ENDPOINT_COLUMNS,
    HOST_KEYS,
    VOLUME_COLUMNS,
    get_labelled_flows,
    read_flows,
)
from tripline.runtime import run_concurrently, materialize
from tripline.sources.store import Store

# Default number of percentile bins per numeric feature and of k-means clusters.
NUM_BINS = 5
NUM_SYMBOLS = 6

# Features in the mixed-radix flow code (most significant first) and their categorical subset.
CODE_FEATURES = [
    "dur",
    "proto",
    "sport",
    "dir",
    "dport",
    "state",
    "totpkts",
    "totbytes",
    "srcbytes",
]
CODE_CATEGORIES = ["proto", "dir", "state"]
CLUSTER_CATEGORIES = ["proto", "dir"]


def _unpivot_numeric_features(
    flows: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return unpivot(
        flows,
        {name: col(name).cast("double") for name in features},
        "feature",
        id_columns,
    )


def _with_features(flows: DataFrame) -> tuple[DataFrame, int]:
    """Return flows with `features` (unscaled volumes, one-hot categories) and the vector size."""
    levels = category_levels(flows, CLUSTER_CATEGORIES)
    num_features = len(VOLUME_COLUMNS) + sum(map(len, levels.values()))
    return (
        flows.withColumn("features", one_hot_vector(VOLUME_COLUMNS, levels)),
        num_features,
    )


def _host_vectors(flows: DataFrame) -> tuple[DataFrame, int]:
    features_df, num_features = _with_features(
        get_labelled_flows(flows, ["starttime", "srcaddr", *VOLUME_COLUMNS])
    )
    return (
        features_df.select("flow_id", "srcaddr", "infected", "features"),
        num_features,
    )


def cluster_symbols(flows: DataFrame, k: int = NUM_SYMBOLS) -> DataFrame:
    """Assign each host flow its k-means cluster as `symbol`, numbered by ascending mean bytes."""
    features_df, num_features = _host_vectors(flows)
    centres = centres_by_mean(VOLUME_COLUMNS.index("totbytes"))
    model = fit_kmeans(features_df, num_features, [k]).withColumn("centres", centres)
    return materialize(
        assign_nearest_centre(features_df, model).withColumnRenamed("cluster", "symbol")
    )


def percentile_symbols(flows: DataFrame, bins: int = NUM_BINS) -> DataFrame:
    """Assign each host flow a `symbol` built from its categorical values and binned volumes."""
    labelled_df = get_labelled_flows(
        flows, ["srcaddr", *CODE_CATEGORIES, *VOLUME_COLUMNS]
    )
    cuts_df = Distribution(
        _unpivot_numeric_features(labelled_df, VOLUME_COLUMNS), "value", ["feature"]
    ).cuts(bins)
    cuts = {row.feature: row.cuts for row in cuts_df.collect()}
    code = mixed_radix(
        (bin_number(col(name), cuts.get(name, [])), bins) for name in VOLUME_COLUMNS
    )
    # Include string lengths to avoid collisions when a category value contains the separator.
    symbol = concat_ws(":", code, *map(length, CODE_CATEGORIES), *CODE_CATEGORIES)
    return labelled_df.select("flow_id", *HOST_KEYS, symbol.alias("symbol"))


def save_symbol_counts(store: Store, symbols: DataFrame) -> None:
    """Write the number of flows per symbol to `symbol_counts`."""
    store.save(
        "symbol_counts", symbols.groupBy("symbol").agg(count("*").alias("flows"))
    )


def flow_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each flow feature's distinct and missing values per scenario, to size the alphabet."""
    string_exprs = {
        name: col(name).cast("string")
        for name in [*CODE_FEATURES, "srcaddr", "dstaddr"]
    }
    string_exprs["dur"] = (col("dur") + 0.0).cast(
        "string"
    )  # Adding zero normalises -0.0 to 0.0.
    unpivoted_df = unpivot(
        read_flows(spark, data_dir), string_exprs, "feature", ["scenario"]
    )
    summary = value_summary(unpivoted_df, "value", ["scenario", "feature"])
    return summary.select("scenario", "feature", "distinct_values", "missing")


def percentile_bins(
    spark: SparkSession, data_dir: str, bins: int = NUM_BINS
) -> DataFrame:
    """Bin duration, packets and bytes at exact percentiles and count the flows in each bin."""
    unpivoted_df = _unpivot_numeric_features(
        read_flows(spark, data_dir), VOLUME_COLUMNS
    )
    bin_counts = Distribution(unpivoted_df, "value", ["feature"]).percentile_bins(bins)
    return bin_counts.withColumnRenamed("rows", "flows")


def approx_flow_cuts(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (20, 40, 60, 80)
) -> DataFrame:
    """Estimate each scenario's percentile cut points in a single pass with low memory usage."""
    unpivoted_df = _unpivot_numeric_features(
        read_flows(spark, data_dir), VOLUME_COLUMNS, ["scenario"]
    )
    cuts_df = approximate_percentiles(
        unpivoted_df, "value", ["scenario", "feature"], percents
    )
    return cuts_df.withColumnRenamed("size", "flows")


def flow_code(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = NUM_BINS,
) -> DataFrame:
    """Encode each labelled flow as a mixed-radix number of ordinal codes and bin indices.

    Codes and bins are computed per scenario. Writes `coded_flows`, partitioned by scenario.
    """
    port_exprs = {name: port_number(col(name)) for name in ("sport", "dport")}
    passthrough_columns = [
        "flow_id",
        "scenario",
        "starttime",
        "srcaddr",
        "dstaddr",
        "infected",
    ]
    flows = get_labelled_flows(
        read_flows(spark, data_dir), ["srcaddr", "dstaddr", *CODE_FEATURES]
    )
    flows = (
        flows.withColumns(port_exprs)
        .dropna(subset=list(port_exprs))
        .select(*passthrough_columns, *CODE_FEATURES)
    )

    numeric_features = [name for name in CODE_FEATURES if name not in CODE_CATEGORIES]
    stack_rows = [f"'{name}', double({name}), NULL" for name in numeric_features]
    stack_rows += [f"'{name}', NULL, {name}" for name in CODE_CATEGORIES]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, number, category)"
    unpivoted_df = flows.selectExpr("scenario", stack_expr)
    counts = materialize(unpivoted_df.groupBy(unpivoted_df.columns).count())
    categories = counts.selectExpr("scenario", "feature AS column", "category AS value")

    def build_cuts_lookup() -> Lookup:
        cuts_df = Distribution(counts, "number", ["scenario", "feature"], "count").cuts(
            bins
        )
        cuts_by_feature = map_from_entries(collect_list(struct("feature", "cuts")))
        agg_exprs = (
            cuts_by_feature[name].alias(f"{name}_cuts") for name in numeric_features
        )
        return Lookup.of(cuts_df.groupBy("scenario").agg(*agg_exprs))

    def get_digit_and_radix(name: str) -> tuple:
        if name in CODE_CATEGORIES:
            return col(name), col(f"{name}_levels")
        return (
            bin_number(col(name), [col(f"{name}_cuts")[i] for i in range(bins - 1)]),
            bins,
        )

    def encode_categories() -> DataFrame:
        return ordinal_encode(
            flows, CODE_CATEGORIES, ["scenario"], with_levels=True, values=categories
        )

    cuts_lookup, encoded_df = run_concurrently(build_cuts_lookup, encode_categories)
    code = mixed_radix(map(get_digit_and_radix, CODE_FEATURES)).alias("code")
    coded_flows = cuts_lookup.attach(encoded_df, ["scenario"]).select(
        *passthrough_columns, code
    )
    return Store(spark, output_dir).save_partitions(
        "coded_flows", coded_flows, ["scenario"]
    )


def kmeans_symbols(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_SYMBOLS,
) -> DataFrame:
    """Assign each labelled flow one of `k` symbols using k-means. Writes `symbol_counts`."""
    symbols = cluster_symbols(read_flows(spark, data_dir), k)
    save_symbol_counts(Store(spark, output_dir), symbols)
    return symbols


def elbow_curve(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = tuple(range(2, 20))
) -> DataFrame:
    """Compute the k-means cost of the flows for each k, to help choose the number of symbols."""
    models = fit_kmeans(*_host_vectors(read_flows(spark, data_dir)), ks)
    return models.selectExpr("k", "size AS flows", "clusters.centre AS centres", "cost")


def infected_host_clusters(
    spark: SparkSession, data_dir: str, k: int = NUM_SYMBOLS
) -> DataFrame:
    """Cluster the flows of each scenario's first infected host and count normal flows per cluster.

    Normal flows are assigned to the nearest centre, so clusters with few of them indicate
    bot-specific behaviour. Each centre includes one-hot indicators only for the category values
    present in its scenario.
    """
    flows, num_features = _with_features(
        get_labelled_flows(
            read_flows(spark, data_dir), [*ENDPOINT_COLUMNS, *VOLUME_COLUMNS]
        )
    )
    is_infected = col("infected") == INFECTED
    scenario_keys = ["scenario"]
    infected_hosts = flows.filter(is_infected).select("scenario", "srcaddr").distinct()
    first_infected_hosts = infected_hosts.groupBy("scenario").agg(
        F.min("srcaddr").alias("srcaddr")
    )
    feature_maxima = flows.groupBy("scenario").agg(
        aggregate_elementwise("max", "features", num_features).alias("highest")
    )
    scenario_lookup = Lookup.of(first_infected_hosts.join(feature_maxima, "scenario"))
    host_flows = scenario_lookup.attach(
        flows.filter(is_infected), ["scenario", "srcaddr"], "left_semi"
    )
    models = fit_kmeans(host_flows, num_features, [k], scenario_keys)
    models = models.withColumn("centres", col("clusters.centre"))
    normal_flows = flows.filter(col("infected") == NORMAL).select(
        "scenario", "features"
    )
    normal_counts = (
        assign_nearest_centre(normal_flows, models, scenario_keys)
        .groupBy("scenario", "cluster")
        .count()
    )
    clusters = scenario_lookup.attach(models, scenario_keys).select(
        "*", posexplode("clusters").alias("cluster", "found")
    )
    centre = F.filter(
        "found.centre", lambda _, i: (i < len(VOLUME_COLUMNS)) | (col("highest")[i] > 0)
    )
    return lookup_join(clusters, normal_counts, ["scenario", "cluster"], "left").select(
        "scenario",
        "cluster",
        col("srcaddr").alias("host"),
        centre.alias("centre"),
        col("found.size").alias("host_flows"),
        coalesce("count", lit(0)).alias("normal_flows"),
    )
