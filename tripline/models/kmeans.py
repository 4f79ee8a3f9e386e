"""Distributed k-means, fitted for multiple groups and values of k at once.

Traffic volumes span ten orders of magnitude, so the result is sensitive to initialisation. Each
shard is reduced to a coreset of a few hundred weighted centres, which preserves its outliers
(Ailon, Jaiswal and Monteleoni, 2009). Several initialisations are run on the coreset, and the best
is refined with Lloyd's algorithm on the full dataset.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    zip_with,
)

from tripline.functions.draws import bucket
from tripline.functions.numeric import integer_divide
from tripline.functions.vectors import constant_array, aggregate_elementwise
from tripline.operators.batches import (
    Batch,
    apply_models,
    map_groups,
    to_matrix,
    to_vector,
)
from tripline.operators.lookups import Lookup
from tripline.runtime import get_parallelism, materialize_with_metrics

SHARD_ROWS = 16_384
MIN_SHARDS = 8
CENTRES_PER_SHARD = 128
SHARDS_PER_MERGE = 64
NUM_STARTS = 8
MAX_ITERATIONS = 1_000

# Convergence threshold: stop when updating the centres would cut the cost by at most this fraction.
TOLERANCE = 1e-3


def _squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.einsum("ij,ij->i", offsets, offsets)


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and squared distance to it."""
    distances = np.array([_squared_distances(points, centre) for centre in centres])
    return distances.argmin(axis=0), distances.min(axis=0)


def _cluster_stats(
    points: np.ndarray, weight: np.ndarray, centres: np.ndarray
) -> list[np.ndarray]:
    """Return each cluster's total weight, weighted sum of offsets from its centre, and cost."""
    nearest, sq_distances = _assign_clusters(points, centres)
    terms = np.column_stack(
        [np.ones(len(points)), points - centres[nearest], sq_distances]
    )
    sums = np.column_stack(
        [np.bincount(nearest, t * weight, len(centres)) for t in terms.T]
    )
    return [sums[:, 0], sums[:, 1:-1], sums[:, -1]]


def kmeans_plus_plus(
    points: np.ndarray,
    weight: np.ndarray,
    count: int,
    rng: np.random.Generator,
    trials: int = 1,
) -> np.ndarray:
    """Select up to `count` distinct points by greedy k-means++, with `trials` candidates per step."""
    selected = []
    sq_distances = np.full(len(points), np.inf)
    cum_weights = np.cumsum(weight, dtype=float)
    while len(selected) < count and cum_weights[-1] > 0:
        candidates = np.searchsorted(
            cum_weights, rng.random(trials) * cum_weights[-1], side="right"
        )
        trial_distances = np.minimum(
            sq_distances, [_squared_distances(points, points[i]) for i in candidates]
        )
        best = (trial_distances @ weight).argmin()
        selected.append(candidates[best])
        sq_distances = trial_distances[best]
        cum_weights = np.cumsum(sq_distances * weight)
    return points[selected]


def _weighted_points(group: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's points and weights, sorted so sampling is independent of shuffle order."""
    points = to_matrix(group["features"])
    weight = to_vector(group["weight"]).astype(float)
    order = np.lexsort([weight, *points.T])
    return points[order], weight[order]


def _initialise_centres(
    points: DataFrame,
    num_points: int,
    k_values: Sequence[int],
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    coreset_size = max(CENTRES_PER_SHARD, 4 * max(k_values))

    def build_coreset(group):
        features, weight = _weighted_points(group)
        centres = kmeans_plus_plus(
            features, weight, coreset_size, np.random.default_rng(seed)
        )
        size, offset_sum, _ = _cluster_stats(features, weight, centres)
        yield {"features": centres + offset_sum / size[:, None], "weight": size}

    def run_lloyd(features, weight, centres):
        for _ in range(MAX_ITERATIONS):
            size, offset_sum, cost = _cluster_stats(features, weight, centres)
            shift = offset_sum / np.maximum(size, 1)[:, None]
            centres = centres + shift
            if (shift * offset_sum).sum() <= TOLERANCE / 10 * cost.sum():
                break
        return cost.sum(), centres

    def select_best_centres(group):
        features, weight = _weighted_points(group)
        k = group["k"][0].as_py()
        rng = np.random.default_rng(seed)
        inits = (
            kmeans_plus_plus(features, weight, k, rng, trials=4)
            for _ in range(NUM_STARTS)
        )
        _, centres = min(
            (run_lloyd(features, weight, init) for init in inits), key=lambda t: t[0]
        )
        yield {"centres": [centres.tolist()]}

    parallelism = get_parallelism(points.sparkSession)
    schema = "features array<double>, weight long"
    num_shards = max(math.ceil(num_points / SHARD_ROWS), MIN_SHARDS)
    points = points.withColumn("shard", bucket(num_shards, "features"))
    while num_shards > 1:
        num_tasks = max(2 * parallelism, num_shards // SHARDS_PER_MERGE)
        points = map_groups(points, [*by, "shard"], build_coreset, schema, num_tasks)
        points = points.withColumn(
            "shard", integer_divide(col("shard"), SHARDS_PER_MERGE)
        )
        num_shards = math.ceil(num_shards / SHARDS_PER_MERGE)
    points_by_k = points.withColumn("k", explode(constant_array(k_values, "int")))
    return map_groups(
        points_by_k,
        [*by, "k"],
        select_best_centres,
        "centres array<array<double>>",
        2 * parallelism,
    )


def _evaluate_models(
    points: DataFrame, models: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Compute each model's clusters, cost and potential cost reduction (`gain`) in one pass."""

    def compute_batch_stats(model, batch):
        features = to_matrix(batch["features"])
        weight = to_vector(batch["weight"])
        stats = []
        for candidate in model["candidates"]:
            centres = np.array(candidate["centres"])
            k_values = np.full(len(centres), candidate["k"])
            stats.append(
                [k_values, centres, *_cluster_stats(features, weight, centres)]
            )
        return dict(
            zip(
                ["k", "centre", "size", "pull", "cost"],
                map(np.concatenate, zip(*stats)),
            )
        )

    centres_by_k = collect_list(struct("k", "centres"))
    candidates = models.groupBy(*by).agg(centres_by_k.alias("candidates"))
    schema = "k int, centre array<double>, size long, pull array<double>, cost double"
    size = greatest("size", lit(1))
    mean = zip_with(
        "centre", "pull", lambda centre, offset_sum: centre + offset_sum / size
    )
    gain = aggregate("pull", lit(0.0), lambda acc, x: acc + x * x) / size
    return (
        apply_models(points, Lookup.of(candidates), by, compute_batch_stats, schema)
        .groupBy(*by, "k", "centre")
        .agg(
            F.sum("size").alias("size"),
            aggregate_elementwise("sum", "pull", width).alias("pull"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("cluster", struct("centre", mean.alias("mean"), "size"))
        .groupBy(*by, "k")
        .agg(
            sort_array(collect_list("cluster")).alias("clusters"),
            F.sum("size").alias("size"),
            F.sum("cost").alias("cost"),
            F.sum(gain).alias("gain"),
        )
    )


def fit_kmeans(
    df: DataFrame,
    width: int,
    k_values: Sequence[int],
    by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Fit k-means on `features` (vectors of length `width`) for each group and value of k.

    Returns one row per group and `k`, with the row count (`size`), the sum of squared distances to
    the nearest centre (`cost`), and the `clusters` sorted by centre. Each cluster holds its
    `centre` and the `mean` and `size` of its rows. Groups with fewer than k distinct vectors get
    fewer clusters.
    """
    points, num_points = materialize_with_metrics(
        df.groupBy(*by, "features").agg(F.count("*").alias("weight"))
    )
    models = _initialise_centres(points, num_points, list(k_values), by, seed)
    is_unconverged = (col("gain") > TOLERANCE * col("cost")).cast("int")
    for _ in range(MAX_ITERATIONS):
        fitted, num_unconverged = materialize_with_metrics(
            _evaluate_models(points, models, by, width), is_unconverged
        )
        if not num_unconverged:
            return fitted.drop("gain")
        models = fitted.withColumn("centres", col("clusters.mean"))
    raise RuntimeError(f"k-means has not settled in {MAX_ITERATIONS} passes")


def centres_by_mean(index: int) -> Column:
    """Return a fitted model's centres, sorted by element `index` of each cluster's mean."""
    keyed_centres = expr(
        f"transform(clusters, cluster -> struct(cluster.mean[{index}], cluster.centre))"
    )
    return sort_array(keyed_centres)["centre"]


def assign_nearest_centre(
    df: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace `features` with `cluster`, the index of the nearest of the group's `centres`."""

    def assign(model, batch):
        return {
            "cluster": _assign_clusters(
                to_matrix(batch["features"]), np.array(model["centres"])
            )[0]
        }

    passthrough_cols = [name for name in df.columns if name not in ("features", *by)]
    centres = Lookup.of(models.select(*by, "centres"))
    return apply_models(df, centres, by, assign, "cluster int", passthrough_cols)
