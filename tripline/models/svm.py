"""A support vector classifier with an RBF kernel, for count features.

Counts are log-transformed, the kernel uses a Nystroem approximation with landmarks (Williams and
Seeger, 2001), and the squared hinge loss is minimised by Newton's method (Keerthi and DeCoste,
2005). The landmarks and initial solution come from a bounded sample of the training rows. Each
later step aggregates the loss, gradient and Hessian over all training rows, across partitions.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    zip_with,
)

from tripline.functions.draws import uniform
from tripline.functions.numeric import EPSILON
from tripline.models.kmeans import kmeans_plus_plus
from tripline.operators.batches import (
    Batch,
    Columns,
    apply_models,
    batch_to_columns,
    map_batches,
    map_groups,
    to_matrix,
    reduce_with_models,
    to_vector,
)
from tripline.operators.lookups import Lookup, lookup_join
from tripline.runtime import get_parallelism, materialize

NUM_LANDMARKS = 192

# The initial model is fitted on at most about three times this many distinct rows.
SAMPLE_ROWS = 10_000

# Kernel matrices are processed in chunks of this many rows to keep intermediate matrices small.
ROWS_PER_CHUNK = 1_024

# A model has converged when another step would reduce its loss by at most this fraction.
TOLERANCE = 1e-6
MAX_STEPS = 500

MODEL_FIELDS = "gamma double, landmarks array<array<double>>, weights array<double>"

_SIGNS = np.array([-1.0, 1.0])
_MODEL_STATE_SCHEMA = "state binary, settled boolean"


def _chunk_slices(rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_CHUNK) for start in range(0, rows, ROWS_PER_CHUNK)
    )


def _kernel_matrix(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the RBF kernel between points and landmarks, with ones appended for the intercept."""
    kernel = np.ones((len(points), len(landmarks) + 1))
    for chunk in _chunk_slices(len(points)):
        sq_norms = (points[chunk] ** 2).sum(axis=1)[:, None] + (landmarks**2).sum(
            axis=1
        )
        kernel[chunk, :-1] = np.exp(
            gamma * (2 * points[chunk] @ landmarks.T - sq_norms)
        )
    return kernel


def _sum_terms(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    return list(map(np.add, first, second))


def _loss_terms(
    kernel: np.ndarray, costs: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the squared hinge loss, gradient and Hessian, weighted by each row's class costs."""
    chunk_terms = (
        _squared_hinge_terms(kernel[chunk], costs[chunk], weights)
        for chunk in _chunk_slices(len(kernel))
    )
    return reduce(_sum_terms, chunk_terms)


def _squared_hinge_terms(
    kernel: np.ndarray, costs: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    slack = np.maximum(1 - np.outer(kernel @ weights, _SIGNS), 0)
    curvature = 2 * (costs * (slack > 0)).sum(axis=1)
    support = kernel[curvature > 0] * np.sqrt(curvature[curvature > 0, None])
    gradient = -2 * (costs * slack) @ _SIGNS @ kernel
    return [(costs * slack**2).sum(), gradient, support.T @ support]


def _orthonormal_basis(state: dict) -> np.ndarray:
    """Return the kernel weights of an orthonormal basis, in which the penalty is plain L2."""
    landmarks = state["landmarks"]
    eigenvalues, eigenvectors = np.linalg.eigh(
        _kernel_matrix(landmarks, landmarks, state["gamma"])[:, :-1]
    )
    above_cutoff = eigenvalues > 1e-8 * eigenvalues[-1]
    basis = np.pad(
        eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]), (0, 1)
    )
    basis[-1, -1] = 1
    return basis


def _newton_step(state: dict, basis: np.ndarray, terms: list[np.ndarray]) -> bool:
    """Take a Newton step from `trial`, or backtrack halfway if the loss did not improve.

    Updates `state` in place and returns True if the model has converged.
    """
    trial = state["trial"]
    loss = terms[0] + trial @ trial / 2
    gradient = terms[1] @ basis + trial
    if loss < state["loss"]:
        step = np.linalg.solve(
            basis.T @ terms[2] @ basis + np.eye(len(trial)), gradient
        )
        state.update(
            best=trial, loss=loss, gain=step @ gradient / 2, trial=trial - step
        )
    else:
        state.update(gain=state["gain"] / 2, trial=(state["best"] + trial) / 2)
    converged = bool(state["gain"] <= TOLERANCE * state["loss"])
    state["weights"] = basis @ state["best" if converged else "trial"]
    return converged


def _fit_initial_model(
    landmarks: int, gamma: float, sample: Batch
) -> Iterator[Columns]:
    """Fit the initial model on a sample.

    The model is final if it converges on a sample covering the whole training set, or if the
    training set has only one class.
    """
    sample = sample.sort_by("draw")
    points = to_matrix(sample["point"])
    sample_probs = to_vector(sample["chance"])
    landmark_points = kmeans_plus_plus(
        points, np.ones(len(points)), landmarks, np.random.default_rng(0)
    )
    negative_cost, positive_cost = sample["totals"][0].as_py()
    weights = np.append(
        np.zeros(len(landmark_points)), (positive_cost > 0) - (negative_cost > 0)
    )
    state = {
        "landmarks": landmark_points,
        "gamma": gamma,
        "weights": weights,
        "loss": np.inf,
    }
    converged = not (negative_cost and positive_cost)
    if not converged:
        basis = _orthonormal_basis(state)
        kernel = _kernel_matrix(points, landmark_points, gamma)
        costs, state["trial"] = to_matrix(sample["costs"]) / sample_probs[
            :, None
        ], np.zeros(basis.shape[1])
        trial_terms = (
            _loss_terms(kernel, costs, state["weights"]) for _ in range(MAX_STEPS)
        )
        is_full_sample = bool(sample_probs.sum() == sample["points"][0].as_py())
        converged = (
            any(_newton_step(state, basis, terms) for terms in trial_terms)
            and is_full_sample
        )
    yield {"state": pickle.dumps(state | {"loss": np.inf}), "settled": converged}


def _importance_sample(train_df: DataFrame, keys: list[str]) -> DataFrame:
    """Sample rows with probability `chance`, favouring a large share of either class's cost."""
    totals = train_df.groupBy(*keys).agg(
        array(*(F.sum(col("costs")[label]) for label in (0, 1))).alias("totals"),
        count("*").alias("points"),
    )
    cost_fractions = zip_with("costs", "totals", try_divide)
    importance = greatest(array_max(cost_fractions), 1 / col("points"))
    sampling_cols = {
        "chance": least(SAMPLE_ROWS * importance, lit(1.0)),
        "draw": uniform("point"),
    }
    return (
        lookup_join(train_df, totals, keys)
        .withColumns(sampling_cols)
        .filter("draw < chance")
    )


def _step_on_all_rows(
    train_df: DataFrame, models: Lookup, keys: list[str]
) -> DataFrame:
    def summarise(model, batch):
        state = pickle.loads(model["state"])
        kernel = _kernel_matrix(
            to_matrix(batch["point"]), state["landmarks"], state["gamma"]
        )
        return state, _loss_terms(kernel, to_matrix(batch["costs"]), state["weights"])

    def merge(first, second):
        return first[0], _sum_terms(first[1], second[1])

    def finalise(summary):
        state, terms = summary
        converged = _newton_step(state, _orthonormal_basis(state), terms)
        yield {"state": pickle.dumps(state), "settled": converged}

    return reduce_with_models(
        train_df, models, keys, summarise, merge, finalise, _MODEL_STATE_SCHEMA
    )


def _with_log_features(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    return df.withColumn("point", array(*map(log2, counts)))


def _aggregate_point_costs(
    df: DataFrame,
    counts: Sequence[str],
    label: str,
    keys: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Deduplicate points per key, with `costs` holding each class's row count times `penalty`."""
    costs = array(*(count_if(col(label) == value) * float(penalty) for value in (0, 1)))
    return materialize(
        _with_log_features(df, counts).groupBy(*keys, "point").agg(costs.alias("costs"))
    )


def _unpack_model_state(batch: Batch) -> Iterator[Columns]:
    states = list(map(pickle.loads, batch["state"].to_pylist()))
    yield batch_to_columns(batch) | {
        name: [np.asarray(state[name]).tolist() for state in states]
        for name in ("gamma", "landmarks", "weights")
    }


def _fit(
    train_df: DataFrame, keys: list[str], gamma: float, landmarks: int
) -> DataFrame:
    fit_initial = partial(_fit_initial_model, landmarks, gamma)
    num_tasks = 2 * get_parallelism(train_df.sparkSession)
    models = Lookup.of(
        map_groups(
            _importance_sample(train_df, keys),
            keys,
            fit_initial,
            _MODEL_STATE_SCHEMA,
            num_tasks,
        )
    )
    num_steps = 0
    while (
        unconverged := models.part(lambda table: table.filter("NOT settled"))
    ).table.count():
        if (num_steps := num_steps + 1) > MAX_STEPS:
            raise RuntimeError(
                f"a support vector model has not settled in {MAX_STEPS} steps"
            )
        updated = _step_on_all_rows(train_df, unconverged, keys)
        models = Lookup.of(updated.unionByName(models.table.filter("settled")))
    schema = f"{train_df.select(keys).schema.toNullable().toDDL()}, {MODEL_FIELDS}"
    return map_batches(models.table, _unpack_model_state, schema)


def fit_classifiers(
    df: DataFrame,
    counts: Sequence[str],
    label: str,
    by: Sequence[str],
    penalty: float = 1.0,
    gamma: float = 0.25,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Fit each group independently on all its rows and return one row of MODEL_FIELDS per group.

    The `counts` must be positive. More `landmarks` give a better kernel approximation. `weights`
    has one element per landmark, followed by the intercept. A single-class group always predicts
    that class.
    """
    return _fit(
        _aggregate_point_costs(df, counts, label, by, penalty),
        list(by),
        gamma,
        landmarks,
    )


def with_predictions(
    df: DataFrame, counts: Sequence[str], models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add `prediction` from the group's model, or 0 if it has none. No label column is required."""

    def predict(model, batch):
        if "weights" not in model:
            return {"prediction": 0}
        kernel = _kernel_matrix(
            to_matrix(batch["point"]), np.array(model["landmarks"]), model["gamma"]
        )
        return {"prediction": kernel @ np.array(model["weights"]) > EPSILON}

    features_df = _with_log_features(df, counts)
    passthrough_cols = [name for name in df.columns if name not in by]
    predictions = apply_models(
        features_df,
        Lookup.of(models),
        by,
        predict,
        "prediction int",
        passthrough_cols,
        unmatched=True,
    )
    return predictions.select(*df.columns, "prediction")


def out_of_fold_predictions(
    df: DataFrame,
    counts: Sequence[str],
    label: str,
    by: Sequence[str],
    num_folds: int,
    penalty: float = 1.0,
    gamma: float = 0.25,
    landmarks: int = NUM_LANDMARKS,
) -> DataFrame:
    """Add `prediction` from a model trained only on the other folds of the row's group.

    `df` needs a `fold` column and positive `counts`. More `landmarks` give a better kernel
    approximation. A single-class training set predicts that class, and an empty one predicts 0.
    """
    keys = [*by, "fold"]
    other_folds = array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold"))
    point_costs = _aggregate_point_costs(df, counts, label, keys, penalty)
    models = _fit(
        point_costs.withColumn("fold", explode(other_folds)), keys, gamma, landmarks
    )
    return with_predictions(df, counts, models, keys)
