"""Fit ARMA models to many time series from summaries whose size is independent of series length.

The first pass aggregates each series into lagged products, which give the Hannan-Rissanen (1982)
estimates for every order. The second pass computes each candidate's exact residuals. Within a
chunk these are linear in the residuals just before it, so chunks are summarised independently and
then combined in order.

A series consists of rows of (key columns, `block`, `value`), with blocks indexed from 0.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    stddev_samp,
    struct,
)

from tripline.operators.batches import (
    Batch,
    Columns,
    apply_models,
    batch_to_columns,
    map_batches,
    map_groups,
    reduce_groups,
    to_vector,
)
from tripline.operators.lookups import Lookup, lookup_join
from tripline.operators.moments import CONSTANT_TOLERANCE
from tripline.operators.series import overlapping_chunks
from tripline.runtime import get_parallelism, materialize

MAX_ORDER = 5

# Number of lags the estimates need for a series of up to 10 ** 19 blocks.
LAGS = 190 + MAX_ORDER + 1

_MODEL_SCHEMA = """
    ar array<double>, ma array<double>, sigma2 double, aic double, aicc double, ahead array<double>
"""


def describe_series(series_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute `blocks`, `mean`, sample `deviation`, and `varies`/`complete` flags per series."""
    value_range = F.max("value") - F.min("value")
    return series_df.groupBy(*key_cols).agg(
        count("*").alias("blocks"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("deviation"),
        (value_range > CONSTANT_TOLERANCE * F.abs(avg("value"))).alias("varies"),
        (count("value") == count("*")).alias("complete"),
    )


def _split_into_chunks(
    series_df: DataFrame, stats_df: DataFrame, key_cols: Sequence[str], lags: int
) -> DataFrame:
    """Split each series into overlapping chunks of mean-centred `values`.

    The first `borrowed` values precede the chunk. Missing and pre-sample values are treated as 0.
    """
    group_cols = [*key_cols, "blocks", "mean"]
    centred_df = lookup_join(
        series_df, stats_df.select(group_cols), key_cols
    ).withColumn("value", coalesce(col("value") - col("mean"), lit(0.0)))
    values = sort_array(collect_list(struct("block", "value")))["value"]
    grouped = overlapping_chunks(centred_df, "block", lags - 1, 0).groupBy(
        *group_cols, "chunk"
    )
    chunks = grouped.agg(
        values.alias("values"), count_if(~col("own")).alias("borrowed")
    )
    return chunks.filter(col("borrowed") < F.size("values"))


def _aggregate_lagged_products(
    chunks: DataFrame,
    key_cols: Sequence[str],
    lags: int,
    finalise_fn: Callable[[int, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Sum each series' products at lags 0 .. lags - 1 and apply `finalise_fn(blocks, products)`."""

    def sum_lagged_products(batch):
        products = np.zeros(lags)
        for list_scalar, overlap in zip(batch["values"], batch["borrowed"].to_pylist()):
            values = to_vector(list_scalar.values)
            products += np.correlate(
                np.pad(values[overlap:], (overlap, lags - 1)), values
            )
        return batch["blocks"][0].as_py(), products

    return reduce_groups(
        chunks,
        [*key_cols, "blocks", "mean"],
        sum_lagged_products,
        lambda left, right: (left[0], left[1] + right[1]),
        lambda merged: finalise_fn(*merged),
        schema,
        min_rows=1,
    )


def _toeplitz(products: np.ndarray, size: int) -> np.ndarray:
    indices = np.arange(size)
    return products[np.abs(indices[:, None] - indices)]


def _yule_walker(products: np.ndarray, order: int) -> np.ndarray:
    return np.linalg.lstsq(_toeplitz(products, order), products[1 : order + 1])[0]


def evaluate_ar_orders(
    series_df: DataFrame, stats_df: DataFrame, key_cols: Sequence[str], max_order: int
) -> DataFrame:
    """Compute the Yule-Walker `sigma2` and `aic` per `ar_order` and flag the `best` order.

    Only the non-constant series in `stats_df` are evaluated.
    """

    def score_orders(blocks, products):
        orders = np.arange(1, min(max_order, blocks - 1) + 1)
        explained = [
            _yule_walker(products, order) @ products[1 : order + 1] for order in orders
        ]
        sigma2 = (products[0] - np.array(explained)) / blocks
        aic = blocks * np.log(2 * np.pi * sigma2) + blocks + 2 * (orders + 2)
        yield {
            "ar_order": orders,
            "sigma2": sigma2,
            "aic": aic,
            "best": orders == aic.argmin() + 1,
        }

    schema = "ar_order int, sigma2 double, aic double, best boolean"
    chunks = _split_into_chunks(
        series_df, stats_df.filter("varies"), key_cols, max_order + 1
    )
    return _aggregate_lagged_products(
        chunks, key_cols, max_order + 1, score_orders, schema
    )


def _estimates(
    blocks: int, products: np.ndarray, orders: list[tuple[int, int]]
) -> np.ndarray:
    """Estimate the zero-padded AR and MA coefficients for each (p, q).

    Each value is regressed on lagged values and on the residuals of a long autoregression. Both
    are linear filters of the series, so their cross products follow from its lagged products.
    """
    long_order = min(
        max(2 * MAX_ORDER, int(10 * math.log10(blocks))), max(blocks // 2, 1)
    )
    filters = np.eye(2 * MAX_ORDER + 1, long_order + MAX_ORDER + 1)
    filters[MAX_ORDER + 1 :] = 0.0
    whitening_filter = np.append(1.0, -_yule_walker(products, long_order))
    for lag in range(1, MAX_ORDER + 1):
        filters[MAX_ORDER + lag, lag : lag + long_order + 1] = whitening_filter
    gram = filters @ _toeplitz(products, filters.shape[1]) @ filters.T
    coefficients = np.zeros((len(orders), 2 * MAX_ORDER))
    for row, (p, q) in zip(coefficients, orders):
        terms = np.r_[1 : p + 1, MAX_ORDER + 1 : MAX_ORDER + q + 1]
        row[terms - 1] = np.linalg.lstsq(gram[np.ix_(terms, terms)], gram[terms, 0])[0]
    return coefficients.reshape(len(orders), 2, MAX_ORDER)


def _transition_matrices(ar: np.ndarray) -> np.ndarray:
    """Build companion matrices that advance the state (latest values, newest first) one step."""
    matrices = np.tile(np.eye(MAX_ORDER, k=-1), (*ar.shape[:-1], 1, 1))
    matrices[..., 0, :] = ar
    return matrices


def _candidate_models(blocks: int, products: np.ndarray) -> Iterator[Columns]:
    """Yield orders and coefficients of the stationary, invertible models, mean-only model first."""
    order_grid = product(range(MAX_ORDER + 1), repeat=2)
    orders = [(p, q) for p, q in order_grid if p + q + 2 < blocks - 1] or [(0, 0)]
    ar, ma = _estimates(blocks, products, orders).transpose(1, 0, 2)
    stable = (
        np.abs(np.linalg.eigvals(_transition_matrices(np.stack([ar, -ma])))).max(
            axis=(0, 2)
        )
        < 1 - 1e-9
    )
    yield {
        "candidates": pickle.dumps((np.array(orders)[stable], ar[stable], ma[stable]))
    }


def _chunk_error_matrices(
    values: np.ndarray, overlap: int, ar: np.ndarray, ma: np.ndarray
) -> np.ndarray:
    """Return the quadratic form of a chunk's residual sum of squares, and its state transition.

    Both matrices act on a state of the residuals before the chunk, newest first, followed by a 1.
    """
    ar_residuals = np.convolve(values, np.append(1, -ar))[overlap : len(values)]
    impulse_response = np.eye(1, MAX_ORDER)
    power = _transition_matrices(-ma)
    while len(impulse_response) <= len(ar_residuals):
        impulse_response = np.vstack([impulse_response, impulse_response @ power])
        power = power @ power
    fft_size = 2 * len(impulse_response)
    zero_state_response = np.fft.irfft(
        np.fft.rfft(ar_residuals, fft_size)
        * np.fft.rfft(impulse_response[:, 0], fft_size)
    )[: len(ar_residuals)]
    residuals = np.column_stack(
        [impulse_response[1 : len(ar_residuals) + 1], zero_state_response]
    )
    identity = np.eye(MAX_ORDER + 1)
    last_residuals = np.vstack([residuals[: -MAX_ORDER - 1 : -1], identity])[:MAX_ORDER]
    return np.stack(
        [residuals.T @ residuals, np.vstack([last_residuals, identity[-1]])]
    )


def _summarise_chunks(batch: Batch) -> Iterator[Columns]:
    def summarise_chunk(list_scalar, overlap, pickled):
        values, (orders, ar, ma) = to_vector(list_scalar.values), pickle.loads(
            pickled.as_buffer()
        )
        error_matrices = np.array(
            [
                _chunk_error_matrices(values, overlap.as_py(), *coefs)
                for coefs in zip(ar, ma)
            ]
        )
        return pickle.dumps(
            (
                orders,
                ar,
                ma,
                np.pad(values, (MAX_ORDER, 0))[-MAX_ORDER:],
                error_matrices,
            )
        )

    summaries = list(
        map(summarise_chunk, batch["values"], batch["borrowed"], batch["candidates"])
    )
    yield batch_to_columns(batch) | {"summary": summaries}


def fit_arma(
    series_df: DataFrame,
    stats_df: DataFrame,
    key_cols: Sequence[str],
    criterion: str = "aicc",
) -> DataFrame:
    """Fit the stationary ARMA model with the lowest `aic` or `aicc` to each series in `stats_df`.

    Each row has the `mean`, the `ar` and `ma` coefficients (lag 1 first), the mean squared error
    `sigma2`, both criteria, and `ahead`: the initial forecasts as deviations from the mean. A
    series that is constant or too short falls back to the mean-only model.
    """
    if criterion not in ("aic", "aicc"):
        raise ValueError(f"the criterion is 'aic' or 'aicc', not {criterion!r}")
    chunks = materialize(
        _split_into_chunks(
            series_df, stats_df.filter(col("mean").isNotNull()), key_cols, LAGS
        )
    )
    candidates_df = _aggregate_lagged_products(
        chunks, key_cols, LAGS, _candidate_models, "candidates binary"
    )
    group_cols = [*key_cols, "blocks", "mean"]
    num_partitions = get_parallelism(series_df.sparkSession)
    # Each row now covers tens of thousands of blocks, so key skew is not a concern in this join.
    joined_df = chunks.join(candidates_df, group_cols).repartition(
        num_partitions, *key_cols, "chunk"
    )
    schema = f"{chunks.select(*group_cols, 'chunk').schema.toDDL()}, summary binary"
    summaries_df = map_batches(joined_df, _summarise_chunks, schema)
    return map_groups(
        summaries_df,
        group_cols,
        partial(_select_best_model, criterion),
        _MODEL_SCHEMA,
        num_partitions,
    )


def _select_best_model(criterion: str, chunks: Batch) -> Iterator[Columns]:
    blocks = chunks["blocks"][0].as_py()
    rss = 0
    state = np.eye(MAX_ORDER + 1)[:, -1:]
    for pickled in chunks.sort_by("chunk")["summary"]:
        orders, ar, ma, last_values, error_matrices = pickle.loads(pickled.as_buffer())
        rss += (state * (error_matrices[:, 0] @ state)).sum(axis=(1, 2))
        state = error_matrices[:, 1] @ state
    rss = np.where(rss > CONSTANT_TOLERANCE * rss[0], rss, np.nan)
    num_params = np.sum(orders, axis=1) + 2
    deviance = blocks * np.log(rss / blocks)
    dof = np.where(num_params < blocks - 1, blocks - num_params - 1, np.nan)
    scores = {
        "aic": deviance + 2 * num_params,
        "aicc": deviance + 2 * num_params * blocks / dof,
    }
    best = np.nan_to_num(scores[criterion], nan=np.inf).argmin()
    p, q = orders[best]
    yield {name: score[[best]] for name, score in scores.items()} | {
        "ar": [ar[best, :p]],
        "ma": [ma[best, :q]],
        "sigma2": np.nan_to_num(rss[[best]]) / blocks,
        "ahead": [
            _initial_forecasts(ar[best], ma[best], last_values, state[best, -2::-1, 0])
        ],
    }


def _initial_forecasts(
    ar: np.ndarray, ma: np.ndarray, values: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Forecast the next MAX_ORDER values.

    MA terms vanish beyond this horizon, so later forecasts follow from these values alone.
    """
    for _ in range(MAX_ORDER):
        values = np.append(values[1:], ar @ values[::-1] + ma @ residuals[::-1])
        residuals = np.append(residuals[1:], 0.0)
    return values


def _forecast_at_steps(model: dict, steps: np.ndarray) -> np.ndarray:
    """Compute mean forecasts `steps` + 1 blocks ahead using powers of the transition matrix."""
    power = _transition_matrices(
        np.pad(np.array(model["ar"], float), (0, MAX_ORDER - len(model["ar"])))
    )
    states = np.tile(model["ahead"][::-1], (len(steps), 1))
    for bit in range(int(steps.max(initial=0)).bit_length()):
        is_bit_set = steps >> bit & 1 == 1
        states[is_bit_set] = states[is_bit_set] @ power.T
        power = power @ power
    return model["mean"] + states[:, -1]


def with_forecast(
    df: DataFrame, models_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the `forecast` for each row's `block`, where block 0 is the first after training.

    Later observations are not fed back, so the forecast decays to the mean. Series without a
    model are dropped.
    """

    def forecast_batch(model, batch):
        return {"forecast": _forecast_at_steps(model, to_vector(batch["block"]))}

    model_lookup = Lookup.of(models_df.select(*key_cols, "mean", "ar", "ahead"))
    non_key_cols = [name for name in df.columns if name not in key_cols]
    return apply_models(
        df, model_lookup, key_cols, forecast_batch, "forecast double", non_key_cols
    )


def with_forecast_list(models_df: DataFrame, horizon_col: str) -> DataFrame:
    """Add a `forecast` array to each fitted model, with its length given by `horizon_col`."""

    def forecast_batch(batch):
        forecasts = [
            _forecast_at_steps(model, np.arange(model[horizon_col]))
            for model in batch.to_pylist()
        ]
        yield batch_to_columns(batch) | {"forecast": forecasts}

    return map_batches(
        models_df, forecast_batch, f"{models_df.schema.toDDL()}, forecast array<double>"
    )
