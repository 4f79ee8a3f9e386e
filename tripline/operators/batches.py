"""Run NumPy on Arrow batches, for matrix operations that column expressions handle poorly.

Callbacks return their output as a dict of columns. A column is an Arrow array, a list, a NumPy
vector, a NumPy matrix (one array per row) or a scalar repeated for every row.
Nulls are represented as NaN in NumPy.
"""

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, product
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from tripline.operators.lookups import SALT, Lookup
from tripline.runtime import get_parallelism

Batch = pa.RecordBatch | pa.Table
Columns = dict[str, Any]

MERGE_FAN_IN = 64
OPEN_SUMMARIES = 256

# Above this many keys, an unsorted batch may have too few rows per key to process efficiently.
INTERLEAVED_KEYS = 128


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy vector."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return to_vector(column.flatten()).reshape(len(column), -1 if len(column) else 0)


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    """Group `values` by the parallel array `keys`, preserving order within each group."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-np.inf))
    return dict(zip(keys[order[starts]].tolist(), np.split(values[order], starts[1:])))


def _to_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    elif isinstance(values, np.ndarray) and values.ndim == 2:
        flattened = pa.array(values.ravel(), from_pandas=True)
        values = to_list_array(np.full(len(values), values.shape[1]), flattened)
    elif isinstance(values, np.ndarray):
        values = pa.array(values, from_pandas=True)
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = {
        field.name: _to_array(columns[field.name], field.type)
        for field in schema
        if isinstance(
            columns[field.name], (list, np.ndarray, pa.Array, pa.ChunkedArray)
        )
    }
    num_rows = max(map(len, arrays.values()), default=1)
    for field in schema:
        if field.name not in arrays:
            arrays[field.name] = pa.repeat(
                pa.scalar(columns[field.name], field.type), num_rows
            )
    return pa.RecordBatch.from_pydict(arrays, schema)


def batch_to_columns(batch: Batch) -> Columns:
    """Convert a batch to a dict of output columns, to pass them through unchanged."""
    return dict(zip(batch.column_names, batch.columns))


def _output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_ddl: str
) -> StructType:
    fields = [
        *(df.schema[name] for name in passthrough_cols),
        *StructType.fromDDL(extra_ddl),
    ]
    return StructType(fields).toNullable()


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str], min_rows: int = 1
) -> tuple[dict[tuple, pa.RecordBatch], pa.RecordBatch]:
    """Return a sub-batch for each key with at least `min_rows` rows, and the remaining rows."""
    if not keys:
        return {(): batch}, batch[:0]
    indexed = pa.table(
        {name: batch[name] for name in keys} | {"_row": np.arange(len(batch))}
    )
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    is_large = to_vector(pc.list_value_length(groups["_row_list"])) >= min_rows
    rest, groups = pc.list_flatten(
        groups["_row_list"].filter(~is_large)
    ), groups.filter(is_large)
    group_indices = (rows.values for rows in groups["_row_list"])
    sub_batches = (
        batch if len(rows) == len(batch) else batch.take(rows) for rows in group_indices
    )
    key_values = zip(*(groups[name].to_pylist() for name in keys))
    return dict(zip(key_values, sub_batches)), batch.take(rest.combine_chunks())


def numpy_udf(
    func: Callable[..., np.ndarray], result_type: str
) -> Callable[..., Column]:
    """Wrap a function that takes and returns NumPy vectors or matrices as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        inputs = (
            to_matrix(c) if pa.types.is_list(c.type) else to_vector(c) for c in columns
        )
        return _to_array(func(*inputs), arrow_type)

    return arrow_udf(apply, result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each batch of `df` and return the rows it yields."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[Batch]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batch iterator and return the rows it yields."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(batches):
        return (_to_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(apply, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batch], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Apply `func` to each group and return the rows it yields along with the group keys.

    Each group is loaded into memory, so the keys must bound its size. The partition count is
    explicit because Spark sizes partitions by bytes, which is a poor proxy for the work here.
    """

    def apply_to_group(batches):
        return func(pa.Table.from_batches(batches))

    return _stream_groups(df, keys, apply_to_group, schema, num_partitions)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Like `map_groups` for two DataFrames; a side missing the key is passed as an empty table."""
    output_schema = _output_schema(left, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(
        key: tuple[pa.Scalar, ...], left_rows: pa.Table, right_rows: pa.Table
    ) -> pa.Table:
        key_cols = {name: value.as_py() for name, value in zip(keys, key)}
        batches = [
            _to_batch(key_cols | cols, arrow_schema)
            for cols in func(left_rows, right_rows)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    lhs, rhs = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return lhs.cogroup(rhs).applyInArrow(apply, output_schema)


def _stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    output_schema = _output_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key_cols = {name: value.as_py() for name, value in zip(keys, key)}
        yield from (_to_batch(key_cols | cols, arrow_schema) for cols in func(batches))

    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(apply, output_schema)
    )


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[Batch], Any],
    merge: Callable[[Any, Any], Any],
    large_state: bool = False,
) -> Any:
    """Tree-reduce `df` to a single fixed-size summary, or return None if it is empty.

    With `large_state`, summaries are compressed and merged in an extra stage, so the driver
    receives only one regardless of the number of partitions.
    """
    schema = StructType([StructField("_packed", BinaryType())])

    def merge_and_pack(summaries):
        first = next(summaries, None)
        if first is not None:
            blob = pickle.dumps(reduce(merge, summaries, first))
            yield pa.record_batch(
                {"_packed": [zlib.compress(blob, 1) if large_state else blob]}
            )

    def unpack(batches):
        blobs = (item.as_buffer() for batch in batches for item in batch[0])
        return map(pickle.loads, map(zlib.decompress, blobs) if large_state else blobs)

    partials = df.mapInArrow(
        lambda batches: merge_and_pack(map(summarise, batches)), schema
    )
    num_partitions = partials.rdd.getNumPartitions()
    while num_partitions > (1 if large_state else MERGE_FAN_IN):
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            lambda b: merge_and_pack(unpack(b)), schema
        )
    summaries = list(unpack(partials.toArrow().to_batches()))
    return reduce(merge, summaries) if summaries else None


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    summarise: Callable[[Batch], Any],
    merge: Callable[[Any, Any], Any],
    finalise: Callable[[Any], Iterable[Columns]],
    schema: str,
    min_rows: int = 64,
) -> DataFrame:
    """Aggregate groups of any size, using a fixed-size NumPy summary as the aggregation state.

    Groups with at least `min_rows` rows in a batch are pre-aggregated before the shuffle. Other
    rows are shuffled as is, since they are smaller than their summaries would be. `finalise`
    converts a group's merged summary to output rows.
    """
    partial_schema = _output_schema(df, df.columns, "_packed binary")
    arrow_schema = to_arrow_schema(partial_schema)
    null_cols = dict.fromkeys(partial_schema.names)

    def flush(buffer):
        while buffer:
            key, summary = buffer.popitem()
            columns = (
                null_cols | dict(zip(keys, key)) | {"_packed": pickle.dumps(summary)}
            )
            yield _to_batch(columns, arrow_schema)

    def summarise_partition(batches):
        buffer = {}
        for batch in batches:
            groups, remaining = _split_by_key(batch, keys, min_rows)
            yield _to_batch(null_cols | batch_to_columns(remaining), arrow_schema)
            for key, rows in groups.items():
                summary = summarise(rows)
                buffer[key] = merge(buffer[key], summary) if key in buffer else summary
                if len(buffer) > OPEN_SUMMARIES:
                    yield from flush(buffer)
        yield from flush(buffer)

    def iter_summaries(batches):
        for batch in batches:
            if batch["_packed"].null_count:
                yield summarise(batch.filter(batch["_packed"].is_null()))
            yield from (
                pickle.loads(item.as_py()) for item in batch["_packed"].drop_null()
            )

    partials = df.mapInArrow(summarise_partition, partial_schema)
    return _finalise_groups(
        partials, keys, lambda b: reduce(merge, iter_summaries(b)), finalise, schema
    )


def _finalise_groups(
    partials: DataFrame,
    keys: Sequence[str],
    merge_partials: Callable[[Iterator[pa.RecordBatch]], Any],
    finalise: Callable[[Any], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    def merge_and_pack(batches):
        yield {"_packed": pickle.dumps(merge_partials(batches))}

    parallelism = get_parallelism(partials.sparkSession)
    if parallelism > MERGE_FAN_IN:
        salted_df = partials.withColumn("_lane", spark_partition_id() % parallelism)
        partials = _stream_groups(
            salted_df, [*keys, "_lane"], merge_and_pack, "_packed binary", parallelism
        )
    return _stream_groups(
        partials, keys, lambda b: finalise(merge_partials(b)), schema, parallelism
    )


def apply_models(
    df: DataFrame,
    models: Lookup,
    keys: Sequence[str],
    func: Callable[[dict, Batch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    unmatched: bool = False,
) -> DataFrame:
    """Call `func(model, batch)` on each key's rows, where `model` is the matching `models` row.

    The result has the keys, the `keep` columns and the `schema` columns. Rows without a model are
    dropped or, if `unmatched` is set, given a model containing only their keys. Small model tables
    are broadcast. Otherwise both sides are shuffled, with skewed keys salted to bound group size.
    """

    def apply(pairs):
        for model, batch in pairs:
            copied = {name: model[name] for name in keys} | {
                name: batch[name] for name in keep
            }
            yield copied | func(model, batch)

    output_schema = _output_schema(df, [*keys, *keep], schema)
    return _map_with_models(df, models, keys, apply, output_schema, unmatched)


def reduce_with_models(
    df: DataFrame,
    models: Lookup,
    keys: Sequence[str],
    summarise: Callable[[dict, Batch], Any],
    merge: Callable[[Any, Any], Any],
    finalise: Callable[[Any], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `reduce_groups`, but `summarise` also receives the key's row of `models`.

    Each task merges a key's summaries incrementally, so memory does not grow with the row count.
    """

    def flush(buffer):
        while buffer:
            key, summary = buffer.popitem()
            yield dict(zip(keys, key)) | {"_packed": pickle.dumps(summary)}

    def summarise_pairs(pairs):
        buffer = {}
        for model, batch in pairs:
            key = tuple(model[name] for name in keys)
            summary = summarise(model, batch)
            buffer[key] = merge(buffer[key], summary) if key in buffer else summary
            if len(buffer) > OPEN_SUMMARIES:
                yield from flush(buffer)
        yield from flush(buffer)

    def merge_partials(batches):
        blobs = (item.as_buffer() for batch in batches for item in batch["_packed"])
        return reduce(merge, map(pickle.loads, blobs))

    partial_schema = _output_schema(df, keys, "_packed binary")
    partials = _map_with_models(
        df, models, keys, summarise_pairs, partial_schema, unmatched=False
    )
    return _finalise_groups(partials, keys, merge_partials, finalise, schema)


def _map_with_models(
    df: DataFrame,
    models: Lookup,
    keys: Sequence[str],
    func: Callable[[Iterator[tuple[dict, Batch]]], Iterable[Columns]],
    output_schema: StructType,
    unmatched: bool,
) -> DataFrame:
    """Apply `func` to iterators of (model, batch) pairs and return the rows it yields."""
    arrow_schema = to_arrow_schema(output_schema)

    def apply(pairs):
        return (_to_batch(columns, arrow_schema) for columns in func(pairs))

    def get_fallback(key):
        return [dict(zip(keys, key))] if unmatched else []

    def apply_to_cogroup(key, group, model_table):
        key_models = model_table.to_pylist() or get_fallback(
            value.as_py() for value in key
        )
        batches = [batch for batch in group.to_batches() if len(batch)]
        return pa.Table.from_batches(apply(product(key_models, batches)), arrow_schema)

    if keys and not models.small:
        row_groups, model_groups = (
            side.groupBy(*keys, SALT) for side in models.salted(df, keys)
        )
        return row_groups.cogroup(model_groups).applyInArrow(
            apply_to_cogroup, output_schema
        )

    broadcast_models = models.shared_rows

    def pair_with_models(batches):
        by_key = {
            tuple(model[name] for name in keys): [model]
            for model in broadcast_models.value
        }
        for batch in batches:
            for key, group in _split_by_key(batch, keys)[0].items():
                yield from (
                    (model, group) for model in by_key.get(key) or get_fallback(key)
                )

    if len(broadcast_models.value) > INTERLEAVED_KEYS:
        df = df.sortWithinPartitions(*keys)
    return df.mapInArrow(
        lambda batches: apply(pair_with_models(batches)), output_schema
    )
