"""Batched shuffling of word-level records, with thousands of records per Spark row.

Using one row per word would take several times the corpus size and dominate job runtime. Instead,
a task sends each target one compressed batch, called a parcel: an int64 matrix with one row per
field and one column per record.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from tripline.llm.documents import text_or_empty
from tripline.llm.words import (
    SLICE_BYTES,
    text_indices,
    run_starts,
    splitmix64,
    iter_row_slices,
)
from tripline.operators.batches import Columns, map_groups, to_vector
from tripline.runtime import get_parallelism, materialize

PARCEL_SCHEMA = "target long, parcel binary"

FAN_OUT = 512
FAN_IN = 64
COUNTERS_PER_CHUNK = 8192


def pack(records: np.ndarray, slow_fields: int = 0) -> bytes:
    """Compress records by byte plane, XOR delta-encoding the first `slow_fields` fields."""
    encoded = np.array(records, np.int64, order="C")
    base_values = records[:slow_fields, :1]
    encoded[:slow_fields] ^= np.hstack([base_values, records[:slow_fields, :-1]])
    plane_mask = np.bitwise_or.reduce(encoded, axis=1).view(np.uint8).reshape(-1, 8) > 0
    # Omit all-zero planes except the first, which is needed to recover the record count.
    plane_mask[0, 0] = True
    planes = (
        encoded.view(np.uint8).reshape(*encoded.shape, 8).transpose(0, 2, 1)[plane_mask]
    )
    payload = b"".join(part.tobytes() for part in (plane_mask, base_values, planes))
    return bytes([len(encoded), base_values.size]) + zstandard.compress(payload, 1)


def unpack(parcel: pa.Scalar) -> np.ndarray:
    """Decode a parcel produced by `pack` into its original records."""
    packed = parcel.as_buffer()
    num_fields, slow_fields = packed[:2].to_pybytes()
    payload = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8)
    plane_mask, base_values, planes = np.split(
        payload, [8 * num_fields, 8 * (num_fields + slow_fields)]
    )
    planes = planes.reshape(plane_mask.sum(), -1)
    records = np.zeros((num_fields, planes.shape[1]), np.int64)
    for plane_index, plane in zip(np.flatnonzero(plane_mask).tolist(), planes):
        records.view(np.uint8)[plane_index // 8, plane_index % 8 :: 8] = plane
    records[:slow_fields, :1] = base_values.view(np.int64)[:, None]
    np.bitwise_xor.accumulate(records[:slow_fields], axis=1, out=records[:slow_fields])
    return records


def unpack_all(parcels: pa.Table) -> np.ndarray:
    """Unpack one or more parcels and concatenate their records."""
    return np.hstack([unpack(parcel) for parcel in parcels["parcel"]])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices, with a fast path when key and index fit in one int64."""
    index_bits = len(keys).bit_length()
    if keys.view(np.uint64).max(initial=0) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    indexed_keys = keys << index_bits
    indexed_keys |= np.arange(len(keys))
    indexed_keys.sort()
    return np.bitwise_and(indexed_keys, 2**index_bits - 1, out=indexed_keys)


def unique_index_and_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first index, in ascending key order, and the inverse indices."""
    order = stable_argsort(keys)
    starts = run_starts(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = text_indices(np.diff(starts, append=len(keys)))
    return order[starts], inverse


def dense_ranks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and zero-based dense ranks of low-cardinality hashes."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct, ranks = np.unique(to_vector(encoded.dictionary), return_inverse=True)
    return distinct, ranks[to_vector(encoded.indices)]


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records to approximately `targets` groups, keyed by their first field.

    With more than FAN_OUT targets, a direct shuffle would degrade to single-record parcels. To
    avoid this, each factor of FAN_OUT adds a shuffle stage that repacks the parcels. Records sent
    to the same target in one call stay contiguous and in order.
    """

    targets: int
    slow_fields: int

    def parcels(self, *fields: np.ndarray | int, hop: int = 1) -> Columns:
        """Pack records into PARCEL_SCHEMA rows. A scalar is treated as a constant field."""
        records = np.stack(np.broadcast_arrays(*fields), dtype=np.int64)
        num_buckets = FAN_OUT**hop
        is_final_hop = num_buckets >= self.targets
        shuffle_keys = (
            records[0]
            if is_final_hop
            else (splitmix64(records[0]) % num_buckets).view(np.int64)
        )
        order = stable_argsort(shuffle_keys)
        starts = run_starts(shuffle_keys[order])
        group_indices = np.split(order, starts)[1:]
        return {
            "target": shuffle_keys[order[starts]],
            "parcel": [
                pack(records.take(indices, axis=1), self.slow_fields)
                for indices in group_indices
            ],
        }

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Run intermediate shuffles until every parcel is keyed by its final target."""
        hop = 1
        while FAN_OUT**hop < self.targets:
            # A retried task may pack records in a different order, so never key on the payload.
            salt = spark_partition_id() % math.ceil(self.targets / FAN_OUT**hop)
            salted = parcels.select(
                col("target").alias("stop"), salt.alias("lane"), "parcel"
            )
            hop += 1
            repack = partial(self._relay, hop)
            parcels = map_groups(
                salted, ["stop", "lane"], repack, PARCEL_SCHEMA, self.targets
            )
        return parcels.select("target", "parcel")

    def _relay(self, hop: int, parcels: pa.Table) -> Iterator[Columns]:
        yield self.parcels(*unpack_all(parcels), hop=hop)


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and clean up its upstream shuffle files."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def aggregate_text_counters(
    docs: DataFrame,
    update: Callable[[pa.Array, np.ndarray], None],
    num_counters: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Aggregate a fixed-size counter array over all texts.

    `update(texts, counters)` increments the counters in place. Each partition's counters are split
    into chunks and summed by tree aggregation, FAN_IN partitions at a time.
    """
    num_chunks = math.ceil(num_counters / COUNTERS_PER_CHUNK)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((num_chunks, 1, COUNTERS_PER_CHUNK), np.int64)
        for batch in batches:
            for row_slice in iter_row_slices(slice_bytes, batch["text"]):
                update(batch["text"][row_slice], counters.reshape(-1)[:num_counters])
        if counters.any():
            yield pa.record_batch(
                {"target": np.arange(num_chunks), "parcel": list(map(pack, counters))}
            )

    def sum_chunks(chunks: pa.Table) -> Iterator[Columns]:
        yield {"parcel": pack(sum(map(unpack, chunks["parcel"])))}

    partials = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, PARCEL_SCHEMA
    )
    num_groups = partials.rdd.getNumPartitions()
    min_tasks = min(num_chunks, get_parallelism(docs.sparkSession))
    partials = partials.withColumn("group", spark_partition_id())
    while num_groups > 1:
        num_groups = math.ceil(num_groups / FAN_IN)
        regrouped = partials.withColumn("group", floor(col("group") / FAN_IN))
        num_tasks = max(num_groups, min_tasks)
        partials = map_groups(
            regrouped, ["target", "group"], sum_chunks, "parcel binary", num_tasks
        )
    summed = partials.toArrow()
    totals = np.zeros((num_chunks, COUNTERS_PER_CHUNK), np.int64)
    for chunk_index, parcel in zip(summed["target"].to_pylist(), summed["parcel"]):
        totals[chunk_index] = unpack(parcel)
    return totals.reshape(-1)[:num_counters]
