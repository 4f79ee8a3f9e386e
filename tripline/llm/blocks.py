"""Encode a corpus as blocks of hashed words and look up their keys in sharded tables.

Each block requests only its distinct keys, so even a hot key that makes up a third of the corpus
is sent to its shard once per block. Responses preserve request order, so they can omit the keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tripline.llm.documents import text_or_empty
from tripline.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRoute,
    dense_ranks,
    pack,
    stable_argsort,
    unpack,
    unpack_all,
)
from tripline.llm.words import Words, iter_row_slices
from tripline.operators.batches import (
    Batch,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    to_list_array,
    to_vector,
)
from tripline.runtime import (
    get_parallelism,
    materialize_with_metrics,
    compute_task_count,
)

BLOCK_BYTES = 8 * 1024 * 1024
RECORDS_PER_SHARD = 1_000_000

# Sentinel hash for the end-of-document token.
END_TOKEN = 0

Block = dict[str, pa.Scalar]


def iter_blocks(batch: Batch) -> Iterator[Block]:
    """Iterate over the rows of a batch as dicts keyed by column name."""
    return (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def get_block_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's tokens and its per-document token counts."""
    return unpack(block["tokens"])[0], to_vector(block["counts"].values)


def _build_block(batch: pa.RecordBatch, ended: bool) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    hashes = words.hashes().view(np.int64)
    if ended:
        hashes = np.insert(hashes, np.cumsum(words.counts), END_TOKEN)
    vocab, token_ids = dense_ranks(hashes)
    frequency_order = np.argsort(-np.bincount(token_ids), kind="stable")
    return {
        "rows": to_list_array([len(batch)], batch["row"]),
        "counts": to_list_array([len(batch)], words.counts + ended),
        "words": [pack(vocab[None, frequency_order], slow_fields=1)],
        "tokens": [pack(np.argsort(frequency_order)[None, token_ids])],
        "size": len(hashes),
    }


@dataclass(frozen=True)
class TokenBlocks:
    """A tokenized, ASCII-lowercased corpus with about BLOCK_BYTES of whole documents per row.

    Each row of `table` has a `block` id, per-document metadata (`rows`) and token `counts`, its
    distinct word hashes (`words`), and `tokens` as indices into `words`. The `tokens` attribute
    is the total token count.
    """

    table: DataFrame
    tokens: int

    @classmethod
    def of(cls, docs: DataFrame, metadata: Column, ended: bool = False) -> Self:
        """Build and checkpoint blocks in one scan. `ended` appends END_TOKEN to each document."""
        texts = docs.select(metadata.alias("row"), text_or_empty().alias("text"))
        schema = f"""rows array<{texts.dtypes[0][1]}>, counts array<long>, words binary,
            tokens binary, size long"""

        def split_into_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
            return (
                _build_block(batch[rows], ended)
                for rows in iter_row_slices(BLOCK_BYTES, batch["text"])
            )

        blocks = map_batches(texts, split_into_blocks, schema)
        blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
        return cls(*materialize_with_metrics(blocks_with_ids, col("size")))

    def shards(self, fraction: float = 1.0) -> int:
        """Return the number of shards needed if `fraction` of the tokens each produce a record."""
        return compute_task_count(
            self.table.sparkSession, fraction * self.tokens, RECORDS_PER_SHARD
        )

    def map(
        self, columns: Sequence[str], func: Callable[[Block], Columns], schema: str
    ) -> DataFrame:
        """Apply `func` to the given columns of each block and return the resulting rows."""
        selected = self.table.select("block", *columns)
        return map_batches(
            selected, lambda batch: map(func, iter_blocks(batch)), schema
        )

    def ask(
        self,
        columns: Sequence[str],
        build_requests: Callable[[Block], Sequence[np.ndarray]],
        handler: Callable[..., Iterable[np.ndarray]],
        num_shards: int,
        table: DataFrame | None = None,
    ) -> DataFrame:
        """Send each block's lookup requests to their shards and return the responses.

        `build_requests` returns a block's target shard ids followed by the request fields. Each
        shard calls `handler` with the fields of all its requests and, if `table` is given, the rows
        whose `target` column matches the shard. `handler` returns the response fields.
        """
        request_route = ShuffleRoute(num_shards, slow_fields=4)
        response_route = ShuffleRoute(self.shards(), slow_fields=2)

        def pack_requests(block: Block) -> Columns:
            shard_ids, *fields = build_requests(block)
            return request_route.parcels(shard_ids, block["block"].as_py(), *fields)

        def respond(payloads: pa.Table, *shard_rows: pa.Table) -> Iterator[Columns]:
            if len(payloads):
                shard_ids, block_ids, *fields = unpack_all(payloads)
                responses = response_route.parcels(
                    block_ids, shard_ids, *handler(fields, *shard_rows)
                )
                yield {"home": responses["target"], "parcel": responses["parcel"]}

        requests = request_route.deliver(
            self.map(columns, pack_requests, PARCEL_SCHEMA)
        )
        schema = "home long, parcel binary"
        if table is None:
            responses = map_groups(
                requests, ["target"], respond, schema, self.tasks(num_shards)
            )
        else:
            responses = map_cogroups(
                requests, table, ["target"], respond, schema, self.tasks(num_shards)
            )
        return response_route.deliver(
            responses.select(col("home").alias("target"), "parcel")
        )

    def with_replies(
        self,
        columns: Sequence[str],
        responses: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its responses, returning the rows with a `block` id."""

        def process_cogroup(blocks: pa.Table, payloads: pa.Table) -> Iterator[Columns]:
            return (func(block, payloads) for block in iter_blocks(blocks))

        inputs = self.table.select("block", *columns), responses.withColumnRenamed(
            "target", "block"
        )
        return map_cogroups(
            *inputs, ["block"], process_cogroup, schema, self.tasks(self.shards())
        )

    def tasks(self, num_groups: int) -> int:
        """Return a task count that targets several groups per task, so few tasks are empty."""
        return max(get_parallelism(self.table.sparkSession), math.ceil(num_groups / 3))


def restore_request_order(shard_ids: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return one block's response fields in request order, given each request's shard id."""
    records = unpack_all(responses)
    indices = np.empty(len(shard_ids), np.int64)
    indices[stable_argsort(shard_ids)] = stable_argsort(records[1])
    return records[2:].take(indices, axis=1)


def lookup_values(
    keys: np.ndarray, table_keys: np.ndarray, values: np.ndarray, default
) -> np.ndarray:
    """Look up each key in `table_keys` and return its value, or `default` if it is absent."""
    indices = pc.index_in(pa.array(keys), pa.array(table_keys)).fill_null(len(values))
    return np.append(values, [default], axis=0)[to_vector(indices)]
