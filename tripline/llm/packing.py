"""Sequence packing with limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder 2011).
Sequences are filled one at a time. Each step picks, among the pieces that still fit, the one whose
demand vector has the largest dot product with the remaining capacity, weighted by each limit's
scarcity.

Each input partition is packed independently, in pools with a bounded number of pieces. This avoids
a shuffle at the cost of at most a few partially filled sequences per pool.
"""

from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.llm.documents import text_or_empty
from tripline.llm.token_ids import Encoder, build_rank_tables
from tripline.llm.words import iter_row_slices

SLICE_BYTES = 4 * 1024 * 1024
PIECES_PER_BATCH = 256

PIECES_SCHEMA = """doc_id long, example_id long, start long, length long, loss_tokens long,
    doc_tokens long, ids binary, sequence_id long, offset long"""


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def bin_pack(demands: np.ndarray, limits: SequenceLimits) -> Iterator[list[int]]:
    """Yield each sequence's item indices. `demands` has a row per limit and a column per item."""
    capacity = np.array(limits, float)[:, None]
    relative_demands = demands / capacity
    weighted_demands = (
        relative_demands * relative_demands.mean(axis=1, keepdims=True) / capacity
    )
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining_capacity = np.array(limits, demands.dtype)
        candidates = unassigned
        items = []
        while candidates.any():
            best = int(np.argmax(remaining_capacity @ weighted_demands * candidates))
            items.append(best)
            unassigned[best] = False
            remaining_capacity -= demands[:, best]
            candidates = unassigned & (demands <= remaining_capacity[:, None]).all(
                axis=0
            )
        yield items


def _split_example(
    ids: np.ndarray, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[dict]:
    """Split an example into the fewest pieces (usually one) that each fit in a sequence."""
    start = 0
    while start < len(ids):
        loss_start = max(start, prompt_tokens)
        end = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
        yield {
            "start": start,
            "length": end - start,
            "loss_tokens": max(end - loss_start, 0),
            "doc_tokens": len(ids),
            "ids": ids[start:end].tobytes(),
        }
        start = end


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encode: Encoder,
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[dict]:
    example_ids = count()
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        for rows in (
            batch[row_slice]
            for row_slice in iter_row_slices(
                SLICE_BYTES, batch["prompt"], batch["text"]
            )
        ):
            prompts = encode(rows["prompt"])
            completions = encode(rows["text"])
            for doc_id, prompt, completion in zip(
                rows["doc_id"].to_pylist(), prompts, completions
            ):
                example = {"doc_id": doc_id, "example_id": next(example_ids)}
                for piece in _split_example(
                    np.concatenate([prompt, completion, end_token]), len(prompt), limits
                ):
                    yield example | piece


def _assign_to_sequences(
    pool: list[dict], limits: SequenceLimits, sequence_ids: Iterator[int]
) -> Iterator[dict]:
    demands = np.array(
        [(piece["length"], 1, piece["loss_tokens"]) for piece in pool], np.int32
    )
    for items, sequence_id in zip(
        bin_pack(np.ascontiguousarray(demands.T), limits), sequence_ids
    ):
        offset = 0
        for item in items:
            yield pool[item] | {"sequence_id": sequence_id, "offset": offset}
            offset += pool[item]["length"]


def pack_examples(
    docs: DataFrame,
    tokenizer_json: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 1,
    prompt: str | None = None,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Tokenize rows and pack them into sequences, returning one PIECES_SCHEMA row per piece.

    An example consists of the tokens of the optional `prompt` column, then those of `text`, then
    `end_id`. Prompt tokens are masked from the loss, so only a piece's last `loss_tokens` tokens
    contribute to it. `ids` holds little-endian uint32 token IDs, located at `start` in the example
    and at `offset` in the sequence. Sequence and example IDs are unique but not consecutive.

    Null or empty text contributes only `end_id`. An example is split only if it cannot fit in one
    sequence. Every row is a separate example, including duplicates and rows with null IDs. Ties are
    broken by row hash, so packing is deterministic for a given partitioning. Empty input gives
    empty output, and other columns are ignored.
    """
    if min(*limits, pool_pieces) < 1:
        raise ValueError("limits and pool_pieces must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, build_rank_tables(tokenizer_json))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, Encoder(*tokenizer_broadcast.value), limits, end_id)
        sequence_ids = count()
        while pool := list(islice(pieces, pool_pieces)):
            assigned_pieces = _assign_to_sequences(pool, limits, sequence_ids)
            while rows := list(islice(assigned_pieces, PIECES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    prompt_text = coalesce(prompt, lit("")) if prompt else lit("")
    examples = docs.select(
        "doc_id", prompt_text.alias("prompt"), text_or_empty().alias("text")
    )
    id_offset = shiftleft(spark_partition_id().cast("long"), 32)
    return (
        examples.sortWithinPartitions(xxhash64(*examples.columns))
        .mapInArrow(pack_partition, PIECES_SCHEMA)
        .withColumns(
            {name: id_offset + col(name) for name in ("example_id", "sequence_id")}
        )
    )


def assemble_sequences(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Return a row per sequence with `ids` zero-padded to `sequence_length` and ordered `segments`."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "ids")
    segments = sort_array(collect_list(segment))
    concatenated_ids = aggregate(
        segments["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * sequence_length, lit(b"\0")).alias("ids"),
        transform(segments, lambda piece: piece.dropFields("ids")).alias("segments"),
    )
