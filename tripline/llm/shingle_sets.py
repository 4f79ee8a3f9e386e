"""Per-document word shingle sets, sorted by ascending corpus frequency.

Shingles are counted across all documents using truncated hashes. Colliding shingles share a counter,
which can overestimate a frequency but never makes a shared shingle look unique. Pruning shingles
with a count of one, and sets that then cannot reach the threshold, therefore loses no similar pairs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tripline.llm.blocks import (
    Block,
    TokenBlocks,
    restore_request_order,
    get_block_tokens,
)
from tripline.llm.documents import row_key
from tripline.llm.parcels import (
    unique_index_and_inverse,
    checkpoint_and_release_shuffle,
    unpack,
)
from tripline.llm.words import (
    lengths_to_offsets,
    full_window_mask,
    run_starts,
    run_sums,
    splitmix64,
    window_hashes,
)
from tripline.operators.batches import Columns, to_list_array

# Gives a collision rate of about 1 in 250 for a shard of one million shingles.
COUNTER_BITS = 28

_SETS_SCHEMA_TEMPLATE = """key {}, size long, needed long, digest binary, shingles array<long>, home long,
    list_entries double"""


def _distinct_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and per-text counts."""
    tokens, counts = get_block_tokens(block)
    start_mask = full_window_mask(counts, width)
    start_mask[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    hashes = unpack(block["words"])[0].view(np.uint64)[tokens]
    shingles = splitmix64(window_hashes(hashes, counts, width)[start_mask])
    offsets = lengths_to_offsets(np.maximum(counts - width + 1, counts > 0))
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_mask = np.zeros(len(shingles), bool)
    distinct_mask[run_starts(shingles)] = distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], run_sums(distinct_mask, offsets)


def _frequency_levels(asked: list[np.ndarray]) -> list[np.ndarray]:
    """Return floor(log2(total)) for each requested counter, which is 0 for a unique shingle."""
    counter_ids, counts = asked
    inverse = unique_index_and_inverse(counter_ids)[1]
    return [np.log2(np.bincount(inverse, counts)).astype(np.int64)[inverse]]


def _build_set_columns(
    shingles: np.ndarray, sizes: np.ndarray, levels: np.ndarray, threshold_percent: int
) -> Columns:
    offsets = lengths_to_offsets(sizes)
    min_overlap = -(-threshold_percent * sizes // 100)
    shared_counts = run_sums(levels > 0, offsets)
    shared_counts[shared_counts < min_overlap] = 0
    digests = [None] * len(sizes)
    shingle_lists = [shingles[:0]]
    anchor_shingles = np.zeros(len(sizes), np.uint64)
    posting_counts = np.zeros(len(sizes))
    for i in np.flatnonzero(shared_counts):
        doc_slice = slice(offsets[i], offsets[i + 1])
        order = np.argsort(levels[doc_slice], kind="stable")[-shared_counts[i] :]
        prefix_levels = levels[doc_slice][
            order[: shared_counts[i] - min_overlap[i] + 1]
        ]
        shingle_lists.append(shingles[doc_slice][order])
        digests[i] = xxhash.xxh3_128_digest(shingles[doc_slice])
        anchor_shingles[i] = shingle_lists[-1][
            np.searchsorted(prefix_levels, prefix_levels[-1])
        ]
        posting_counts[i] = np.exp2(prefix_levels, dtype=float).sum()
    return {
        "size": sizes,
        "needed": min_overlap,
        "digest": digests,
        "shingles": to_list_array(
            shared_counts, np.concatenate(shingle_lists).view(np.int64)
        ),
        "home": anchor_shingles.view(np.int64),
        "list_entries": posting_counts,
    }


def build_shingle_sets(
    docs: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return each row's `key`, set `size` and overlap `needed` for `threshold_percent` similarity.

    Sets that could have a match also get a `digest` and their non-unique `shingles`. Any match must
    share a shingle from the prefix, which is `shingles` without its last `needed - 1` elements.
    `list_entries` estimates the total length of the prefix's posting lists, and `home` is the first
    prefix shingle with the highest frequency level.
    """
    blocks = TokenBlocks.of(docs, row_key())
    num_shards = blocks.shards()
    columns = ["counts", "words", "tokens"]

    def to_counter_ids(shingles: np.ndarray) -> np.ndarray:
        return (shingles % (num_shards << COUNTER_BITS)).view(np.int64)

    def build_requests(block: Block) -> list[np.ndarray]:
        counter_ids = to_counter_ids(_distinct_shingles(block, width)[0])
        counter_ids, counts = np.unique(counter_ids, return_counts=True)
        return [counter_ids >> COUNTER_BITS, counter_ids, counts]

    def build_block_sets(block: Block, replies: pa.Table) -> Columns:
        shingles, sizes = _distinct_shingles(block, width)
        first_indices, inverse = unique_index_and_inverse(to_counter_ids(shingles))
        counter_ids = to_counter_ids(shingles[first_indices])
        levels = (
            restore_request_order(counter_ids >> COUNTER_BITS, replies)[0]
            if len(replies)
            else counter_ids
        )
        set_columns = _build_set_columns(
            shingles, sizes, levels.astype(np.uint8)[inverse], threshold_percent
        )
        return {"key": block["rows"].values} | set_columns

    replies = blocks.ask(columns, build_requests, _frequency_levels, num_shards)
    schema = _SETS_SCHEMA_TEMPLATE.format(docs.select(row_key()).dtypes[0][1])
    sets = blocks.with_replies(["rows", *columns], replies, build_block_sets, schema)
    return checkpoint_and_release_shuffle(sets.drop("block"))
