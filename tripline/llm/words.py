"""Vectorised word splitting and hashing that operates directly on Arrow buffers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.operators.batches import Columns, to_vector

SLICE_BYTES = 1024 * 1024
LONG_WORD_BYTES = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

TextBatchFunction = Callable[[pa.Array], Columns]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.view(np.uint64) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def iter_row_slices(slice_bytes: int, *columns: pa.Array) -> Iterator[slice]:
    """Yield balanced row slices with about `slice_bytes` of text each, to bound memory usage."""
    offsets = lengths_to_offsets(
        sum(to_vector(pc.binary_length(texts)) + 1 for texts in columns)
    )
    split_points = np.linspace(
        0, offsets[-1], max(round(offsets[-1] / slice_bytes), 1) + 1
    )
    yield from (
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )
    # Arrow's allocator would otherwise hold its peak memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_text_udf(
    make_batch_fn: Callable[[], TextBatchFunction],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps a text column to a struct described by `schema_ddl`.

    Each task calls `make_batch_fn` once and applies the returned function to slices of its texts.
    Nulls are treated as empty strings.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            texts = batch.fill_null("")
            for row_slice in iter_row_slices(slice_bytes, texts):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(texts[row_slice]), arrow_schema
                ).to_struct_array()

    return arrow_udf(process_text_batches, schema)


@dataclass(frozen=True)
class Words:
    """Words as byte spans (`starts`, `sizes`) in `data`, with `counts` words per text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. Texts must be non-null."""
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        data, offsets = text_bytes(pc.binary_join_element_wise(empty, texts, space))
        data = np.append(data, np.full(8, ord(" "), np.uint8))
        is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = edges[::2] + 1
        return cls(
            data,
            starts,
            edges[1::2] - edges[::2],
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = self.sizes.view(np.uint64) * _HASH_MULTIPLIER
        active = slice(None)
        for offset in range(0, LONG_WORD_BYTES, 8):
            mask = _PREFIX_BYTE_MASKS[np.minimum(self.sizes[active] - offset, 8)]
            hashes[active] = splitmix64(
                hashes[active] ^ (uint64_view[self.starts[active] + offset] & mask)
            )
            active = np.flatnonzero(self.sizes > offset + 8)
        for word_idx, start, size in zip(
            active, self.starts[active], self.sizes[active]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(self.data[start : start + size])
        return hashes


def text_indices(counts: np.ndarray) -> np.ndarray:
    """Return the text index of each item, given the item count per text."""
    return np.repeat(np.arange(len(counts)), counts)


def shift_within_text(
    values: np.ndarray, counts: np.ndarray, shift: int, fill_value: int
) -> np.ndarray:
    """Lead values by `shift` within each text (lag if negative), padding with `fill_value`."""
    result = np.roll(values, -shift)
    offsets = lengths_to_offsets(counts)
    for step in range(abs(shift)):
        fill_indices = offsets[1:] - 1 - step if shift > 0 else offsets[:-1] + step
        result[fill_indices[counts > step]] = fill_value
    return result


def window_hashes(
    hashes: np.ndarray, counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the n-gram of `window_size` words starting at each word, truncated at its text's end."""
    ngram_hashes = hashes
    for step in range(1, window_size):
        ngram_hashes = splitmix64(ngram_hashes) ^ shift_within_text(
            hashes, counts, step, 0
        )
    return ngram_hashes


def full_window_mask(counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the words that start a full window of `window_size` words in their text."""
    return shift_within_text(
        np.ones(counts.sum(), bool), counts, window_size - 1, False
    )
