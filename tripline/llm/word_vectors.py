"""Word vectors by random indexing (Kanerva, Kristoferson and Holst 2000), pooled per document.

Each word's hash determines a sparse index vector of +1 and -1 entries. A word's vector is the sum
of its neighbours' index vectors over the corpus, so words in similar contexts get similar vectors.
The embedding table has a fixed number of hash buckets. Since a rare word contributes little to its
bucket, each word also has a bucket for its shape: its length, first-byte class and last two bytes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripline.llm.parcels import aggregate_text_counters
from tripline.llm.words import Words, lengths_to_offsets, full_window_mask, splitmix64

DIMENSIONS = 64
WORD_ROWS = 24_576
SHAPE_ROWS = 8_192
INDEX_SIGNS = (1, -1, 1, -1)
WORDS_PER_STEP = 4_096

NUM_FEATURES = 2 * DIMENSIONS + 3


def _rows(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """Return the embedding table row indices of each word and of its shape."""
    last_byte_idx = words.starts + words.sizes - 1
    shapes = np.minimum(words.sizes // 3, 4) << 8 | words.data[words.starts] >> 5
    for byte_idx in (np.maximum(last_byte_idx - 1, words.starts), last_byte_idx):
        shapes = shapes << 8 | words.data[byte_idx]
    rows = (hashes >> 32) % WORD_ROWS, WORD_ROWS + splitmix64(shapes) % SHAPE_ROWS
    return [row.view(np.int64) for row in rows]


def _add_cooccurrences(texts: pa.Array, sums: np.ndarray) -> None:
    words = Words.of(texts)
    hashes = words.hashes()
    rows = _rows(words, hashes)
    # The first bytes of a word's hash select the non-zero dimensions of its index vector.
    nonzero_dims = (
        hashes.view(np.uint8).reshape(-1, 8).T[: len(INDEX_SIGNS)] % DIMENSIONS
    )
    left = np.flatnonzero(full_window_mask(words.counts, 2))
    for target, context in ((left, left + 1), (left + 1, left)):
        row_offsets = [row[target] * DIMENSIONS for row in rows]
        for dims, sign in zip(nonzero_dims.take(context, axis=1), INDEX_SIGNS):
            for row_offset in row_offsets:
                np.add.at(sums, row_offset + dims, sign)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build an L2-normalised embedding table from all adjacent word pairs in the corpus."""
    num_counters = (WORD_ROWS + SHAPE_ROWS) * DIMENSIONS
    sums = aggregate_text_counters(docs, _add_cooccurrences, num_counters).reshape(
        -1, DIMENSIONS
    )
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def pool(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Pool word vectors into NUM_FEATURES features per text, all 0 for a text with no words.

    The features are the mean and standard deviation of the word vectors, the norm of the mean,
    the mean dot product of adjacent vectors, and log1p of the word count.
    """
    words = Words.of(texts)
    word_rows, shape_rows = _rows(words, words.hashes())
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    dot_products = np.zeros(len(texts))
    for text_idx, (text_start, text_end) in enumerate(
        pairwise(lengths_to_offsets(words.counts).tolist())
    ):
        for start in range(text_start, text_end, WORDS_PER_STEP):
            window = slice(start, min(start + WORDS_PER_STEP + 1, text_end))
            vectors = table.take(word_rows[window], axis=0) + table.take(
                shape_rows[window], axis=0
            )
            dot_products[text_idx] += np.vdot(vectors[:-1], vectors[1:])
            vectors = vectors[:WORDS_PER_STEP]
            sums[text_idx] += np.einsum("wd->d", vectors)
            sum_squares[text_idx] += np.einsum("wd,wd->d", vectors, vectors)
    num_words = np.maximum(words.counts, 1)
    means = sums / num_words[:, None]
    stddevs = np.sqrt(np.maximum(sum_squares / num_words[:, None] - means**2, 0))
    adjacent_similarity = dot_products / np.maximum(num_words - 1, 1)
    scalar_features = (
        np.linalg.norm(means, axis=1),
        adjacent_similarity,
        np.log1p(words.counts),
    )
    return np.column_stack([means, stddevs, *scalar_features]).astype(np.float32)
