"""Quality filters that reject text whose compression ratio is outside the range for prose.

The ratio of compressed to raw bytes is low for repetitive text and high for random or encoded text.
For prose it decreases with length, so document-level thresholds depend on document size. Fixed-size
chunks are also checked to catch low-quality spans that a long document's overall ratio would hide.
"""

from bisect import bisect_right
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from tripline.llm.words import (
    Words,
    lengths_to_offsets,
    full_window_mask,
    text_indices,
    run_sums,
    splitmix64,
    make_text_udf,
    window_hashes,
)
from tripline.operators.batches import Columns, to_vector

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks long,
    n_repetitive_chunks long, n_incompressible_chunks long"""


class CompressionBand(NamedTuple):
    """Allowed compression ratios for UTF-8 sizes from `min_bytes` up to the next band."""

    min_bytes: int
    lowest: float
    highest: float


# Thresholds for zstandard level 3, with a margin for scripts using 2-3 bytes per character.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(0, 0.55, float("inf")),
    CompressionBand(128, 0.45, 1.04),
    CompressionBand(256, 0.38, 0.95),
    CompressionBand(512, 0.30, 0.84),
    CompressionBand(1024, 0.25, 0.76),
    CompressionBand(2048, 0.22, 0.72),
    CompressionBand(8192, 0.18, 0.66),
    CompressionBand(65536, 0.14, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Chunks are checked against the band for the chunk size."""

    min_words: int = 10
    max_repeated_percent: int = 20
    bands: tuple[CompressionBand, ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_bad_chunk_share: float = 0.3
    level: int = 3

    def band(self, num_bytes: int) -> CompressionBand:
        """Return the compression band for a text of `num_bytes` bytes."""
        return self.bands[
            max(bisect_right(self.bands, num_bytes, key=lambda b: b.min_bytes) - 1, 0)
        ]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    text_ids = text_indices(words.counts)
    starts = np.flatnonzero(full_window_mask(words.counts, WINDOW_WORDS))
    ngram_hashes = (
        window_hashes(words.hashes(), words.counts, WINDOW_WORDS) + splitmix64(text_ids)
    )[starts]
    _, inverse, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[starts[ngram_counts[inverse] > 1, None] + np.arange(WINDOW_WORDS)] = (
        True
    )
    return np.bincount(text_ids[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compression_stats(
    text: bytes, rules: QualityRules, packer: zstandard.ZstdCompressor
) -> tuple:
    """Return the compression ratio, its bounds, and chunk counts (total, below band, above band)."""
    chunk_size = rules.chunk_bytes
    # The last chunk overlaps the previous one so that all chunks have the same length.
    starts = (
        min(offset, len(text) - chunk_size)
        for offset in range(0, len(text), chunk_size)
        if len(text) > chunk_size
    )
    ratios = [
        len(packer.compress(text[offset : offset + chunk_size])) / chunk_size
        for offset in starts
    ]
    doc_band = rules.band(len(text))
    chunk_band = rules.band(chunk_size)
    return (
        len(packer.compress(text)) / len(text) if text else 1.0,
        doc_band.lowest,
        doc_band.highest,
        len(ratios),
        sum(ratio < chunk_band.lowest for ratio in ratios),
        sum(ratio > chunk_band.highest for ratio in ratios),
    )


def _evaluate_rules(
    rules: QualityRules, packer: zstandard.ZstdCompressor, texts: pa.Array
) -> Columns:
    words = Words.of(texts)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    whitespace_bytes = to_vector(pc.binary_length(texts)) - run_sums(
        words.sizes, lengths_to_offsets(words.counts)
    )
    num_repeated = _count_repeated_words(words)
    ratio, min_ratio, max_ratio, num_chunks, chunks_below, chunks_above = map(
        np.array, zip(*(_compression_stats(text, rules, packer) for text in raw_texts))
    )
    too_many_bad_chunks = (
        chunks_below + chunks_above > rules.max_bad_chunk_share * num_chunks
    )
    violations = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * num_repeated
        > rules.max_repeated_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "repetitive_chunks": too_many_bad_chunks & (chunks_below >= chunks_above),
        "incompressible_chunks": too_many_bad_chunks,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    return {
        "n_words": words.counts,
        "word_chars": to_vector(pc.utf8_length(texts)) - whitespace_bytes,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": num_repeated,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": reasons == "",
        "reason": [reason or None for reason in reasons.tolist()],
        "compression_ratio": ratio,
        "n_chunks": num_chunks,
        "n_repetitive_chunks": chunks_below,
        "n_incompressible_chunks": chunks_above,
    }


def quality_verdict(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a VERDICT_SCHEMA struct. `reason` is the first failed rule, or null if `kept`.

    `base_failed` covers only the word-based rules: too few words, or too many in repeated n-grams.
    """

    def make_evaluator():
        return partial(
            _evaluate_rules, rules, zstandard.ZstdCompressor(level=rules.level)
        )

    return make_text_udf(make_evaluator, VERDICT_SCHEMA)(text)


def check_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id` and the `quality_verdict` fields for every row, without a shuffle.

    Null or empty text has zero counts and a ratio of 1, and fails as too short. Ratio bounds are
    inclusive. Long text is not truncated. Rows are evaluated independently, so null IDs and
    duplicate rows are preserved, and empty input gives empty output. Other columns are ignored.
    """
    results = docs.select("doc_id", quality_verdict("text", rules).alias("verdict"))
    return results.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `check_quality`, preserving all input columns regardless of name."""
    return docs.filter(quality_verdict("text", rules)["kept"])
