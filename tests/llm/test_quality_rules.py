"""Test word statistics against a brute-force reference, and compression limits on synthetic text."""

import base64
import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    generate_text,
    table,
    split_words,
)
from tripline.llm import jobs
from tripline.llm.quality_rules import QualityRules, check_quality, drop_low_quality

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_match_brute_force_on_the_sample(spark, sample_dir, sample_rows):
    result = jobs.quality_rules(spark, sample_dir)
    assert row_multiset(result, *COUNT_COLUMNS) == Counter(
        brute_force(*row) for row in sample_rows
    )
    outcomes = row_multiset(result, "base_failed", "kept")
    assert (
        outcomes[True, True] == 0
        and outcomes[False, False] <= 0.01 * outcomes[False, True]
    )


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    assert row_multiset(check_quality(odd_docs), *COUNT_COLUMNS) == Counter(
        brute_force(*row) for row in EDGE_CASE_ROWS
    )
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert row_multiset(filtered_df, "doc_id") == {
        (1,): 3,
        (2,): 1,
        (None,): 2,
        (-(2**62),): 1,
    }
    assert check_quality(no_docs).count() == drop_low_quality(no_docs).count() == 0


def test_compression_limits_reject_text_that_passes_word_rules(spark):
    # Synthetic low-quality text: numbered boilerplate and base64-encoded random bytes.
    def make_boilerplate(num_lines):
        return "\n".join(
            f"subscribe-to-our-newsletter-today item {n}" for n in range(num_lines)
        )

    def make_noise(num_bytes):
        return base64.encodebytes(
            random.Random(num_bytes).randbytes(num_bytes)
        ).decode()

    text_by_reason = {
        None: generate_text(3000, 1),
        "too_short": generate_text(9, 2),
        "repeated_words": generate_text(40, 3) + " " + generate_text(10, 3),
        "repetitive": make_boilerplate(100),
        "incompressible": make_noise(3000),
        "repetitive_chunks": generate_text(2000, 4) + "\n" + make_boilerplate(300),
        "incompressible_chunks": generate_text(3000, 5) + "\n" + make_noise(9000),
    }
    result = check_quality(table(spark, enumerate(text_by_reason.values())))
    assert row_multiset(result, "doc_id", "reason") == Counter(
        enumerate(text_by_reason)
    )


def test_length_dependent_limits_accept_prose_of_any_length(spark):
    lengths = [10, 20, 50, 100, 300, 1000, 5000, 30_000]
    texts = [
        generate_text(n, n, language)
        for n in lengths
        for language in ("north", "south", "east")
    ]
    result = check_quality(table(spark, enumerate(texts))).collect()
    assert all(row.kept for row in result)
    assert (
        max(row.compression_ratio for row in result)
        > QualityRules().band(10**6).highest
    )


def test_exactly_20_percent_repeated_words_passes(spark):
    unique_words = [f"{word}{n}" for n, word in enumerate(generate_text(40, 1).split())]
    texts = [
        " ".join([*"abcde", *unique_words[:count], *"abcde"]) for count in (40, 39)
    ]
    result = check_quality(table(spark, enumerate(texts)))
    assert row_multiset(result, "n_repeat_words", "n_words", "base_failed").keys() == {
        (10, 50, False),
        (10, 49, True),
    }
