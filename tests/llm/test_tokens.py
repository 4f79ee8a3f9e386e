"""Test token counts and packed token ids against the `tokenizers` library."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, generate_text, table
from tripline.llm import jobs
from tripline.llm.documents import read_tokenizer
from tripline.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    bin_pack,
)
from tripline.llm.token_counts import count_merges, count_tokens
from tripline.llm.token_ids import Encoder, build_rank_tables

WORDS, BYTES = (
    read_tokenizer(name) for name in (jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER)
)

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0 　​́\x00aA7²½'.!<|>ßİΣé中\U0001f600",
    *"'s 'LL the ing aaaa 2024 <|endoftext|> <|startoftext|> <|EndOfText|>".split(),
]


def make_random_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def reference_token_ids(tokenizer_json, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_counts(rows, limit):
    counts = map(len, reference_token_ids(WORDS, (row[1] for row in rows)))
    return Counter(
        (r[0], len((r[1] or "").encode()), n, n > limit) for r, n in zip(rows, counts)
    )


def validate_and_unpack(segments, limits):
    """Validate each sequence's layout and limits, then reassemble the original examples."""
    sequences = defaultdict(list)
    examples = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert (
            np.sum([(s.length, 1, s.loss_tokens) for s in sequence], axis=0) <= limits
        ).all()
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = examples[segment.doc_id, segment.example_id, segment.doc_tokens]
        assert segment.start == len(ids) and len(segment.ids) == 4 * segment.length > 0
        ids += np.frombuffer(segment.ids, "<u4").tolist()
    assert all(len(ids) == key[2] for key, ids in examples.items())
    return len(sequences), Counter(
        (key[0], tuple(ids)) for key, ids in examples.items()
    )


def expected_examples(rows):
    return Counter(
        (r[0], (*ids, 1))
        for r, ids in zip(rows, reference_token_ids(BYTES, (r[1] for r in rows)))
    )


def test_bpe_merges_prefer_lowest_rank_then_leftmost_pair():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_counts_match_reference_tokenizer_on_the_sample(spark, sample_dir, sample_rows):
    assert row_multiset(jobs.token_counts(spark, sample_dir)) == expected_counts(
        sample_rows, 2048
    )


def test_counting_handles_edge_case_rows_and_empty_tables(spark, no_docs):
    unicode_rows = [(code, f"a{chr(code)}B{chr(code)}") for code in range(0x400)]
    rows = [*EDGE_CASE_ROWS, *enumerate(make_random_texts(3000)), *unicode_rows]
    assert row_multiset(
        count_tokens(table(spark, rows), WORDS, limit=5)
    ) == expected_counts(rows, 5)
    assert count_tokens(no_docs, WORDS).count() == 0
    with pytest.raises(ValueError, match="drops white space"):
        count_tokens(no_docs, BYTES)


@pytest.mark.parametrize("tokenizer_json", [BYTES, WORDS], ids=["bytes", "words"])
def test_per_word_encoding_matches_reference_tokenizer(tokenizer_json):
    texts = make_random_texts(5000)
    encoder = Encoder(tokenizer_json, build_rank_tables(tokenizer_json))
    result = [ids.tolist() for ids in encoder(pa.array(texts)[3:])]
    assert result == reference_token_ids(tokenizer_json, texts[3:])
    assert [len(ids) for ids in encoder(pa.array(["", ""]))] == [0, 0]


def test_rank_based_encoding_matches_reference_token_boundaries():
    words = [
        f" {chr(code)}'s" for code in range(0x34000) if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    encoder = Encoder(BYTES, build_rank_tables(BYTES))
    assert encoder.ranked is not None
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == reference_token_ids(
        BYTES, texts
    )


def test_dot_product_bin_packing_pairs_complementary_items():
    demands = np.array([(5, 1, 5), (5, 1, 5), (5, 1, 1), (5, 1, 1)]).T
    assert list(bin_pack(demands, SequenceLimits(10, 4, 6))) == [[0, 2], [1, 3]]


def test_sample_is_packed_losslessly_with_little_padding(
    spark, sample_dir, sample_rows
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    segments = jobs.pack_standard_sequences(docs).collect()
    num_sequences, examples = validate_and_unpack(segments, SequenceLimits())
    assert examples == expected_examples(sample_rows)
    assert sum(segment.length for segment in segments) > 0.98 * 2048 * num_sequences
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)
    assert row_multiset(jobs.sequence_packing(spark, sample_dir)) == Counter(
        s[:-1] for s in segments
    )


def test_instruction_packing_respects_all_sequence_limits(spark):
    # Synthetic prompts and answers; the `lang` column holds the prompt.
    rows = [
        (n, generate_text(1 + n % 17, n), generate_text(n * 7 % 23, -n) or None)
        for n in range(200)
    ]
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=32)
    settings = {"end_id": 7, "prompt": "lang", "pool_pieces": 40}
    packed_df = pack_examples(table(spark, rows), BYTES, limits, **settings)
    segments = packed_df.collect()
    answers, prompts = (
        reference_token_ids(BYTES, (row[column] for row in rows)) for column in (1, 2)
    )
    num_sequences, examples = validate_and_unpack(segments, limits)
    assert examples.keys() == {(n, (*prompts[n], *answers[n], 7)) for n in range(200)}
    assert sum(segment.loss_tokens for segment in segments) == sum(
        len(ids) + 1 for ids in answers
    )
    assembled = dict(
        assemble_sequences(packed_df, 96).select("sequence_id", "ids").collect()
    )
    assert Counter(map(len, assembled.values())) == {4 * 96: num_sequences}
    assert all(
        assembled[s.sequence_id][4 * s.offset :].startswith(s.ids) for s in segments
    )


def test_packing_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    _, examples = validate_and_unpack(
        pack_examples(odd_docs, BYTES).collect(), SequenceLimits()
    )
    assert examples == expected_examples(EDGE_CASE_ROWS)
    assert pack_examples(no_docs, BYTES).agg(F.count("*")).first()[0] == 0
