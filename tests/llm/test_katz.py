"""Test the sharded Katz model against an in-memory reference that is verified to be normalized."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, table, split_words
from tripline.llm import jobs, sql
from tripline.llm.good_turing import katz_discounts
from tripline.llm.katz import KatzModel

END, UNKNOWN = " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        self.factors = {}
        for context_size in range(order):
            ngram_counts = Counter(
                ngram for text in texts for ngram in self.grams(text, context_size)
            )
            self.factors[context_size] = katz_discounts(Counter(ngram_counts.values()))
            for (context, word), count in ngram_counts.items():
                self.following[context][word] = count
        count_of_counts = Counter(self.following[()].values())
        self.unseen = max(
            1,
            count_of_counts[1]
            * (count_of_counts[1] - 1)
            // (2 * count_of_counts[2] + 2),
        )
        self.distribution = cache(self.distribution)

    @staticmethod
    def grams(text, context_size):
        tokens = [END] * context_size + split_words(text, lower=True) + [END]
        return [
            (tuple(tokens[i - context_size : i]), tokens[i])
            for i in range(context_size, len(tokens))
        ]

    def distribution(self, context):
        counts = self.following[context]
        discounts = self.factors[len(context)]
        discounted_counts = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        seen_probs = {
            word: discounted / total for word, discounted in discounted_counts.items()
        }
        normalizer = (
            1 - sum(self.probability(context[1:], w) for w in seen_probs)
            if context
            else self.unseen
        )
        return seen_probs, (1 - sum(seen_probs.values())) / normalizer

    def probability(self, context, word):
        seen_probs, backoff = self.distribution(context)
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(*ngram))
            for ngram in self.grams(text, self.order - 1)
        )


def make_skewed_texts(count, seed):
    """Generate Zipf-distributed texts where the top word makes up about a third of all tokens."""
    rng = random.Random(seed)
    vocab = [f"w{n}" for n in range(400)]
    weights = [1 / (rank + 1) ** 1.4 for rank in range(len(vocab))]
    return [
        " ".join(rng.choices(vocab, weights, k=rng.randrange(90))) for _ in range(count)
    ]


def collect_scores(df):
    return [row.score for row in df.orderBy("doc_id").collect()]


def test_discounts_match_hand_computed_values():
    discounts = katz_discounts({1: 120, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5})
    assert discounts[1:3] == pytest.approx([5 / 9, 2 / 3]) and discounts[6] == 1
    assert katz_discounts({1: 10, 2: 30}) == katz_discounts({}) == [1.0] * 7


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(make_skewed_texts(60, 0), 3)
    for context in [*list(reference.following)[::7], ("w0", UNKNOWN), (UNKNOWN, "w0")]:
        vocab_mass = sum(
            reference.probability(context, word) for word in reference.following[()]
        )
        assert vocab_mass + reference.unseen * reference.probability(
            context, UNKNOWN
        ) == pytest.approx(1)


def test_job_matches_sql_and_reference_model(spark, sample_dir, sample_rows):
    scores_df = spark.createDataFrame(
        jobs.language_model_scores(spark, sample_dir).toArrow()
    )
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), [str], int
        )
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            scores_df.drop("score"), pa.table(connection.sql(sql.WORD_FREQUENCY_SCORES))
        )
    train_texts = [
        text for doc_id, text, *_ in sample_rows if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    reference = ReferenceKatzModel(train_texts, 2)
    assert collect_scores(scores_df) == pytest.approx(
        [reference.score(row[1]) for row in sorted(sample_rows)]
    )


def test_saved_trigram_model_scores_larger_corpus(spark, tmp_path, as_if_huge):
    train_texts = make_skewed_texts(150, 1)
    test_texts = make_skewed_texts(300, 2) + ["never seen before w0"]
    KatzModel.fit(table(spark, enumerate(train_texts)), order=3).save(str(tmp_path))
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        table(spark, enumerate(test_texts))
    )
    assert collect_scores(scores_df) == pytest.approx(
        list(map(ReferenceKatzModel(train_texts, 3).score, test_texts))
    )


def test_handles_edge_cases(odd_docs):
    _, scores_df = KatzModel.fit_and_score(odd_docs, col("doc_id") == 9)
    reference = ReferenceKatzModel([row[1] for row in EDGE_CASE_ROWS if row[0] != 9], 2)
    rows = scores_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, doc_id == 9, len(split_words(text)) + 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    expected = sorted(reference.score(row[1]) for row in EDGE_CASE_ROWS)
    assert sorted(row.score for row in rows) == pytest.approx(expected)


def test_handles_empty_tables(spark, no_docs):
    model, scores_df = KatzModel.fit_and_score(no_docs, lit(False))
    assert scores_df.count() == 0
    assert row_multiset(model.score(table(spark, [(1, "a b")]))).keys() == {
        (1, True, 3, 0, 0, 0, 0)
    }
