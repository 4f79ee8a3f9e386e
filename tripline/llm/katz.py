"""A distributed n-gram language model with Katz backoff, stored in sharded tables.

    P(word | context) = discounted count / context's total             if the n-gram was seen
                      = backoff(context) * P(word | shorter context)   otherwise

The backoff weight is the probability mass freed by discounting, divided by the mass the shorter
context assigns to unseen words, so each context's probabilities sum to exactly 1. A context with no
discounted counts reserves one count for unseen words. No n-grams are pruned.

Word ids are assigned by descending frequency, so a word's count can be derived from its id. Every
task uses this to detect potentially hot contexts and salt their n-grams across several shards.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, struct

from tripline.functions.draws import explode_buckets
from tripline.llm.blocks import (
    Block,
    TokenBlocks,
    restore_request_order,
    lookup_values,
    get_block_tokens,
)
from tripline.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    Unigrams,
    apply_discounts,
    katz_discounts,
)
from tripline.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRoute,
    dense_ranks,
    unique_index_and_inverse,
    pack,
    checkpoint_and_release_shuffle,
    unpack,
    unpack_all,
)
from tripline.llm.words import (
    lengths_to_offsets,
    run_starts,
    splitmix64,
    shift_within_text,
)
from tripline.operators.batches import (
    Batch,
    Columns,
    map_batches,
    map_groups,
    to_vector,
)
from tripline.operators.ordering import with_position
from tripline.runtime import collect_bounded, create_single_partition_df
from tripline.sources.store import Store

# Estimated ratio of distinct words to tokens in a block; used only to size the shards.
DISTINCT_SHARE = 0.25

_ENCODED_COLUMNS = ["rows", "counts", "tokens"]
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


class NgramLevel(NamedTuple):
    """Shard count and discount factors for the n-grams of one `order` above 1."""

    order: int
    shards: int
    factors: list[float]


def _distinct_pairs(
    ranks: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct pair, in ascending pair order, and the inverse indices."""
    return unique_index_and_inverse(ranks * (words.max() + 1) + words)


class _BlockNgrams:
    """Maps a block's tokens to its distinct contexts and n-grams of one order."""

    def __init__(
        self, ids: np.ndarray, counts: np.ndarray, unigrams: Unigrams, order: int
    ):
        # Left-pad each text with the end token, which is always the last token of a block.
        context = self.rarest = shift_within_text(ids, counts, -1, ids[-1])
        for lag in range(2, order):
            lagged_ids = shift_within_text(ids, counts, -lag, ids[-1])
            context = splitmix64(context).view(np.int64) ^ lagged_ids
            self.rarest = np.maximum(self.rarest, lagged_ids)
        indices, self.context_of = unique_index_and_inverse(context)
        self.contexts = context[indices]
        # A context with an unknown word was never seen, so one lookup covers all words after it.
        self.words = np.where(self.rarest == unigrams.size, unigrams.size, ids)
        self.unigrams = unigrams

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        return _distinct_pairs(self.context_of, self.words)

    def located(self, indices: np.ndarray, num_shards: int) -> list[np.ndarray]:
        """Return shard, context and word at `indices`. A context's rarest word bounds its count."""
        context = self.contexts[self.context_of[indices]]
        word = self.words[indices]
        salts_by_class = (
            4 * num_shards * (self.unigrams.counts / max(self.unigrams.tokens, 1)) + 1
        )
        num_salts = salts_by_class.astype(np.uint64)[
            self.unigrams.classes(self.rarest[indices])
        ]
        shard = (splitmix64(context) + splitmix64(word) % num_salts) % num_shards
        return [shard.view(np.int64), context, word]


def _training_token_mask(block: Block) -> np.ndarray:
    held_out = to_vector(block["rows"].values.field("held_out"))
    return np.repeat(~held_out, to_vector(block["counts"].values))


def _build_vocabulary(blocks: TokenBlocks) -> tuple[DataFrame, dict[int, int]]:
    """Return the (`word`, `id`) vocabulary and the number of words with each count."""
    route = ShuffleRoute(blocks.shards(DISTINCT_SHARE), slow_fields=2)

    def count_block(block: Block) -> Columns:
        words = unpack(block["words"])[0]
        counts = np.bincount(
            get_block_tokens(block)[0][_training_token_mask(block)],
            minlength=len(words),
        )
        return route.parcels(
            words[counts > 0] % route.targets, words[counts > 0], counts[counts > 0]
        )

    def count_shard(parcels: pa.Table) -> Iterator[Columns]:
        _, words, counts = unpack_all(parcels)
        distinct_words, ranks = dense_ranks(words)
        yield {
            "word": distinct_words,
            "rarity": -np.bincount(ranks, counts).astype(np.int64),
        }

    parcels = route.deliver(
        blocks.map(["words", *_ENCODED_COLUMNS], count_block, PARCEL_SCHEMA)
    )
    num_tasks = blocks.tasks(route.targets)
    word_counts = checkpoint_and_release_shuffle(
        map_groups(
            parcels, ["target"], count_shard, "word long, rarity long", num_tasks
        )
    )
    count_histogram = word_counts.groupBy(-col("rarity")).count()
    words_by_count = dict(
        collect_bounded(count_histogram, math.isqrt(2 * blocks.tokens), "word counts")
    )
    ranked = with_position(
        word_counts, ["rarity", "word"], rows=sum(words_by_count.values())
    )
    return (
        checkpoint_and_release_shuffle(
            ranked.select("word", col("position").alias("id"))
        ),
        words_by_count,
    )


def _encode_blocks(
    blocks: TokenBlocks, vocabulary: DataFrame, vocab_size: int
) -> TokenBlocks:
    """Replace each block's tokens with their vocabulary ids."""
    num_shards = replace(
        blocks, tokens=max(DISTINCT_SHARE * blocks.tokens, vocab_size)
    ).shards()

    def build_requests(block: Block) -> list[np.ndarray]:
        words = unpack(block["words"])[0]
        return [words % num_shards, words]

    def lookup_ids(requests: list[np.ndarray], shard: pa.Table) -> list[np.ndarray]:
        return [
            lookup_values(
                *requests, to_vector(shard["word"]), to_vector(shard["id"]), vocab_size
            )
        ]

    def encode_block(block: Block, responses: pa.Table) -> Columns:
        ids = restore_request_order(build_requests(block)[0], responses).take(
            get_block_tokens(block)[0], axis=1
        )
        unchanged = {name: pa.repeat(block[name], 1) for name in ("rows", "counts")}
        return unchanged | {"tokens": [pack(ids)]}

    sharded_vocab = vocabulary.withColumn("target", pmod("word", lit(num_shards)))
    responses = blocks.ask(
        ["words"], build_requests, lookup_ids, num_shards, sharded_vocab
    )
    schema = blocks.table.select(_ENCODED_COLUMNS).schema.toDDL()
    encoded = blocks.with_replies(
        ["words", *_ENCODED_COLUMNS], responses, encode_block, schema
    )
    return replace(blocks, table=checkpoint_and_release_shuffle(encoded))


def _merge_ngram_counts(parcels: pa.Table) -> Iterator[Columns]:
    """Merge partial counts into one n-gram table shard, with a histogram of its low counts."""
    records = unpack_all(parcels)[1:]
    indices, inverse = _distinct_pairs(
        unique_index_and_inverse(records[0])[1], records[1]
    )
    merged = records.take(indices, axis=1)
    merged[-1] = np.bincount(inverse, records[-1])
    num_bins = MAX_DISCOUNTED_COUNT + 2
    count_histogram = np.bincount(np.minimum(merged[-1], num_bins), minlength=num_bins)[
        None, :num_bins
    ]
    yield {"parcel": [pack(merged, slow_fields=3)], "having": count_histogram}


def _compute_backoff_weights(
    ngrams: DataFrame, unigrams: Unigrams, factors: list[float]
) -> DataFrame:
    """Compute the `total` and `backoff` weight of each `context`, aggregated across shards."""

    def sum_shards(batch: Batch) -> Iterator[Columns]:
        for context, word, lift, count in map(unpack, batch["parcel"]):
            starts = run_starts(context)
            lower_order_probs = (
                lift.view(float) * unigrams.probabilities[unigrams.classes(word)]
            )
            yield {
                "context": context[starts],
                "seen": np.add.reduceat(count, starts),
                "freed": np.add.reduceat(
                    count - apply_discounts(count, factors), starts
                ),
                "covered": np.add.reduceat(lower_order_probs, starts),
            }

    partial_sums = map_batches(
        ngrams.select("parcel"),
        sum_shards,
        "context long, seen long, freed double, covered double",
    )
    reserved_count = (F.sum("freed") == 0).cast("long")
    total = F.sum("seen") + reserved_count
    unseen_mass = greatest(1 - F.sum("covered"), lit(float(np.finfo(float).eps)))
    backoff = (F.sum("freed") + reserved_count) / total / unseen_mass
    return checkpoint_and_release_shuffle(
        partial_sums.groupBy("context").agg(
            total.alias("total"), backoff.alias("backoff")
        )
    )


@dataclass(frozen=True)
class _BlockScorer:
    """Builds a block's lookup requests and computes token probabilities from the responses.

    If the corpus is larger than the model, each n-gram shard is replicated `lanes` times.
    """

    unigrams: Unigrams
    levels: list[NgramLevel]
    context_shards: int
    lanes: int

    def context_questions(self, level: NgramLevel, block: Block) -> list[np.ndarray]:
        contexts = _BlockNgrams(
            *get_block_tokens(block), self.unigrams, level.order
        ).contexts
        return [contexts % self.context_shards, contexts]

    def gram_questions(self, level: NgramLevel, block: Block) -> list[np.ndarray]:
        ngrams = _BlockNgrams(*get_block_tokens(block), self.unigrams, level.order)
        shard, context, word = ngrams.located(ngrams.distinct()[0], level.shards)
        replica = int(splitmix64(np.array([block["block"].as_py()]))[0]) % self.lanes
        return [shard * self.lanes + replica, context, word]

    @staticmethod
    def answer_contexts(requests: list[np.ndarray], shard: pa.Table) -> np.ndarray:
        values = np.column_stack(
            [to_vector(shard["total"]), to_vector(shard["backoff"])]
        )
        return (
            lookup_values(*requests, to_vector(shard["context"]), values, [1.0, 1.0])
            .view(np.int64)
            .T
        )

    @staticmethod
    def answer_grams(requests: list[np.ndarray], shard: pa.Table) -> list[np.ndarray]:
        context, word, _, count = (
            unpack_all(shard) if len(shard) else np.zeros((4, 0), np.int64)
        )
        keys = splitmix64(requests[0]).view(np.int64) ^ requests[1]
        return [
            lookup_values(keys, splitmix64(context).view(np.int64) ^ word, count, 0)
        ]

    def probabilities(
        self, block: Block, responses: pa.Table | None, order: int
    ) -> np.ndarray:
        """Return the probability of each token given the preceding `order - 1` tokens."""
        if order == 1:
            return self.unigrams.probabilities[
                self.unigrams.classes(get_block_tokens(block)[0])
            ]
        lower_order_probs = self.probabilities(block, responses, order - 1)
        level = self.levels[order - 2]
        ngrams = _BlockNgrams(*get_block_tokens(block), self.unigrams, order)
        indices, inverse = ngrams.distinct()
        ngram_responses, context_responses = (
            responses.filter(pc.equal(responses["topic"], f"{table} {order}"))
            for table in ("grams", "contexts")
        )
        (count,) = restore_request_order(
            ngrams.located(indices, level.shards)[0], ngram_responses
        )
        context_shards = ngrams.contexts % self.context_shards
        total, backoff = restore_request_order(context_shards, context_responses).view(
            float
        )
        discounted_probs = (
            apply_discounts(count, level.factors)[inverse] / total[ngrams.context_of]
        )
        return np.where(
            discounted_probs > 0,
            discounted_probs,
            backoff[ngrams.context_of] * lower_order_probs,
        )


@dataclass(frozen=True)
class KatzModel:
    """Katz backoff model with a `vocabulary`, plus `grams` and `contexts` tables for each level.

    Texts are tokenized into ASCII-lowercased words plus an end token. Words and multi-word contexts
    are identified by 64-bit hashes. A null or empty text has only the end token, and long texts are
    not truncated. Every row is counted and scored, including duplicates and rows with a null id. A
    model trained on no text gives every token probability 1. Empty input gives no scores, and other
    columns are ignored.
    """

    vocabulary: DataFrame
    words_by_count: dict[int, int]
    levels: tuple[NgramLevel, ...] = ()
    grams: tuple[DataFrame, ...] = ()
    contexts: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2) -> Self:
        """Fit a model on all texts, counting n-grams of up to `order` tokens."""
        return cls.fit_and_score(docs, lit(False), order)[0]

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, held_out: Column, order: int = 2
    ) -> tuple[Self, DataFrame]:
        """Fit a model on the rows not `held_out` and score all rows, reading the texts once."""
        if order < 1:
            raise ValueError("order must be at least 1")
        blocks = cls._blocks(docs, held_out)
        model = cls(*_build_vocabulary(blocks))
        blocks = _encode_blocks(blocks, model.vocabulary, model.unigrams.size)
        while model.order < order:
            model = model._extended(blocks)
        return model, model._scores(blocks)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's total and in-vocabulary token counts and log10 probability (`score`).

        `base_score` is the log10 probability under a unigram model with add-0.5 smoothing.
        """
        blocks = self._blocks(docs, lit(True))
        return self._scores(_encode_blocks(blocks, self.vocabulary, self.unigrams.size))

    def save(self, folder: str) -> None:
        """Write the model tables as Parquet."""
        store = Store(self.vocabulary.sparkSession, folder)
        store.save("vocabulary", self.vocabulary)
        for level, ngrams, contexts in zip(self.levels, self.grams, self.contexts):
            store.save(f"grams/order={level.order}", ngrams)
            store.save(f"contexts/order={level.order}", contexts)
        settings = json.dumps([list(self.words_by_count.items()), self.levels])
        store.save(
            "settings",
            create_single_partition_df(store.spark, [(settings,)], "json string"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        store = Store(spark, folder)
        words_by_count, settings = json.loads(store.load("settings").first()[0])
        levels = tuple(NgramLevel(*level) for level in settings)
        ngrams, contexts = (
            tuple(store.load(f"{table}/order={level.order}") for level in levels)
            for table in ("grams", "contexts")
        )
        return cls(
            store.load("vocabulary"), dict(words_by_count), levels, ngrams, contexts
        )

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.levels) + 1

    @property
    def unigrams(self) -> Unigrams:
        """The unigram distribution."""
        return Unigrams.of(self.words_by_count)

    @staticmethod
    def _blocks(docs: DataFrame, held_out: Column) -> TokenBlocks:
        row_metadata = struct(
            "doc_id", coalesce(held_out, lit(False)).alias("held_out")
        )
        return TokenBlocks.of(docs, row_metadata, ended=True)

    def _evaluate(
        self,
        blocks: TokenBlocks,
        block_fn: Callable[[Block, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `block_fn` to each encoded block and its token probabilities."""
        order = self.order
        max_ngram_shards = max([1, *(level.shards for level in self.levels)])
        num_shards = max(blocks.shards(), max_ngram_shards)
        context_shards = (
            math.ceil(num_shards * DISTINCT_SHARE) if order == 2 else num_shards
        )
        scorer = _BlockScorer(
            self.unigrams,
            self.levels,
            context_shards,
            round(num_shards / max_ngram_shards),
        )

        def evaluate_block(block: Block, responses: pa.Table | None = None) -> Columns:
            return block_fn(block, scorer.probabilities(block, responses, order))

        responses, token_cols = {}, ["counts", "tokens"]
        for level, ngrams, contexts in zip(self.levels, self.grams, self.contexts):
            replicated = ngrams.select(
                "target", "parcel", explode_buckets(scorer.lanes).alias("lane")
            )
            responses[f"grams {level.order}"] = blocks.ask(
                token_cols,
                partial(scorer.gram_questions, level),
                scorer.answer_grams,
                level.shards * scorer.lanes,
                replicated.withColumn(
                    "target", col("target") * scorer.lanes + col("lane")
                ),
            )
            responses[f"contexts {level.order}"] = blocks.ask(
                token_cols,
                partial(scorer.context_questions, level),
                scorer.answer_contexts,
                context_shards,
                contexts.withColumn("target", pmod("context", lit(context_shards))),
            )
        if not responses:
            return blocks.map(_ENCODED_COLUMNS, evaluate_block, schema)
        labelled = (
            parcels.withColumn("topic", lit(topic))
            for topic, parcels in responses.items()
        )
        all_responses = reduce(DataFrame.union, labelled)
        return blocks.with_replies(
            _ENCODED_COLUMNS, all_responses, evaluate_block, schema
        ).drop("block")

    def _extended(self, blocks: TokenBlocks) -> Self:
        """Return a copy of the model extended with the next n-gram order."""
        unigrams, order = self.unigrams, self.order + 1
        route = ShuffleRoute(blocks.shards(), slow_fields=4)

        def count_block(block: Block, lower_order_probs: np.ndarray) -> Columns:
            ngrams = _BlockNgrams(*get_block_tokens(block), unigrams, order)
            indices, inverse = ngrams.distinct()
            counts = np.bincount(
                inverse[_training_token_mask(block)], minlength=len(indices)
            )
            indices = indices[counts > 0]
            counts = counts[counts > 0]
            shard, context, word = ngrams.located(indices, route.targets)
            # Store the lower-order probability as a ratio to the unigram's, which is 1 for bigrams.
            lift = (
                lower_order_probs[indices]
                / unigrams.probabilities[unigrams.classes(word)]
            )
            return route.parcels(shard, context, word, lift.view(np.int64), counts)

        parcels = route.deliver(self._evaluate(blocks, count_block, PARCEL_SCHEMA))
        schema = "parcel binary, having array<long>"
        num_tasks = blocks.tasks(route.targets)
        ngrams = checkpoint_and_release_shuffle(
            map_groups(parcels, ["target"], _merge_ngram_counts, schema, num_tasks)
        )
        count_histogram = ngrams.agg(
            *(F.sum(col("having")[n]) for n in range(MAX_DISCOUNTED_COUNT + 2))
        ).first()
        factors = katz_discounts(
            {count: num_ngrams or 0 for count, num_ngrams in enumerate(count_histogram)}
        )
        return replace(
            self,
            levels=(*self.levels, NgramLevel(order, route.targets, factors)),
            grams=(*self.grams, ngrams.drop("having")),
            contexts=(
                *self.contexts,
                _compute_backoff_weights(ngrams, unigrams, factors),
            ),
        )

    def _scores(self, blocks: TokenBlocks) -> DataFrame:
        unigrams = self.unigrams
        base_log_probs = np.log10(
            (unigrams.counts + 0.5) / (unigrams.tokens + 0.5 * (unigrams.size + 1))
        )

        def score_block(block: Block, probabilities: np.ndarray) -> Columns:
            ids, counts = get_block_tokens(block)
            starts = lengths_to_offsets(counts)[:-1]
            return {
                "doc_id": block["rows"].values.field("doc_id"),
                "held_out": block["rows"].values.field("held_out"),
                "n_tokens": counts,
                "n_known": np.add.reduceat(ids < unigrams.size, starts, dtype=np.int64),
                "train_tokens": unigrams.tokens,
                "base_score": np.add.reduceat(
                    base_log_probs[unigrams.classes(ids)], starts
                ),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }

        return self._evaluate(blocks, score_block, _SCORES_SCHEMA)
