"""N-gram profiles of symbol sequences and pairwise similarity between them."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tripline.functions.draws import bucket, explode_buckets
from tripline.operators.batches import Columns, map_groups, to_vector
from tripline.operators.lookups import lookup_join
from tripline.operators.ordering import OrderedGroups, top_k
from tripline.runtime import get_parallelism, materialize

SEQUENCES_PER_BLOCK = 1_024
NGRAM_ROWS_PER_BLOCK = 500_000
GRAMS_PER_PRODUCT = 4_096
TILES_PER_TASK = 16


def ngram_columns(n: int) -> list[str]:
    """Return the n-gram column names: `symbol`, `next_symbol`, `next_next_symbol` and so on."""
    return ["next_" * offset + "symbol" for offset in range(n)]


def count_ngrams(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], n: int = 2
) -> DataFrame:
    """Count the `occurrences` of each n-gram of `symbol` values in each sequence.

    Trailing n-grams are padded with nulls, so a sequence's counts sum to its length.
    """
    ngram_cols = ngram_columns(n)
    for offset in range(1, n):
        input_df = df if offset == 1 else materialize(df)
        df = (
            OrderedGroups.of(input_df, order_by, by)
            .successor(ngram_cols[offset - 1], ngram_cols[offset])
            .result()
        )
    return df.groupBy(*by, *ngram_cols).agg(F.count("*").alias("occurrences"))


def ngram_profiles(counts: DataFrame, by: Sequence[str], n: int = 2) -> DataFrame:
    """Return the complete (unpadded) n-grams with their relative `frequency` in each sequence."""
    complete_df = counts.dropna(subset=ngram_columns(n))
    totals_df = complete_df.groupBy(*by).agg(F.sum("occurrences").alias("_grams"))
    frequency = col("occurrences") / col("_grams")
    return lookup_join(complete_df, totals_df, by).select(
        *counts.columns, frequency.alias("frequency")
    )


def match_profiles(
    counts: DataFrame, by: Sequence[str], is_model: Column, n: int = 2
) -> DataFrame:
    """Score every sequence against each model sequence other than itself.

    The `score` is the mean frequency of the sequence's n-grams in the model, which equals the dot
    product of the two profiles. Each row has the `by` columns and `length` of both sides, with
    the model's columns prefixed by `model_`.

    Scores are computed as one matrix product, split into tiles of bounded size. Joining on the
    n-gram instead would shuffle a row per pair and shared n-gram, with common n-grams as hot keys.
    """
    fields = _sequence_fields(counts, by)
    schema = ", ".join(
        [*(f"model_{field}" for field in fields), *fields, "score double"]
    )
    return _map_tiles(counts, by, is_model, n, _Tile.all_scores, schema)


def score_histogram(
    counts: DataFrame, by: Sequence[str], is_model: Column, bins: int, n: int = 2
) -> DataFrame:
    """Count the `pairs` from `match_profiles` by `is_model` and score `bin` over [0, 1].

    `is_model` indicates whether the scored sequence is also a model. Each bin includes its upper
    edge, and the first also includes 0. Counts are pre-aggregated per tile to avoid emitting a
    row per pair.
    """
    histogram_fn = partial(_Tile.histogram, bins=bins)
    schema = "bin long, pairs long"
    flagged_df = counts.withColumn("is_model", is_model)
    tile_histograms = _map_tiles(
        flagged_df, by, is_model, n, histogram_fn, f"is_model boolean, {schema}"
    )
    return tile_histograms.groupBy("is_model", "bin").agg(F.sum("pairs").alias("pairs"))


def best_matches(
    counts: DataFrame, by: Sequence[str], is_model: Column, n: int = 2
) -> DataFrame:
    """Find the model with the highest cosine `similarity` to each sequence, excluding self-matches.

    The model's columns are prefixed by `model_` and are null if no model shares an n-gram. Ties go
    to the model that sorts first. Each tile emits only its best match for each sequence.
    """
    fields = _sequence_fields(counts, by)
    schema = ", ".join(
        [*(f"model_{field}" for field in fields), *fields, "similarity double"]
    )
    tile_matches = _map_tiles(counts, by, is_model, n, _Tile.best_matches, schema)
    order_by = [desc("similarity"), *(f"model_{name}" for name in by)]
    return top_k(tile_matches, 1, order_by, by).drop("rank")


def _sequence_fields(counts: DataFrame, by: Sequence[str]) -> list[str]:
    return [*map(" ".join, counts.select(*by).dtypes), "length long"]


def _map_tiles(
    counts: DataFrame,
    by: Sequence[str],
    is_model: Column,
    n: int,
    tile_fn: Callable[["_Tile"], Columns],
    schema: str,
) -> DataFrame:
    def process_tile(rows: pa.Table) -> Iterator[Columns]:
        yield tile_fn(_Tile(rows, by, ngram_columns(n)))

    tiles_df, num_tiles = _assign_tiles(materialize(counts), by, is_model)
    num_tasks = max(get_parallelism(counts.sparkSession), num_tiles // TILES_PER_TASK)
    return map_groups(
        tiles_df, ["down", "across"], process_tile, schema, num_tasks
    ).drop("down", "across")


def _assign_tiles(
    counts: DataFrame, by: Sequence[str], is_model: Column
) -> tuple[DataFrame, int]:
    """Return the counts replicated to every tile that needs them, and the number of tiles.

    Models are hashed into row blocks (`down`) and all sequences into column blocks (`across`).
    The `model` flag marks which side of the tile's matrix product a record belongs to.
    """
    sizes_df = (
        counts.groupBy(*by)
        .count()
        .withColumn("model_count", when(is_model, col("count")))
    )
    num_models, model_rows, num_sequences, total_rows = sizes_df.agg(
        F.count("model_count"), F.sum("model_count"), F.count("count"), F.sum("count")
    ).first()

    def compute_block_count(sequence_count: int, row_count: int | None) -> int:
        min_blocks = max(
            sequence_count / SEQUENCES_PER_BLOCK,
            (row_count or 0) / NGRAM_ROWS_PER_BLOCK,
        )
        return math.ceil(
            max(min_blocks, math.sqrt(get_parallelism(counts.sparkSession)))
        )

    row_blocks = compute_block_count(num_models, model_rows)
    column_blocks = compute_block_count(num_sequences, total_rows)
    model_side = counts.filter(is_model).withColumns(
        {
            "model": lit(True),
            "down": bucket(row_blocks, *by),
            "across": explode_buckets(column_blocks),
        }
    )
    other_side = counts.withColumns(
        {
            "model": lit(False),
            "down": explode_buckets(row_blocks),
            "across": bucket(column_blocks, *by),
        }
    )
    return model_side.unionByName(other_side), row_blocks * column_blocks


class _Tile:
    """The dot `products` of n-gram counts between a block of `models` and a block of `others`."""

    def __init__(self, rows: pa.Table, by: Sequence[str], ngram_cols: Sequence[str]):
        self.rows = rows.sort_by([(name, "ascending") for name in by])
        self.by = by
        is_model = to_vector(self.rows["model"])
        self.occurrences = to_vector(self.rows["occurrences"])
        sequence_ids = _factorise_keys(self.rows, by)
        ngram_ids = _factorise_keys(self.rows, ngram_cols)
        complete_counts = self.occurrences * to_vector(
            self.rows[ngram_cols[-1]].is_valid()
        )
        self.models = _Profiles(
            np.flatnonzero(is_model), sequence_ids, ngram_ids, complete_counts
        )
        self.others = _Profiles(
            np.flatnonzero(~is_model), sequence_ids, ngram_ids, complete_counts
        )
        self.distinct = self.models.sequences[:, None] != self.others.sequences
        self.products = _dot_products(self.models, self.others)

    def all_scores(self) -> Columns:
        model_indices, other_indices, scores = self._pairs()
        model_columns = self._described(self.models, model_indices, "model_")
        return (
            model_columns
            | self._described(self.others, other_indices)
            | {"score": scores}
        )

    def histogram(self, bins: int) -> Columns:
        _, other_indices, scores = self._pairs()
        is_model = to_vector(self.rows["is_model"])[self.others.first[other_indices]]
        pair_counts = np.bincount(
            is_model * bins + np.searchsorted(np.arange(1, bins) / bins, scores)
        )
        nonempty_bins = np.flatnonzero(pair_counts)
        return {
            "is_model": nonempty_bins >= bins,
            "bin": nonempty_bins % bins,
            "pairs": pair_counts[nonempty_bins],
        }

    def best_matches(self) -> Columns:
        norm_products = np.sqrt(np.outer(self.models.squares, self.others.squares))
        # Prepend a row of zeros as a sentinel for "no matching model".
        similarities = np.pad(
            self.distinct * self.products / norm_products, ((1, 0), (0, 0))
        )
        best_indices = similarities.argmax(axis=0)
        model_columns = self._described(
            self.models, pa.array(best_indices - 1, mask=best_indices == 0), "model_"
        )
        other_columns = self._described(self.others, np.arange(len(best_indices)))
        return (
            model_columns
            | other_columns
            | {"similarity": np.minimum(similarities.max(axis=0), 1)}
        )

    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self.products / np.outer(self.models.totals, self.others.totals)
        return *np.nonzero(self.distinct), scores[self.distinct]

    def _described(self, profiles: "_Profiles", indices, prefix: str = "") -> Columns:
        lengths = pa.array(
            np.bincount(profiles.member, self.occurrences[profiles.rows])
        )
        key_columns = {
            prefix + name: self.rows[name].take(profiles.first).take(indices)
            for name in self.by
        }
        return key_columns | {f"{prefix}length": lengths.take(indices)}


def _factorise_keys(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Encode each distinct combination of `columns` as a dense integer id."""
    column_codes = [
        to_vector(
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        for name in columns
    ]
    key_ids = np.zeros(len(table), dtype=np.int64)
    for codes in column_codes:
        key_ids = np.unique(key_ids * len(table) + codes, return_inverse=True)[1]
    return key_ids


class _Profiles:
    """One side of a tile as a sparse count matrix, by sequence (`member`) and n-gram id (`kind`)."""

    def __init__(
        self,
        rows: np.ndarray,
        sequence_ids: np.ndarray,
        kind: np.ndarray,
        count: np.ndarray,
    ):
        self.rows = rows
        self.kind = kind[rows]
        self.count = count[rows]
        self.sequences, first_indices, self.member = np.unique(
            sequence_ids[rows], return_index=True, return_inverse=True
        )
        self.first = rows[first_indices]
        self.totals = np.maximum(np.bincount(self.member, self.count), 1)
        self.squares = np.maximum(
            np.bincount(self.member, self.count.astype(float) ** 2), 1
        )

    def dense(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the dense count matrix for `ngram_ids`, which must be sorted."""
        matrix = np.zeros((len(self.sequences), len(ngram_ids)))
        mask = np.isin(self.kind, ngram_ids)
        matrix[self.member[mask], np.searchsorted(ngram_ids, self.kind[mask])] = (
            self.count[mask]
        )
        return matrix


def _dot_products(models: _Profiles, others: _Profiles) -> np.ndarray:
    """Compute dot products of integer counts, which are exact and so keep scores symmetric."""
    shared_ngrams = np.intersect1d(models.kind, others.kind)
    products = np.zeros((len(models.sequences), len(others.sequences)))
    for start in range(0, len(shared_ngrams), GRAMS_PER_PRODUCT):
        ngram_ids = shared_ngrams[start : start + GRAMS_PER_PRODUCT]
        products += models.dense(ngram_ids) @ others.dense(ngram_ids).T
    return products
