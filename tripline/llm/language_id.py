"""Nearest-centroid language identification on character n-gram vectors.

Each text is an L2-normalized TF-IDF vector of hashed n-grams, with square-root term frequencies.
Spherical k-means fits several centroids per language to cover its scripts, genres or dialects. A
prediction is rejected if the text is much further from the nearest centroid than is typical for
texts of that language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col

from tripline.functions.draws import uniform
from tripline.llm.parcels import aggregate_text_counters
from tripline.llm.stored_arrays import load_arrays, save_arrays
from tripline.llm.words import run_starts, iter_row_slices, text_bytes, make_text_udf
from tripline.operators.batches import Columns, map_groups, to_matrix, to_vector
from tripline.operators.ordering import top_k
from tripline.runtime import collect_bounded, create_single_partition_df

UNDETERMINED = "und"
MODEL_TABLE = "language_centroids"

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 14
NUM_BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 512

# Keep slices small enough that a text index and a bucket fit together in 32 bits.
SLICE_BYTES = 128 * 1024

PREDICTION_SCHEMA = (
    "language string, nearest string, similarity double, rejected boolean"
)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams, returning buckets, counts and per-text offsets (CSR layout)."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    padded = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    chars = np.frombuffer(
        str(text_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    chars = chars * ((chars > 127) | (chars - ord("a") < 26))
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS
    char_text_keys = np.repeat(text_keys[:-1], to_vector(pc.utf8_length(padded)))
    # Non-letter ASCII characters are now 0, so an n-gram containing only those hashes to 0.
    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + (hashes[:-1] >> 15) + chars[offset:]) * np.uint32(
            0x9E3779B1
        )
        in_same_text = char_text_keys[offset:] == char_text_keys[: len(hashes)]
        keys.append(
            (char_text_keys[offset:] | hashes >> (32 - BUCKET_BITS))[
                in_same_text & (hashes != 0)
            ]
        )
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    unique_keys = keys[starts]
    return (
        unique_keys % NUM_BUCKETS,
        np.diff(starts, append=len(keys)),
        np.searchsorted(unique_keys, text_keys),
    )


def _add_document_frequencies(texts: pa.Array, frequencies: np.ndarray) -> None:
    frequencies += np.bincount(_count_ngrams(texts)[0], minlength=NUM_BUCKETS)


def _tfidf_vectors(
    texts: pa.Array, rarities: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's unit TF-IDF vector as (buckets, weights); `rarities` holds the IDFs."""
    for row_slice in iter_row_slices(SLICE_BYTES, texts):
        buckets, counts, offsets = _count_ngrams(texts[row_slice])
        weights = np.sqrt(counts, dtype=np.float32) * rarities[buckets]
        for span in (slice(*bounds) for bounds in pairwise(offsets.tolist())):
            yield buckets[span], weights[span] / np.sqrt(weights[span] @ weights[span])


def _spherical_kmeans(vectors: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Run spherical k-means to convergence and return up to `count` unit centroids."""
    assignments = np.random.default_rng(seed).permutation(len(vectors)) % count
    objective = -1.0
    while True:
        centroids = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        similarities = vectors @ centroids.T
        if (new_objective := similarities.max(axis=1).sum()) <= objective:
            return centroids
        assignments = similarities.argmax(axis=1)
        objective = new_objective


def _similarities_to_distances(similarities: np.ndarray) -> np.ndarray:
    """Convert cosines to squared tangents, which decay as 1 / length for in-language texts."""
    return 1 / np.maximum(similarities, 1e-6) ** 2 - 1


def _fit_language(
    rarities: np.ndarray, count: int, seed: int, sample: pa.Table
) -> Iterator[Columns]:
    """Fit a language's centroids and its expected distance, `floor + noise / length`."""
    texts = sample.sort_by("rank")["text"].combine_chunks()
    vectors = np.zeros((len(texts), NUM_BUCKETS), np.float32)
    for row, (buckets, weights) in zip(vectors, _tfidf_vectors(texts, rarities)):
        row[buckets] = weights
    # Use the leave-one-out mean, since a text's distance to its own centroid is biased low.
    total = vectors.sum(axis=0)
    dot_products = vectors @ total
    distances = _similarities_to_distances(
        (dot_products - 1)
        / np.sqrt(np.maximum(total @ total - 2 * dot_products + 1, 1))
    )
    lengths = to_vector(pc.utf8_length(texts))
    is_long = lengths >= np.quantile(lengths, 0.75)
    yield {
        "centroid": _spherical_kmeans(vectors, count, seed),
        "floor": float(np.median(distances[is_long])),
        "noise": float(np.median(distances * lengths)),
    }


def _identify_languages(
    model: dict[str, np.ndarray], tolerance: float, texts: pa.Array
) -> Columns:
    vectors = _tfidf_vectors(texts, model["rarities"])
    similarities = np.array(
        [weights @ model["centroids"][buckets] for buckets, weights in vectors]
    )
    # The zero centroid for UNDETERMINED comes last, so it never wins a tie.
    has_letter = to_vector(pc.match_substring_regex(texts, r"\p{L}"))
    nearest = np.where(has_letter, similarities.argmax(axis=1), -1)
    similarity = np.minimum(similarities[np.arange(len(texts)), nearest], 1).astype(
        float
    )
    lengths = np.maximum(to_vector(pc.utf8_length(texts)), 1)
    expected_distance = model["floor"][nearest] + model["noise"][nearest] / lengths
    rejected = _similarities_to_distances(similarity) > tolerance * expected_distance
    return {
        "language": np.where(rejected, UNDETERMINED, model["lang"][nearest]),
        "nearest": model["lang"][nearest],
        "similarity": similarity,
        "rejected": rejected,
    }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-centroid classifier for up to MAX_LANGUAGES languages, broadcast to executors."""

    model: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids: int = 4,
        max_examples: int = 1000,
        seed: int = 0,
    ) -> Self:
        """Fit on the rows with a non-null `lang` and at least one letter in `text`.

        Document frequencies use all such rows. Each language's centroids are fitted on a seeded
        sample of at most `max_examples` distinct texts, regardless of how many it has.
        """
        spark = docs.sparkSession
        train_docs = (
            docs.select("lang", "text").dropna().filter(col("text").rlike(r"\p{L}"))
        )
        lang_counts = train_docs.groupBy("lang").agg(
            F.count("*"), approx_count_distinct("text")
        )
        lang_counts = collect_bounded(lang_counts, MAX_LANGUAGES, "languages")
        frequencies = aggregate_text_counters(
            train_docs, _add_document_frequencies, NUM_BUCKETS, SLICE_BYTES
        )
        num_docs = sum(num_rows for _, num_rows, _ in lang_counts)
        idf = (np.log((1 + num_docs) / (1 + frequencies)) + 1).astype(np.float32)

        fractions = [
            (lang, max_examples / num_distinct) for lang, _, num_distinct in lang_counts
        ]
        fractions_df = create_single_partition_df(
            spark, fractions, "lang string, chance double"
        )
        sampled_docs = (
            train_docs.join(broadcast(fractions_df), "lang")
            .filter(uniform("text", seed=seed) < col("chance"))
            .distinct()
        )
        fitted = map_groups(
            top_k(sampled_docs, max_examples, [uniform("text", seed=seed)], ["lang"]),
            ["lang"],
            partial(_fit_language, idf, centroids, seed),
            "centroid array<float>, floor double, noise double",
            max(len(lang_counts), 1),
        )
        fitted = fitted.toArrow().sort_by("lang")
        centroid_matrix = np.vstack(
            [*to_matrix(fitted["centroid"]), np.zeros(NUM_BUCKETS, np.float32)]
        )
        model = {"rarities": idf, "centroids": np.ascontiguousarray(centroid_matrix.T)}
        for name, sentinel in (("lang", UNDETERMINED), ("floor", 0.0), ("noise", 0.0)):
            model[name] = np.array([*fitted[name].to_pylist(), sentinel])
        return cls(spark.sparkContext.broadcast(model))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an identifier written by `save`; the training texts are not needed."""
        return cls(
            spark.sparkContext.broadcast(load_arrays(spark, folder, MODEL_TABLE))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write centroids, IDF weights and expected distances to the `language_centroids` table."""
        save_arrays(spark, folder, MODEL_TABLE, self.model.value)

    def identify(self, text: Column | str, tolerance: float = 3.0) -> Column:
        """Return a struct of the `nearest` language, its cosine `similarity` and final `language`.

        A text beyond `tolerance` times the expected distance is `rejected`, and its `language` is
        UNDETERMINED.
        """
        model = self.model
        return make_text_udf(
            lambda: partial(_identify_languages, model.value, tolerance),
            PREDICTION_SCHEMA,
        )(text)

    def transform(self, docs: DataFrame, tolerance: float = 3.0) -> DataFrame:
        """Return `doc_id` and the fields from `identify` for every row, without a shuffle.

        A text that is null or has no letters is UNDETERMINED with similarity 0, as is every text if
        the model has no languages. Long texts are not truncated, and ties go to the language that
        sorts first. Null ids and duplicate rows are preserved, empty input gives empty output, and
        other columns are ignored.
        """
        predictions = docs.select(
            "doc_id", self.identify("text", tolerance).alias("found")
        )
        return predictions.select("doc_id", "found.*")
