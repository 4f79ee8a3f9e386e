"""Text quality scoring with pooled random-indexing word vectors and a calibrated network."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tripline.llm.documents import text_or_empty
from tripline.llm.network import Network, train_network
from tripline.llm.stored_arrays import load_arrays, save_arrays
from tripline.llm.word_vectors import NUM_FEATURES, learn_word_vectors, pool
from tripline.llm.words import make_text_udf
from tripline.operators.batches import Columns, to_matrix, to_list_array, to_vector

MODEL_TABLE = "quality_model"


@dataclass(frozen=True)
class QualityClassifier:
    """Text quality model made of fixed-size broadcast word vectors and a classifier network."""

    word_vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> Self:
        """Learn word vectors from all texts and train the network on (`doc_id`, `quality`) labels.

        Training uses a seeded sample of at most `max_examples` labelled rows. Their features are
        collected to the driver, but the text stays on the executors. Labels other than 0 and 1 are
        ignored. Conflicting labels for an ID are resolved by majority vote, and ties are dropped.
        With no labels, every text scores 0.5.
        """
        word_vectors = docs.sparkSession.sparkContext.broadcast(
            learn_word_vectors(docs)
        )

        def extract_features(texts: pa.Array) -> Columns:
            pooled = pool(texts, word_vectors.value)
            return {
                "values": to_list_array(
                    np.full(len(texts), NUM_FEATURES), pooled.ravel()
                )
            }

        sampled_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("share"))
            .filter(col("share") != 0.5)
            .orderBy(xxhash64(lit(seed), "doc_id"))
            .limit(max_examples)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw"),
                F.round("share").alias("label"),
                make_text_udf(lambda: extract_features, "values array<float>")("text")[
                    "values"
                ].alias("x"),
            )
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
        features = to_matrix(examples["x"]).reshape(-1, NUM_FEATURES)
        return cls(
            word_vectors,
            train_network(features, to_vector(examples["label"]), seed=seed),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a classifier written by `save`. The training corpus and labels are not needed."""
        arrays = load_arrays(spark, model_dir, MODEL_TABLE)
        return cls(
            spark.sparkContext.broadcast(arrays.pop("word_vectors")), Network(**arrays)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the word vectors and network to the `quality_model` table in `model_dir`."""
        arrays = {"word_vectors": self.word_vectors.value, **vars(self.network)}
        save_arrays(spark, model_dir, MODEL_TABLE, arrays)

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1, based only on the text."""
        word_vectors = self.word_vectors
        network = self.network

        def score_batch(texts: pa.Array) -> Columns:
            return {"score": network.probabilities(pool(texts, word_vectors.value))}

        return make_text_udf(lambda: score_batch, "score double")(text)["score"]

    def transform(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if `score` >= 0.5) without a shuffle.

        Null or empty text is scored as having no words, and long text is not truncated. Null IDs
        and duplicate rows are preserved, empty input gives empty output, and other columns are
        ignored.
        """
        scored = docs.select("doc_id", self.score("text").alias("score"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
