"""Fitted models backed by NumPy arrays that score features and can be serialised to JSON."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripline.functions.numeric import sigmoid
from tripline.models.folds import TEST_COLUMNS, Folds
from tripline.operators.batches import numpy_udf


class Linear(NamedTuple):
    """Linear scorer: weights . (x - origin) + offset.

    The sum is computed row by row so that identical rows get exactly the same score.
    """

    weights: np.ndarray
    origin: np.ndarray
    offset: float = 0.0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.origin) * self.weights).sum(axis=1) + self.offset


class IndependentGaussians(NamedTuple):
    """Gaussian naive Bayes log-odds scorer. Each array has one element or row per class."""

    rows: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        negative_log_prob, positive_log_prob = (
            np.log(count)
            - (np.log(variance) + (features - mean) ** 2 / variance).sum(axis=1) / 2
            for count, mean, variance in zip(*self)
        )
        return positive_log_prob - negative_log_prob


class TreeSum(NamedTuple):
    """Additive tree ensemble: the score is `start` plus one leaf `value` from each tree.

    Nodes are indexed consecutively across all trees. At each split, a row goes to `left`, or to
    `left + 1` if its `feature` exceeds `threshold`. A leaf's `left` points to itself.
    """

    start: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        scores = np.full(len(features), self.start)
        for root in self.roots:
            nodes = np.full(len(features), root)
            active = np.arange(len(features))
            while len(active := active[self.left[nodes[active]] != nodes[active]]):
                current = nodes[active]
                goes_right = (
                    features[active, self.feature[current]] > self.threshold[current]
                )
                nodes[active] = self.left[current] + goes_right
            scores += self.value[nodes]
        return scores


Scorer = Linear | IndependentGaussians | TreeSum

_SCORER_TYPES = {cls.__name__: cls for cls in (Linear, IndependentGaussians, TreeSum)}


def _with_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", sigmoid(col("log_odds")))


def score_folds(folds: Folds, scorers: Mapping[int, Scorer]) -> DataFrame:
    """Score each fold's test rows. `log_odds` and `probability` are null if it has no scorer."""

    def predict_log_odds(features, fold_ids):
        scores = np.full(len(fold_ids), np.nan)
        for fold in scorers.keys() & set(fold_ids.tolist()):
            scores[fold_ids == fold] = scorers[fold](features[fold_ids == fold])
        return scores

    scores = numpy_udf(predict_log_odds, "double")("features", "fold")
    return _with_probability(folds.test.select(*TEST_COLUMNS, scores.alias("log_odds")))


@dataclass(frozen=True)
class FittedClassifier:
    """A pipeline of scorers, each fed the previous one's output. The last returns the log odds."""

    steps: Sequence[Scorer]

    @classmethod
    def from_plain(cls, steps: list[tuple[str, list]]) -> Self:
        """Deserialise a model from the output of `to_plain`."""
        return cls(
            [
                _SCORER_TYPES[type_name](*map(np.array, fields))
                for type_name, fields in steps
            ]
        )

    def to_plain(self) -> list[tuple[str, list]]:
        """Serialise the model to JSON-compatible strings, numbers and lists."""
        return [
            (type(step).__name__, [np.array(x).tolist() for x in step])
            for step in self.steps
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `log_odds` and `probability`. Supports streaming DataFrames."""

        def predict_log_odds(features):
            for step in self.steps:
                features = step(features)[:, None]
            return features[:, 0]

        scored = df.withColumn(
            "log_odds", numpy_udf(predict_log_odds, "double")("features")
        )
        return _with_probability(scored.drop("features"))
