"""Train/test splits for all folds, in the input format shared by every classifier."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import wraps
from typing import ClassVar, Protocol, Self, TypeVar
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bit_get, call_function, col, explode, lit, sequence

from tripline.runtime import collect_bounded, materialize

MAX_FOLDS = 62
TEST_COLUMNS = ["id", "fold", "label"]

T = TypeVar("T")


@dataclass(frozen=True, eq=False)
class Folds:
    """Training and test data for `count` models, one per fold.

    `train` has `id`, a 0/1 `label`, `features` and the bitmask `trains`, whose bit f is set if the
    row is in fold f's training set. Each row is thus stored and read once, however many models use
    it. `test` has `id`, `fold`, `label` and `features`. If `crossed`, both have the same rows.
    """

    train: DataFrame
    test: DataFrame
    count: int
    crossed: bool = False

    @classmethod
    def of(cls, rows: DataFrame, num_folds: int) -> Self:
        """Build cross-validation folds: each row is held out of its `fold` and trains the rest."""
        if not 2 <= num_folds <= MAX_FOLDS:
            raise ValueError(
                f"cross-validation takes 2 to {MAX_FOLDS} folds, not {num_folds}"
            )
        train_mask = (
            lit((1 << num_folds) - 1).cast("long").bitwiseXOR(fold_bit(col("fold")))
        )
        train_df = rows.select("id", "label", train_mask.alias("trains"), "features")
        return cls(
            train_df, rows.select(*TEST_COLUMNS, "features"), num_folds, crossed=True
        )

    @classmethod
    def holdout(cls, train_df: DataFrame, test_df: DataFrame) -> Self:
        """Build a single holdout split. Labels in `test_df` may be null."""
        return cls(
            train_df.select(
                "id", "label", fold_bit(lit(0)).alias("trains"), "features"
            ),
            test_df.select("id", lit(0).alias("fold"), "label", "features"),
            1,
        )

    def with_features(self, features: Column) -> Self:
        """Return a copy with `features` replaced, evaluating the expression once per row."""
        if self.crossed:
            return self.of(
                materialize(self.test.withColumn("features", features)), self.count
            )
        train_df, test_df = (
            df.withColumn("features", features) for df in (self.train, self.test)
        )
        return replace(self, train=materialize(train_df), test=test_df)

    def train_by_fold(self, rows: DataFrame | None = None) -> DataFrame:
        """Explode the training rows (or derived `rows`) into one row per `fold` that uses them."""
        fold_col = explode(sequence(lit(0), lit(self.count - 1)))
        exploded_df = (self.train if rows is None else rows).withColumn(
            "fold", fold_col
        )
        return exploded_df.filter(bit_get("trains", "fold") == 1).drop("trains")

    @property
    def sizes(self) -> np.ndarray:
        """Training row counts, indexed by fold and label."""
        sizes = np.zeros((self.count, 2), dtype=np.int64)
        for train_mask, label, row_count in _count_by_folds_and_label(self):
            sizes[:, label] += row_count * (train_mask >> np.arange(self.count) & 1)
        return sizes

    @property
    def training_rows(self) -> int:
        """The number of rows in `train`."""
        return sum(row_count for _, _, row_count in _count_by_folds_and_label(self))

    @property
    def trained(self) -> list[int]:
        """Indices of the folds with at least one training row."""
        return np.flatnonzero(self.sizes.sum(axis=1)).tolist()


def once_per_folds(compute: Callable[..., T]) -> Callable[..., T]:
    """Cache an expensive result per `Folds` and arguments so classifiers share it. Thread-safe."""
    locks = WeakKeyDictionary()
    caches = WeakKeyDictionary()

    @wraps(compute)
    def wrapper(folds: Folds, *args) -> T:
        with locks.setdefault(folds, threading.Lock()):
            cache = caches.setdefault(folds, {})
            if args not in cache:
                cache[args] = compute(folds, *args)
            return cache[args]

    return wrapper


@once_per_folds
def _count_by_folds_and_label(folds: Folds) -> list[Row]:
    counts_df = folds.train.groupBy("trains", "label").count()
    return collect_bounded(
        counts_df, 4 * MAX_FOLDS, "combinations of fold set and label"
    )


def fold_bit(fold: Column) -> Column:
    """Return a `trains` bitmask with only the given fold's bit set."""
    return call_function("shiftleft", lit(1).cast("long"), fold)


class Classifier(Protocol):
    """Classifier interface: a dataclass whose fields are the parameters recorded in the run log."""

    name: ClassVar[str]

    def predict(self, folds: Folds) -> DataFrame:
        """Return `id`, `fold`, `label` and the `probability` of label 1 for each test row."""
