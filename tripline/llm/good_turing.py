"""Good-Turing discounting as formulated by Katz (1987), and smoothed unigram probabilities."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

# Counts above this are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# The most frequent words make up most tokens, so a lookup table avoids a binary search for them.
TABULATED_IDS = 2**17


def katz_discounts(ngrams_by_count: Mapping[int, int]) -> list[float]:
    """Compute discount factors for counts 0 to MAX_DISCOUNTED_COUNT + 1 from the counts of counts.

    A factor falls back to 1 if the counts of counts are too irregular to give a value in (0, 1].
    """
    num_ngrams = [
        ngrams_by_count.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    factors = [1.0] * len(num_ngrams)
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * num_ngrams[-1] / num_ngrams[1]
        if num_ngrams[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if num_ngrams[count] and cutoff_ratio < 1:
            turing_ratio = (
                (count + 1) * num_ngrams[count + 1] / (count * num_ngrams[count])
            )
            factor = (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)
            factors[count] = factor if 0 < factor <= 1 else 1.0
    return factors


def apply_discounts(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    """Multiply each count by its discount factor from `katz_discounts`."""
    return counts * np.take(factors, counts, mode="clip")


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts and probabilities for word ids assigned in descending order of frequency.

    Words with the same count share a frequency class, and N tokens have fewer than sqrt(2N)
    classes. The last class is for out-of-vocabulary words, whose id is `size`.
    """

    ends: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def of(cls, words_by_count: Mapping[int, int]) -> Self:
        """Discount the counts and split the reserved mass evenly among unseen words.

        The number of unseen words is estimated following Chao (1987).
        """
        counts = np.array(sorted(words_by_count, reverse=True), np.int64)
        class_sizes = np.array([words_by_count[count] for count in counts], np.int64)
        discounted = apply_discounts(counts, katz_discounts(words_by_count))
        unseen_mass = class_sizes @ (counts - discounted) or 1.0
        singletons = words_by_count.get(1, 0)
        doubletons = words_by_count.get(2, 0)
        num_unseen = max(1, singletons * (singletons - 1) // (2 * doubletons + 2))
        probs = np.append(discounted, unseen_mass / num_unseen) / (
            class_sizes @ discounted + unseen_mass
        )
        return cls(
            np.cumsum(np.append(class_sizes, num_unseen)), np.append(counts, 0), probs
        )

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return int(self.ends[-1]) - self.unseen

    @property
    def unseen(self) -> int:
        """The estimated number of unseen words that share the reserved probability mass."""
        return int(np.diff(self.ends, prepend=0)[-1])

    @property
    def tokens(self) -> int:
        """The total token count."""
        return int(np.diff(self.ends, prepend=0) @ self.counts)

    def classes(self, ids: np.ndarray) -> np.ndarray:
        """Return each word id's frequency class as an index into `counts` and `probabilities`."""
        classes = self.ends.searchsorted(np.arange(TABULATED_IDS), "right").take(
            ids, mode="clip"
        )
        rare_indices = np.flatnonzero(ids >= TABULATED_IDS)
        classes[rare_indices] = self.ends.searchsorted(ids[rare_indices], "right")
        return classes
