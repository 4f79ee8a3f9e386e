"""Distinguish random strings from words and identifiers using only column expressions.

A string's encoding is the smallest known alphabet containing all its symbols. Three statistics are
computed: chi-squared over that alphabet, the number of runs above and below the alphabet's midpoint,
and the serial correlation of adjacent symbols. They are used to test two null hypotheses: that the
string came from a uniform source, and that it is ordinary text of this length. Short words pass the
first test for lack of statistical power, so discoveries are based on the second.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    cbrt,
    coalesce,
    exp,
    hypot,
    instr,
    lit,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


class Encoding(NamedTuple):
    """An alphabet and baseline statistics for ordinary words, names and numbers written in it.

    `coincidence` is the probability that two symbols of such a string are equal. `crossing` is the
    probability that two adjacent symbols are in different halves of the alphabet.
    """

    name: str
    alphabet: str
    coincidence: float
    crossing: float


# Sorted by ascending alphabet size. 0.066 is the index of coincidence of English letters.
ENCODINGS = (
    Encoding("decimal", DIGITS, 0.14, 0.45),
    Encoding("hex", DIGITS + LOWER[:6], 0.13, 0.45),
    Encoding("upper_hex", DIGITS + UPPER[:6], 0.13, 0.45),
    Encoding("letters", LOWER, 0.06, 0.5),
    Encoding("capitals", UPPER, 0.06, 0.5),
    Encoding("base32", "234567" + UPPER, 0.066, 0.5),
    Encoding("base36", DIGITS + LOWER, 0.066, 0.5),
    Encoding("upper_base36", DIGITS + UPPER, 0.066, 0.5),
    Encoding("base62", DIGITS + UPPER + LOWER, 0.05, 0.3),
    Encoding("base64", "+/" + DIGITS + UPPER + LOWER, 0.05, 0.3),
    Encoding("base64url", "-_" + DIGITS + UPPER + LOWER, 0.05, 0.3),
)

# Standard deviation of sqrt(equal_pairs) for ordinary text; a Poisson count would give 0.5.
TEXT_DEVIATION = 0.6


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal to within 0.3% (Börjesson and Sundberg 1979)."""

    def tail_probability(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_area = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_area).otherwise(1 - tail_area)

    return bind_once(z, tail_probability)


def _detect_encoding(token: Column) -> Column:
    return coalesce(
        *(
            when(
                translate(token, encoding.alphabet, "") == "",
                struct(
                    *(
                        lit(value).alias(name)
                        for name, value in encoding._asdict().items()
                    )
                ),
            )
            for encoding in ENCODINGS
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def randomness_stats(token: Column) -> Column:
    """Compute a token's randomness statistics as a struct.

    The fields are `encoding`, `length`, `equal_pairs`, `chi_squared`, `runs` and `correlation`.
    The token must have at least two symbols. Returns null if it matches no known alphabet.
    """
    length = F.length(token)

    def compute_stats(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        alphabet_size = F.length(alphabet)
        squared_counts = transform(
            split(alphabet, ""),
            lambda symbol: (length - F.length(replace(token, symbol))) ** 2,
        )
        # Every alphabet has an even size, so no symbol falls exactly on the midpoint.
        centred = transform(
            split(token, ""),
            lambda symbol: instr(alphabet, symbol) - (alphabet_size + 1) / 2,
        )
        products = bind_once(
            centred,
            lambda x: transform(F.slice(x, 2, length - 1), lambda y, i: x[i] * y),
        )

        def build_struct(terms: Column) -> Column:
            sum_of_squares = terms["squares"]
            lag_products = terms["products"]
            return struct(
                encoding.alias("encoding"),
                length.cast("double").alias("length"),
                ((sum_of_squares - length) / 2).alias("equal_pairs"),
                (alphabet_size * sum_of_squares / length - length).alias("chi_squared"),
                (size(F.filter(lag_products, lambda product: product < 0)) + 1).alias(
                    "runs"
                ),
                (
                    _array_sum(lag_products)
                    / (length - 1)
                    * 12
                    / (alphabet_size * alphabet_size - 1)
                ).alias("correlation"),
            )

        terms = struct(
            _array_sum(squared_counts).alias("squares"), products.alias("products")
        )
        return when(encoding.isNotNull(), bind_once(terms, build_struct))

    return bind_once(_detect_encoding(token), compute_stats)


def uniform_source_p_value(stats: Column) -> Column:
    """Return the uniform-source p-value, combining three two-sided tests with Simes' method."""
    dof = F.length(stats["encoding"]["alphabet"]) - 1
    num_transitions = stats["length"] - 1
    variance = 2 / (9 * dof)
    z_scores = array(
        # The cube root of chi-squared is approximately normal (Wilson and Hilferty 1931).
        (cbrt(stats["chi_squared"] / dof) - 1 + variance) / sqrt(variance),
        (stats["runs"] - 1 - num_transitions / 2) / sqrt(num_transitions / 4),
        stats["correlation"] * sqrt(num_transitions),
    )
    sorted_p_values = sort_array(
        transform(z_scores, lambda z: 2 * normal_tail(F.abs(z)))
    )
    return array_min(transform(sorted_p_values, lambda p, i: p * 3 / (i + 1)))


def ordinary_text_p_value(stats: Column, alpha: float) -> Column:
    """Return the p-value for ordinary text of this length having so few equal pairs and so many runs.

    Returns null if the string is too short for a typical random one to be significant at `alpha`.
    """
    encoding = stats["encoding"]
    num_transitions = stats["length"] - 1
    num_pairs = stats["length"] * num_transitions / 2
    crossing_prob = encoding["crossing"]

    def compute_z_scores(
        equal_pairs: Column, crossings: Column
    ) -> tuple[Column, Column]:
        return (
            (sqrt(num_pairs * encoding["coincidence"]) - sqrt(equal_pairs))
            / TEXT_DEVIATION,
            (crossings - num_transitions * crossing_prob)
            / sqrt(num_transitions * crossing_prob * (1 - crossing_prob)),
        )

    # Stouffer's method, weighting each statistic by how well it separates random strings from text.
    observed_z = compute_z_scores(stats["equal_pairs"], stats["runs"] - 1)
    random_z = compute_z_scores(
        num_pairs / F.length(encoding["alphabet"]), num_transitions / 2
    )
    separation = hypot(*random_z)
    combined_z = (
        observed_z[0] * random_z[0] + observed_z[1] * random_z[1]
    ) / separation
    return when(normal_tail(separation) <= alpha, normal_tail(combined_z))


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest significant p-value under Benjamini-Hochberg, ignoring nulls."""

    def find_cutoff(sorted_p_values: Column) -> Column:
        num_tests = size(sorted_p_values)
        return array_max(
            F.filter(sorted_p_values, lambda p, i: p * num_tests <= fdr * (i + 1))
        )

    return bind_once(
        sort_array(F.filter(p_values, lambda p: p.isNotNull())), find_cutoff
    )
