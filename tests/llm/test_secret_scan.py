"""Test secret spans against Python's `re` module, and randomness statistics on known inputs.

All credentials in this file are fake.
"""

import hashlib
import random
import re
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit, transform

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, table
from tripline.llm import jobs, randomness

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "\U0001f600",
    ),
    *(
        "abc",
        "made-up",
        "AKIA",
        "MADEUP0123456789",
        "0123456789ab",
        "token=",
        "secret = '",
    ),
]


def brute_force(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, regex, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_job_matches_brute_force_without_python_udfs_or_shuffles(
    spark, sample_dir, sample_rows
):
    def build_expected_row(doc_id, text, *_):
        spans = brute_force(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in SECRET_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result = jobs.secret_scan(spark, sample_dir)
    assert row_multiset(result) == Counter(
        build_expected_row(*row) for row in sample_rows
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_randomness_stats_match_hand_computed_values(spark):
    stats = evaluate(spark, randomness.randomness_stats(lit("0099")))
    assert stats.encoding.name == "decimal"
    assert (stats.equal_pairs, stats.chi_squared, stats.runs) == (2, 16, 2)
    assert stats.correlation == pytest.approx(4.5**2 / 3 / 8.25)
    assert evaluate(spark, randomness.randomness_stats(lit("a+b-c"))) is None
    z_scores = [-2.0, 0.0, 1.0, 5.0]
    tail_probabilities = evaluate(
        spark, transform(lit(z_scores), randomness.normal_tail)
    )
    assert tail_probabilities == pytest.approx(
        [NormalDist().cdf(-z) for z in z_scores], rel=0.004
    )


@pytest.mark.parametrize(
    "p_values, cutoff",
    [
        ([0.03, None, 0.02, 0.9], 0.03),
        ([0.03, 0.5, 0.9], None),
        ([0.03], 0.03),
        ([], None),
    ],
)
def test_benjamini_hochberg_step_up_cutoff(spark, p_values, cutoff):
    p_values_col = lit(p_values).cast("array<double>")
    assert (
        evaluate(spark, randomness.benjamini_hochberg_cutoff(p_values_col, 0.05))
        == cutoff
    )
