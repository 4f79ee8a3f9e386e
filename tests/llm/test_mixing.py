"""Test water-filling against a reference loop, and sampled source sizes against their targets."""

from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, table, split_words
from tripline.llm import jobs
from tripline.llm.mixing import Mix
from tripline.runtime import create_single_partition_df


def expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_valid_mix(decisions, rows, most_repeated=1):
    sizes, targets = expected_targets(rows)
    expected_sizes = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert Counter(row[:2] for row in decisions) == expected_sizes
    for source, target in targets.items():
        source_rows = [row for row in decisions if row.source == source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        max_size = most_repeated * max(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2


def test_every_source_is_within_half_a_document_of_its_target(
    spark, sample_dir, sample_rows
):
    assert_valid_mix(jobs.source_mixing(spark, sample_dir).collect(), sample_rows)


def test_sampling_depends_on_seed_but_not_on_partitioning_or_plan(spark, request):
    rows = [
        (n, "word " * (n % 9), None, "hot" if n % 3 else f"s{n % 4}")
        for n in range(600)
    ]
    weight_rows = [
        ("hot", 1.0),
        ("hot", 1.0),
        ("s0", 9.0),
        ("s1", 0.5),
        ("s2", -1.0),
        ("absent", 5.0),
    ]
    weights = create_single_partition_df(
        spark, weight_rows, "source string, weight double"
    )
    baseline, reseeded = (
        row_multiset(Mix.of(table(spark, rows), weights, seed=n).decisions())
        for n in (0, 1)
    )
    request.getfixturevalue("as_if_huge")
    assert (
        row_multiset(Mix.of(table(spark, rows[::-1], 7), weights).decisions())
        == baseline
        != reseeded
    )
    assert {row[-1] for row in baseline if row[-2]} == {"hot", "s0", "s1"}


def test_handles_edge_cases_and_empty_tables(odd_docs, no_docs):
    mix = jobs.build_standard_mix(odd_docs)
    decisions = mix.decisions().collect()
    assert_valid_mix(decisions, EDGE_CASE_ROWS, most_repeated=2)
    assert mix.documents().columns == odd_docs.columns
    assert row_multiset(mix.documents(), "doc_id", "source") == Counter(
        (row.doc_id, row.source) for row in decisions for _ in range(row.copies)
    )
    empty_mix = jobs.build_standard_mix(no_docs)
    assert empty_mix.decisions().count() == empty_mix.documents().count() == 0
