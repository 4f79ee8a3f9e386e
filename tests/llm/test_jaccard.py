"""Test the size-aware Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    replace_random_words,
    generate_text,
    table,
    split_words,
)
from tripline.llm import jaccard, jobs
from tripline.llm.components import connected_components
from tripline.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from tripline.runtime import create_single_partition_df


def brute_force(rows, shingle_size=5, threshold_pct=75):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    tokenized = [split_words(row[1], lower=True) for row in rows]
    starts = [
        range(max(len(words) - shingle_size + 1, bool(words))) for words in tokenized
    ]
    shingles = [
        {" ".join(words[i : i + shingle_size]) for i in offsets}
        for words, offsets in zip(tokenized, starts)
    ]
    roots, degrees = list(range(len(rows))), Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            new_root, old_root = sorted([roots[left], roots[right]])
            roots = [new_root if root == old_root else root for root in roots]
    return Counter(
        (r[0], len(shingles[n]), rows[roots[n]][0], degrees[n])
        for n, r in enumerate(rows)
    )


def make_near_duplicate_rows():
    """Generate synthetic near-duplicates, a similarity chain, nested prefixes and shared passages."""
    rng = random.Random(0)
    base_text = generate_text(120, 1)
    chain_words = generate_text(200, 2).split()
    texts = [replace_random_words(base_text, n % 5, n) for n in range(45)]
    texts += [" ".join(chain_words[i : i + 60]) for i in range(0, 140, 7)]
    texts += [" ".join(generate_text(30, 3).split()[:count]) for count in range(1, 30)]
    texts += [
        f"{generate_text(30, 4)} {generate_text(n % 12, 100 + n)}" for n in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(6, 30))) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    assert row_multiset(jobs.near_duplicates(spark, sample_dir)) == brute_force(
        sample_rows
    )


@pytest.mark.parametrize(
    "boundary, width, percent", [(0, 5, 75), (12, 5, 75), (500, 3, 40)]
)
def test_join_matches_brute_force_across_size_boundaries(
    spark, as_if_huge, boundary, width, percent
):
    result_df = jaccard_join(
        table(spark, make_near_duplicate_rows()), width, percent, boundary
    )
    assert row_multiset(result_df) == brute_force(
        make_near_duplicate_rows(), width, percent
    )


def test_keeps_one_document_per_component(spark, as_if_huge):
    deduped_df = drop_near_duplicates(table(spark, make_near_duplicate_rows()))
    assert row_multiset(deduped_df, "doc_id") == Counter(
        {(row[2],) for row in brute_force(make_near_duplicate_rows())}
    )


def test_deduplicating_large_cluster_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_compare = jaccard._compare
    monkeypatch.setattr(jaccard, "TILE_SETS", 10)
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda df, p: row_counts.append(df.count()) or original_compare(df, p),
    )
    cluster_rows = [(n, f"{generate_text(100, 1)} tail{n}") for n in range(300)]
    assert row_multiset(drop_near_duplicates(table(spark, cluster_rows)), "doc_id") == {
        (0,): 1
    }
    assert sum(row_counts) <= 3 * len(cluster_rows)


def test_size_boundary_minimizes_cumulative_cost(spark):
    costs = [(2, 1.0), (5, -4.0), (5, -4.0), (9, 3.0), (20, -2.0), (10**6, -99.0)]
    costs_df = create_single_partition_df(
        spark, costs, "largest long, extra_cost double"
    )
    assert (
        choose_size_boundary(costs_df) == 5
        and choose_size_boundary(costs_df.filter("extra_cost > 0")) == 0
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(120), 120)
    chains = nodes[:100], nodes[100:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(500, 500)]
    components_df = connected_components(
        create_single_partition_df(spark, edges, "node long, root long")
    )
    assert row_multiset(components_df) == Counter(
        (n, min(chain)) for chain in chains for n in sorted(chain)[1:]
    )


def test_handles_edge_cases(odd_docs):
    assert row_multiset(jaccard_join(odd_docs)) == brute_force(EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert row_multiset(odd_docs, "doc_id") - row_multiset(deduped_df, "doc_id") == {
        (1,): 1,
        (2,): 1,
        (None,): 1,
        (7,): 1,
    }


def test_handles_empty_tables_and_blank_texts(spark, no_docs):
    assert jaccard_join(no_docs).count() == 0
    blank_rows = [(1, None), (2, " ")]
    assert row_multiset(jaccard_join(table(spark, blank_rows))) == brute_force(
        blank_rows
    )
