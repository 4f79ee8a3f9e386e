"""Test the cuckoo filter and the digest index, including SQL parity, inserts and deletes."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, query_duckdb
from tests.llm.corpus import row_multiset, table
from tripline.llm import jobs, sql
from tripline.llm.cuckoo import CuckooFilter
from tripline.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def make_digests(numbers):
    return [hashlib.sha256(b"%d" % number).digest() for number in numbers]


def test_cuckoo_filter_membership_and_removal():
    members = make_digests(range(3800))
    non_members = make_digests(range(10_000, 60_000))
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.of(members).to_bytes())
    assert cuckoo.buckets == 1024 and all(digest in cuckoo for digest in members)
    assert sum(digest in cuckoo for digest in non_members) < 20
    for digest in members[:2000]:
        cuckoo.remove(digest)
    assert all(digest in cuckoo for digest in members[2000:])
    assert sum(digest in cuckoo for digest in members[:2000]) < 3
    assert not all(map(cuckoo.add, non_members))


def test_duplicate_groups_match_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_dedup(spark, sample_dir),
        query_duckdb(sample_dir, sql.DUPLICATE_GROUPS),
    )


def test_index_rejects_false_positives_and_resizes_full_filters(spark, monkeypatch):
    monkeypatch.setattr(CuckooFilter, "__contains__", lambda self, digest: True)
    docs = table(spark, [(n, f"text {n % 3000}") for n in range(4000)])
    index, result_df = DigestIndex.empty(spark).insert(docs)
    assert row_multiset(result_df, "doc_id", "keep_id", "kept").keys() == {
        (n, n % 3000, n < 3000) for n in range(4000)
    }
    filter_rows = index.table.dropna(subset="slots").collect()
    filters = [CuckooFilter.from_bytes(row.slots) for row in filter_rows]
    assert index.live == 3000 and min(cuckoo.buckets for cuckoo in filters) > 16


def test_digest_collision_raises_error(spark, monkeypatch):
    constant_digest = lit(make_digests([0])[0]).alias("digest")
    monkeypatch.setattr("tripline.llm.exact_dedup._digest", lambda: constant_digest)
    with pytest.raises(ValueError, match="shared by different texts"):
        find_exact_duplicates(table(spark, [(1, "one"), (2, "other")]))


def test_index_supports_persistence_resharding_and_deletes(spark, tmp_path, as_if_huge):
    initial_index, _ = DigestIndex.empty(spark).insert(
        table(spark, [(5, "a b"), (6, "c"), (7, "d")])
    )
    initial_index.delete(table(spark, [(0, " c"), (0, "never seen")])).save(
        str(tmp_path)
    )
    new_rows = [(1, "a  b "), (2, "c"), *((n, f"text {n}") for n in range(10, 500))]
    updated_index, result_df = DigestIndex.load(spark, str(tmp_path)).insert(
        table(spark, new_rows)
    )
    actual = row_multiset(
        result_df.filter("doc_id < 10"), "doc_id", "keep_id", "group_size", "kept"
    )
    assert actual.keys() == {(1, 5, 2, False), (2, 2, 1, True)}
    assert updated_index.shards > initial_index.shards and updated_index.live == 493


def test_handles_edge_cases_and_empty_tables(odd_docs, no_docs, both_paths):
    duplicates_df = find_exact_duplicates(odd_docs).filter("group_size > 1")
    actual = row_multiset(duplicates_df, "doc_id", "keep_id", "group_size", "kept")
    assert set(actual.values()) == {1} and actual.keys() == {
        *((doc_id, 1, 4, False) for doc_id in (1, 2, None)),
        *((doc_id, 5, 4, False) for doc_id in (3, 4, None)),
        (1, 1, 4, True),
        (5, 5, 4, True),
    }
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert row_multiset(deduped_df, "doc_id") == row_multiset(
        find_exact_duplicates(odd_docs).filter("kept"), "doc_id"
    )
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )
