"""Test the corpus pipeline end to end, with each stage reading the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    replace_random_words,
    generate_text,
    table,
)
from tripline.llm.documents import read_documents


def run_pipeline(spark, data_dir, rows):
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(200, n), "north", f"s{n % 4}") for n in range(100, 160)
    ]
    # Synthetic spam, exact-duplicate and near-duplicate rows.
    spam = (200, "buy now " * 100, "north", "s0")
    exact_dup = (201, clean_rows[0][1].replace("\n", " "), "north", "s1")
    near_dup = (202, replace_random_words(clean_rows[1][1], 2, 0), "north", "s2")
    *stages, packed = run_pipeline(
        spark, tmp_path, [*clean_rows, spam, exact_dup, near_dup, *EDGE_CASE_ROWS]
    )
    assert all(
        stage.columns == read_documents(spark, str(tmp_path)).columns
        for stage in stages
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(r.doc_id for r in s.collect()) for s in stages
    )
    assert filtered - exact_deduped == {
        201: 1,
        1: 1,
        2: 1,
        None: 1,
    } and exact_deduped - near_deduped == {202: 1}
    assert near_deduped == Counter([*range(100, 160), 1, 1, None, -(2**62)])
    assert mixed.keys() <= near_deduped.keys() and mixed.total() > near_deduped.total()
    assert row_multiset(packed.filter("start = 0"), "doc_id") == {
        (doc_id,): n for doc_id, n in mixed.items()
    }


def test_empty_corpus(spark, tmp_path):
    assert [stage.count() for stage in run_pipeline(spark, tmp_path, [])] == [0] * 5
