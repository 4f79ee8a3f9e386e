"""Test the quality and language classifiers for held-out accuracy and edge-case handling."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import to_sorted_pandas
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, generate_text, table
from tripline.llm import jobs, word_vectors
from tripline.llm.language_id import LanguageIdentifier
from tripline.llm.network import best_temperature, train_network
from tripline.llm.quality_classifier import QualityClassifier
from tripline.runtime import create_single_partition_df

LABELS_SCHEMA = "doc_id long, quality long"


def copy_data_with_override(source_dir, target_dir, table_name, column, doc_ids, value):
    """Copy the documents and labels tables, overwriting one column for the given ids."""
    for name in ("documents", "labels"):
        rows = pd.read_parquet(f"{source_dir}/{name}.parquet")
        if name == table_name:
            rows.loc[rows.doc_id.isin(doc_ids), column] = value
        rows.to_parquet(target_dir / f"{name}.parquet")
    return str(target_dir)


def test_predicts_quality_without_label_leakage(spark, sample_dir, tmp_path):
    scores = to_sorted_pandas(jobs.quality_scores(spark, sample_dir), "doc_id")
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
    corrupted_dir = copy_data_with_override(
        sample_dir, tmp_path, "labels", "quality", held_out.doc_id, 0
    )
    assert to_sorted_pandas(
        jobs.quality_scores(spark, corrupted_dir), "doc_id"
    ).score.tolist() == pytest.approx(scores.score.tolist())


def test_quality_classifier_handles_edge_cases_and_empty_tables(
    spark, odd_docs, no_docs
):
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (4, 0),
        (5, 0),
        (6, None),
        (None, 1),
        (7, 0),
        (7, 1),
        (8, 5),
    ]
    classifier = QualityClassifier.fit(
        odd_docs, create_single_partition_df(spark, labels, LABELS_SCHEMA)
    )
    rows = classifier.transform(odd_docs).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert scores[3] == pytest.approx(scores[4]) and scores[4] < 0.5 < scores[2]
    assert classifier.transform(no_docs).count() == 0
    untrained_model = QualityClassifier.fit(
        no_docs, create_single_partition_df(spark, [], LABELS_SCHEMA)
    )
    assert row_multiset(
        untrained_model.transform(odd_docs), "score", "predicted"
    ).keys() == {(0.5, 1)}


def test_words_with_same_context_get_similar_vectors(spark, monkeypatch):
    texts = ["the cat sleeps", "the dog sleeps", "green apples ripen"]
    vectors = word_vectors.learn_word_vectors(table(spark, enumerate(texts)))
    monkeypatch.setattr("tripline.llm.parcels.FAN_IN", 2)
    tree_reduced_vectors = word_vectors.learn_word_vectors(
        table(spark, enumerate(texts), partitions=5)
    )
    assert np.array_equal(tree_reduced_vectors, vectors)
    pooled = word_vectors.pool(pa.array(["cat", "dog", "apples"]), vectors)
    cat, dog, apples = pooled[:, : word_vectors.DIMENSIONS] / 2
    assert cat @ dog == pytest.approx(1) and abs(cat @ apples) < 0.5
    unbatched = word_vectors.pool(pa.array([" ".join(texts * 5)]), vectors)
    monkeypatch.setattr(word_vectors, "WORDS_PER_STEP", 4)
    batched = word_vectors.pool(pa.array([" ".join(texts * 5)]), vectors)
    assert batched == pytest.approx(unbatched, abs=1e-4)


def test_network_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = train_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert best_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_predicts_language_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = to_sorted_pandas(jobs.language_id(spark, sample_dir), "doc_id")
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() < 0.12
    corrupted_dir = copy_data_with_override(
        sample_dir, tmp_path, "documents", "lang", held_out.doc_id, "xx"
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(jobs.language_id(spark, corrupted_dir), "doc_id"), predictions
    )


def test_language_id_fits_centroid_per_script_and_rejects_unknown_languages(spark):
    def make_rows(style, lang):
        return [(n, generate_text(30 + 3 * n, n, style), lang) for n in range(40)]

    test_docs = table(
        spark,
        enumerate(generate_text(90, 99, style) for style in ("north", "south", "east")),
    )
    train_docs = table(
        spark,
        make_rows("north", "one")
        + make_rows("south", "two")
        + make_rows("east", "two"),
    )
    multi_centroid, single_centroid = (
        to_sorted_pandas(
            LanguageIdentifier.fit(train_docs, centroids=count).transform(test_docs),
            "doc_id",
        )
        for count in (4, 1)
    )
    assert multi_centroid.language.tolist() == ["one", "two", "two"]
    assert (multi_centroid.similarity > single_centroid.similarity + 0.1)[1:].all()
    north_model = LanguageIdentifier.fit(
        table(spark, make_rows("north", "one")), max_examples=25
    )
    predictions = to_sorted_pandas(north_model.transform(test_docs), "doc_id")
    assert predictions.language.tolist() == ["one", "und", "und"] and set(
        predictions.nearest
    ) == {"one"}


def test_language_id_handles_edge_cases_and_empty_tables(odd_docs, no_docs):
    identifier = LanguageIdentifier.fit(odd_docs)
    rows = identifier.transform(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.similarity <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.nearest == "und"} == {None, 3, 4, 5, 8}
    assert {row.nearest for row in rows if row.doc_id in (1, 2)} == {"north"}
    assert identifier.transform(no_docs).count() == 0
    untrained_predictions = LanguageIdentifier.fit(no_docs).transform(odd_docs)
    assert row_multiset(untrained_predictions, "language", "similarity").keys() == {
        ("und", 0)
    }


def test_save_and_load_preserves_edge_case_predictions(spark, odd_docs, tmp_path):
    styles = ["north", "south"] * 10
    train_docs = table(
        spark,
        [(n, generate_text(60, n, style), style) for n, style in enumerate(styles)],
    )
    labels = create_single_partition_df(
        spark, [(n, n % 2) for n in range(len(styles))], LABELS_SCHEMA
    )
    for model in (
        QualityClassifier.fit(train_docs, labels),
        LanguageIdentifier.fit(train_docs),
    ):
        model.save(spark, str(tmp_path))
        loaded_model = type(model).load(spark, str(tmp_path))
        assert row_multiset(loaded_model.transform(odd_docs)) == row_multiset(
            model.transform(odd_docs)
        )
