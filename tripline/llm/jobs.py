"""Jobs that run the text operators on the `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tripline.llm.documents import (
    in_fold,
    read_documents,
    read_labels,
    read_tokenizer,
    ensure_min_partitions,
)
from tripline.llm.exact_dedup import find_exact_duplicates
from tripline.llm.jaccard import jaccard_join
from tripline.llm.katz import KatzModel
from tripline.llm.language_id import LanguageIdentifier
from tripline.llm.mixing import Mix, cyclic_weights
from tripline.llm.packing import pack_examples
from tripline.llm.quality_classifier import QualityClassifier
from tripline.llm.quality_rules import check_quality
from tripline.llm.secret_scan import CANDIDATES, PATTERNS, scan_secrets
from tripline.llm.token_counts import count_tokens

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = [3, 1, 2]


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with a 150% word budget, cyclic source weights 3, 1, 2 and a two-epoch cap."""
    return Mix.of(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_ratio=1.5, max_epochs=2
    )


def pack_standard_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack 2,048-token sequences and return each segment with its `ids` and their checksum."""
    segments = pack_examples(
        ensure_min_partitions(docs), read_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "example_id",
        "loss_tokens",
        "ids",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject documents that are short, are repetitive or do not compress like prose."""
    return check_quality(ensure_min_partitions(read_documents(spark, data_dir)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third to evaluate the classifier."""
    docs = ensure_min_partitions(read_documents(spark, data_dir))
    held_out = in_fold(1, 3)
    classifier = QualityClassifier.fit(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    scored = classifier.transform(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth to evaluate the model.

    `score` is the cosine similarity to that language; `rejected` flags low-confidence predictions.
    """
    docs = ensure_min_partitions(read_documents(spark, data_dir))
    held_out = in_fold(0, 5)
    return (
        LanguageIdentifier.fit(docs.filter(~held_out))
        .transform(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("nearest").alias("lang_pred"),
            col("similarity").alias("score"),
            "rejected",
        )
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate credentials and other random-looking strings in each document.

    `spans` lists all findings as kind:start:end. `base_sha256` hashes only the fixed-pattern
    matches in that list, so an audit can verify that they have not changed.
    """

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != CANDIDATES.kind)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in PATTERNS
        ),
        sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under a Katz model fit on 80% of the documents."""
    docs = ensure_min_partitions(read_documents(spark, data_dir))
    return KatzModel.fit_and_score(docs, in_fold(1, 5), order)[1]


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with a checksum for each segment."""
    return pack_standard_sequences(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document so its source reaches its target weight."""
    return build_standard_mix(read_documents(spark, data_dir)).decisions()


def near_duplicates(
    spark: SparkSession, data_dir: str, count_links: bool = True
) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_join(
        ensure_min_partitions(read_documents(spark, data_dir)), count_links=count_links
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 2,048 tokens."""
    tokenizer = read_tokenizer(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(
        ensure_min_partitions(read_documents(spark, data_dir)), tokenizer
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_rules,
        quality_scores,
        language_id,
        exact_dedup,
        secret_scan,
        language_model_scores,
        sequence_packing,
        source_mixing,
        near_duplicates,
        token_counts,
    )
}
