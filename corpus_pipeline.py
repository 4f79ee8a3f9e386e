"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input schema and return rows unmodified; source mixing may emit a row twice.
See each operator for how it handles nulls, empty or long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tripline.llm.documents import (
    set_arrow_batch_size,
    read_documents,
    ensure_min_partitions,
)
from tripline.llm.exact_dedup import drop_exact_duplicates
from tripline.llm.jaccard import drop_near_duplicates
from tripline.llm.jobs import build_standard_mix, pack_standard_sequences
from tripline.llm.quality_rules import drop_low_quality
from tripline.sources.store import Store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or have a compression ratio atypical of prose."""
    set_arrow_batch_size(spark)
    return drop_low_quality(ensure_min_partitions(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.75 on five-word shingles)."""
    set_arrow_batch_size(spark)
    return drop_near_duplicates(ensure_min_partitions(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight."""
    return build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, one row per segment with its token ids."""
    set_arrow_batch_size(spark)
    return pack_standard_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, mix and pack the `documents` table in a data directory.

    Each stage's output is written as Parquet under the stage name and read back. Outputs go to
    `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    store = Store(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.save(name, stage(spark, docs, sf_dir))
    return docs
