"""Helpers for reading a corpus, building row keys and applying keep/drop decisions."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tripline.operators.lookups import Lookup
from tripline.runtime import get_parallelism

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality long"

BATCH_BYTES = 8 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which has a 0/1 `quality` label for a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON from `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, as one partition may hold all rows."""
    num_partitions = docs.rdd.getNumPartitions()
    parallelism = get_parallelism(docs.sparkSession)
    return (
        docs.repartition(min(2 * num_partitions, parallelism))
        if 0 < num_partitions < parallelism
        else docs
    )


def set_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches that the session sends to Python workers to BATCH_BYTES.

    The JVM and the worker each buffer a few batches off-heap. Batch size does not affect results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def row_key() -> Column:
    """Build a composite key to distinguish rows with duplicate or null ids.

    The key sorts by id, nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter `docs` by `verdicts`, which has a `key` (see `row_key`) and a `kept` flag per row.

    Return one row per kept key, with all its columns. The lookup contains only rejected or
    duplicate keys, so the texts are not shuffled as long as it is small enough to broadcast.
    """
    affected_keys = Lookup.of(
        verdicts.groupBy("key")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
        .drop("rows")
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    retained = affected_keys.attach(keyed_docs, ["key"], "left_anti", verdicts).select(
        "row"
    )
    duplicate_keys = affected_keys.part(lambda keys: keys.filter("kept"))
    if not duplicate_keys.table.isEmpty():
        duplicates = duplicate_keys.attach(
            keyed_docs, ["key"], "left_semi", verdicts
        ).groupBy("key")
        retained = retained.union(
            duplicates.agg(min_by("row", to_json("row"))).drop("key")
        )
    return retained.select("row.*")
