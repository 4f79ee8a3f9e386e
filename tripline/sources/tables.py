"""Readers for the input tables in a data directory, where table `x` is stored at `x.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tripline.operators.ordering import OrderedGroups
from tripline.runtime import materialize_with_metrics
from tripline.sources.schemas import TABLES, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under `path` as (`line_id`, `file_path`, `line`), in file and line order."""
    lines, row_count = materialize_with_metrics(
        spark.read.text(path, recursiveFileLookup=True, lineSep="\n").select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line"),
        )
    )
    ordered = OrderedGroups.of(
        lines, ["file_path", "split", "read_order"], rows=row_count
    )
    return ordered.position("line_id").result().select("line_id", "file_path", "line")


def read_lines(
    spark: SparkSession, data_dir: str, name: str, from_text_files: bool
) -> DataFrame:
    """Read raw lines from either the text files under `data_dir` or the input table `name`."""
    return (
        read_text_lines(spark, data_dir)
        if from_text_files
        else read_table(spark, data_dir, name)
    )
