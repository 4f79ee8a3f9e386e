"""Cluster runtime helpers for checkpoint storage, materialization and task parallelism."""

import math
import tempfile
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tripline-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
                )
            sc.setCheckpointDir(_local_temp_dir().name)
        return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metric_cols: Column) -> tuple:
    """Materialize `df` and sum each of `metric_cols` in the same pass, counting rows by default."""
    sum_exprs = [F.sum(metric_col) for metric_col in metric_cols or [lit(1)]]
    observed_df = df.observe("measured", *sum_exprs)
    materialized_df = materialize(observed_df)
    # Avoid Observation: after using one, Spark 4.1 cannot serialize pyspark.ml models with summaries.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measured")
    return materialized_df, *(
        metrics.get(index) or 0 for index in range(len(sum_exprs))
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently.

    With dynamic allocation few executors may be up yet, so use at least the shuffle partition count.
    """
    sc = spark.sparkContext
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def compute_task_count(
    spark: SparkSession, row_count: float, rows_per_task: int
) -> int:
    """Return a task count that uses every core, with at most about `rows_per_task` rows each."""
    return max(get_parallelism(spark), math.ceil(row_count / rows_per_task))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising instead of truncating above `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return [Row(**row) for row in table.to_pylist()]


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_single_partition_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as settings or totals."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)
