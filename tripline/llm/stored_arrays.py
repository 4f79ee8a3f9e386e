"""Save and load the arrays of a fixed-size model on any Spark-accessible storage."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from tripline.runtime import create_single_partition_df
from tripline.sources.store import Store

_ARRAYS_SCHEMA = "name string, npy binary"


def _serialise_array(array: np.ndarray | float) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(
    spark: SparkSession,
    base_path: str,
    table_name: str,
    arrays: Mapping[str, np.ndarray | float],
) -> None:
    """Write a Parquet table with one row per array, in `.npy` format with pickling disabled."""
    rows = [(name, _serialise_array(array)) for name, array in arrays.items()]
    Store(spark, base_path).save(
        table_name, create_single_partition_df(spark, rows, _ARRAYS_SCHEMA)
    )


def load_arrays(
    spark: SparkSession, base_path: str, table_name: str
) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`, keyed by name."""
    rows = Store(spark, base_path).load(table_name, _ARRAYS_SCHEMA).collect()
    return {name: np.load(io.BytesIO(npy), allow_pickle=False) for name, npy in rows}
