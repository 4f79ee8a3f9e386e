"""Test helpers for reading and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

# Low thresholds that force small test tables through the large-data code paths.
LARGE_DATA_LIMITS = {
    "operators.ordering.FEW_ROWS": 0,
    "operators.ordering.COPIES_PER_RUN": 3,
    "operators.lookups.BROADCAST_BYTES": -1,
    "operators.lookups.ROWS_PER_SALT": 200,
    "operators.batches.MERGE_FAN_IN": 3,
    "operators.batches.OPEN_SUMMARIES": 2,
    "operators.neighbours.SHARD_ROWS": 12,
    "operators.cells.COARSE_CELLS": 4,
    "operators.cell_search.SCAN_CANDIDATES": 8,
    "operators.series.CHUNK_STEPS": 5,
    "operators.sequences.GRAMS_PER_PRODUCT": 7,
    "models.kmeans.SHARDS_PER_MERGE": 4,
    "sketches.count_min.BROADCAST_COUNTERS": 0,
    "streaming.sinks.BATCHES_PER_COMPACTION": 3,
}


@contextmanager
def large_data_plans() -> Iterator[None]:
    """Temporarily lower the library's size thresholds."""
    with pytest.MonkeyPatch.context() as patch:
        for name, limit in LARGE_DATA_LIMITS.items():
            patch.setattr(f"tripline.{name}", limit)
        yield


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_pandas(df: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame sorted by the given columns."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return table.to_pandas().sort_values(list(sort_cols), ignore_index=True)


def _to_records(rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    return rows.to_pylist()


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-6, abs_tol=2e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | pd.DataFrame
) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-6 for floats."""
    exact_cols = [name for name, dtype in actual.dtypes if "double" not in dtype]
    double_cols = [name for name, dtype in actual.dtypes if dtype == "double"]

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in exact_cols + double_cols]

    actual_rows, expected_rows = (
        sorted(_to_records(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        mismatches = {
            n: (left[n], right[n]) for n in left if not _is_close(left[n], right[n])
        }
        assert not mismatches, {name: left[name] for name in exact_cols}


def read_text_lines(directory: Path) -> list[str]:
    """Read all lines of a text or CSV export, ordered by part file name."""
    part_files = sorted(directory.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def write_files(directory, files: dict[str, list[str]]) -> str:
    """Write text files under a directory and return its path."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("\n".join(lines).encode())
    return str(directory)


def list_part_files(directory) -> set[str]:
    """Return an output's part file names, which change whenever it is rewritten."""
    return {path.name for path in directory.rglob("part-*")}


def to_csv_lines(rows, layout, time_format) -> list[str]:
    """Serialize typed rows as CSV lines in the given export layout."""

    def format_value(value):
        if isinstance(value, datetime):
            return value.strftime(time_format)
        text = "" if value is None else str(value)
        return text.upper() if isinstance(value, bool) else text

    return [",".join(format_value(row[name]) for name in layout.fields) for row in rows]
