"""Count-Min sketches (Cormode and Muthukrishnan, 2005).

Sketches of several shapes share a table of (`width`, `row`, `column`, `counter`). When two have
the same width, the shallower sketch reuses the first rows of the deeper one.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripline.functions.vectors import constant_array
from tripline.runtime import materialize

CELL_KEY_COLUMNS = ["width", "row", "column"]
SKETCH_SCHEMA = "width int, row int, column long, counter long"
BROADCAST_COUNTERS = 2_000_000


class SketchShape(NamedTuple):
    """A sketch's width (counters per row) and depth (number of rows)."""

    width: int
    depth: int

    @classmethod
    def for_error(cls, epsilon: float, delta: float) -> Self:
        """Return a shape whose overcount exceeds `epsilon` * total with probability below `delta`."""
        return cls(math.ceil(math.e / epsilon), math.ceil(math.log(1 / delta)))


def _explode_shapes(keys_df: DataFrame, shapes: Sequence[SketchShape]) -> DataFrame:
    shapes_array = constant_array(
        [shape._asdict() for shape in shapes], "struct<width:int,depth:int>"
    )
    return keys_df.select("*", inline(shapes_array))


def _column_index(row: Column) -> Column:
    return pmod(xxhash64(row, "key"), "width")


def _assign_cells(keys_df: DataFrame, shapes: Sequence[SketchShape]) -> DataFrame:
    row_indices = explode(sequence(lit(0), col("depth") - 1))
    cells_df = _explode_shapes(keys_df, shapes).withColumn("row", row_indices)
    return cells_df.withColumn("column", _column_index(col("row")))


def build_sketches(
    keys_df: DataFrame, shapes: Sequence[SketchShape], weight_col: str | None = None
) -> DataFrame:
    """Compute the non-zero counters over `key`, optionally weighted. Supports streaming input."""
    deepest_by_width = {shape.width: shape for shape in sorted(shapes)}
    cells_df = _assign_cells(keys_df, list(deepest_by_width.values()))
    return cells_df.groupBy(*CELL_KEY_COLUMNS).agg(
        F.sum(weight_col or lit(1)).alias("counter")
    )


def estimate_counts(
    keys_df: DataFrame, sketches_df: DataFrame, shapes: Sequence[SketchShape]
) -> DataFrame:
    """Return each distinct row once per shape, with an `estimate` that never undercounts its key.

    The shapes bound the sketch size. Small sketches are broadcast to avoid shuffling the keys.
    """
    if sum(shape.width * shape.depth for shape in shapes) <= BROADCAST_COUNTERS:
        return _estimate_counts_broadcast(keys_df, sketches_df, shapes)
    return (
        _assign_cells(keys_df, shapes)
        .join(sketches_df, CELL_KEY_COLUMNS, "left")
        .groupBy(*keys_df.columns, "width", "depth")
        .agg(F.min(coalesce("counter", lit(0))).alias("estimate"))
    )


def _estimate_counts_broadcast(
    keys_df: DataFrame, sketches_df: DataFrame, shapes: Sequence[SketchShape]
) -> DataFrame:
    """Join the same broadcast table once per sketch row, keeping the running minimum counter."""
    max_width, max_depth = map(max, zip(*shapes))

    def encode_cell_key(row: Column, column: Column) -> Column:
        return (col("width").cast("long") * max_depth + row) * max_width + column

    counters_df = sketches_df.select(
        encode_cell_key(col("row"), col("column")).alias("address"), "counter"
    )
    counters_df = broadcast(materialize(counters_df))
    estimates_df = _explode_shapes(keys_df, shapes).withColumn(
        "estimate", lit(None).cast("long")
    )
    for row in map(lit, range(max_depth)):
        counter = when(row < col("depth"), coalesce("counter", lit(0)))
        estimates_df = estimates_df.join(
            counters_df,
            encode_cell_key(row, _column_index(row)) == col("address"),
            "left",
        ).select(
            *keys_df.columns,
            "width",
            "depth",
            least("estimate", counter).alias("estimate"),
        )
    return estimates_df
