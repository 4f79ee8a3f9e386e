"""Row positions, running totals and lead values for groups of any size.

A plain window sends a whole group to one task. Here the rows are first range-partitioned on
sampled boundary keys. Windows run per segment (one group's rows within one range), and a small
broadcast carry table supplies the values each segment needs from the others. Only groups that span
a boundary have multiple segments, so that table has at most two rows per boundary, regardless of
the input size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tripline.functions.draws import uniform
from tripline.functions.labels import flag
from tripline.runtime import compute_task_count

FEW_ROWS = 8_192
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32
MAX_SAMPLES = 262_144
COPIES_PER_RUN = 10_000

_RANGE_COLUMN = "_range"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class _RangePartitions(NamedTuple):
    """All `rows` and the boundary rows that start a range (`cuts`), both tagged with a range id."""

    rows: DataFrame
    cuts: DataFrame


def _sort_key(row: dict) -> list[tuple]:
    """Return a sort key matching Spark's ascending order: nulls first and NaN last."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row.values()
    ]


def _partition_by_range(
    df: DataFrame, keys: list[str], rows: int, num_ranges: int
) -> _RangePartitions:
    key = struct(*keys)
    key_array_type = ArrayType(df.select(*keys).schema.toNullable())
    fraction = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / max(rows, 1)
    sample_df = df.filter(uniform(*keys, seed="cuts") < fraction)
    sample_table = sample_df.select(
        *keys, to_json(key, _TIMESTAMP_FORMAT_OPTIONS).alias("_json")
    ).toArrow()
    sorted_keys = [
        row["_json"] for row in sorted(sample_table.to_pylist(), key=_sort_key)
    ]
    boundary_indices = {
        len(sorted_keys) * i // num_ranges for i in range(1, num_ranges) if sorted_keys
    }
    boundaries = [sorted_keys[index] for index in sorted(boundary_indices)]

    def to_array_literal(json_keys: list[str]) -> Column:
        return from_json(
            lit(f"[{','.join(json_keys)}]"), key_array_type, _TIMESTAMP_FORMAT_OPTIONS
        )

    def with_range_id(keyed_df: DataFrame) -> DataFrame:
        """Assign range ids by binary search, using one projection per bit to stay in codegen."""
        range_id = lit(0)
        for bit in reversed(range(max(len(boundaries), 1).bit_length())):
            midpoint = get(
                to_array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)]), range_id
            )
            keyed_df = keyed_df.withColumn(
                _RANGE_COLUMN, 2 * range_id + flag(key >= midpoint)
            )
            range_id = col(_RANGE_COLUMN)
        return keyed_df

    return _RangePartitions(
        with_range_id(df),
        with_range_id(
            sample_df.filter(array_contains(to_array_literal(boundaries), key))
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over groups sorted in ascending order. Chain methods, then call `result`.

    All operations in a chain share a single shuffle.
    """

    _rows: DataFrame
    _order_by: list[str]
    _by: list[str]
    _ranges: _RangePartitions | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        by: Sequence[str] = (),
        rows: int | None = None,
    ) -> Self:
        """Order `df` by the `order_by` columns, which must form a unique key within each group.

        The keys are read several times, so materialize an input that is expensive to compute.
        Pass `rows` to skip counting the input; it only sizes the ranges and can be approximate.
        Grouped input with at most FEW_ROWS rows in total is not range-partitioned.
        """
        rows = df.count() if rows is None else rows
        if by and rows <= FEW_ROWS:
            return cls(df, list(order_by), list(by))
        num_ranges = min(
            compute_task_count(df.sparkSession, rows, ROWS_PER_RANGE), MAX_RANGES
        )
        ranges = _partition_by_range(df, [*by, *order_by], rows, num_ranges)
        return cls(
            ranges.rows.repartitionById(num_ranges, _RANGE_COLUMN),
            list(order_by),
            list(by),
            ranges,
        )

    def position(self, name: str = "position", size: str | None = None) -> Self:
        """Add each row's zero-based position in its group and, if `size` is set, the group size."""
        carry_columns = {
            "before": F.sum("_length").over(
                self._across.rowsBetween(*_PRECEDING_FRAME)
            ),
            "size": F.sum("_length").over(self._across.rowsBetween(*_UNBOUNDED_FRAME)),
        }
        local_position = row_number().over(self._within).cast("long") - 1
        new_columns = {name: self._carried("before", lit(0)) + local_position}
        if size:
            new_columns[size] = self._carried(
                "size", count("*").over(self._within.rowsBetween(*_UNBOUNDED_FRAME))
            )
        return self._extend(
            new_columns, self._carry([count("*").alias("_length")], carry_columns)
        )

    def running_totals(self, *columns: str) -> Self:
        """For each column `x`, add `running_x` (current row included) and the group's `total_x`."""
        carry_columns, new_columns = {}, {}
        for name in columns:
            total = F.sum(name)
            carry_columns[f"before_{name}"] = total.over(
                self._across.rowsBetween(*_PRECEDING_FRAME)
            )
            carry_columns[f"total_{name}"] = total.over(
                self._across.rowsBetween(*_UNBOUNDED_FRAME)
            )
            running_total, segment_total = (
                total.over(self._within.rowsBetween(*frame))
                for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
            )
            new_columns[f"running_{name}"] = (
                self._carried(f"before_{name}", lit(0)) + running_total
            )
            new_columns[f"total_{name}"] = self._carried(f"total_{name}", segment_total)
        return self._extend(
            new_columns,
            self._carry([F.sum(x).alias(x) for x in columns], carry_columns),
        )

    def successor(self, column: str, name: str) -> Self:
        """Add the next row's `column` as `name`, or null for the last row of a group."""
        next_row = lead(struct(column)).over(self._within)
        next_value = when(next_row.isNotNull(), next_row[column]).otherwise(
            self._carried("next", lit(None))
        )
        if self._ranges is None:
            return self._extend({name: next_value}, None)
        carry_df = self._ranges.cuts.select(
            struct((col(_RANGE_COLUMN) - 1).alias(_RANGE_COLUMN), *self._by).alias(
                "_piece"
            ),
            struct(col(column).alias("next")).alias("_carry"),
        )
        return self._extend({name: next_value}, carry_df)

    def result(self) -> DataFrame:
        """Return the input DataFrame with the added columns."""
        return self._rows.drop(_RANGE_COLUMN)

    @property
    def _within(self) -> WindowSpec:
        segment_keys = self._by if self._ranges is None else [_RANGE_COLUMN, *self._by]
        return Window.partitionBy(*segment_keys).orderBy(*self._order_by)

    @property
    def _across(self) -> WindowSpec:
        """Window over the segments of one group, of which there are at most MAX_RANGES."""
        global_key = col(_RANGE_COLUMN) >= 0
        return Window.partitionBy(*self._by or [global_key]).orderBy(_RANGE_COLUMN)

    def _carried(self, name: str, default: Column) -> Column:
        return default if self._ranges is None else coalesce(f"_carry.{name}", default)

    def _carry(
        self, segment_aggs: list[Column], carry_columns: dict[str, Column]
    ) -> DataFrame | None:
        """Evaluate the `carry_columns` windows over `segment_aggs` for multi-segment groups."""
        if self._ranges is None:
            return None
        return (
            self._ranges.rows.groupBy(_RANGE_COLUMN, *self._by)
            .agg(*segment_aggs)
            .select(
                struct(_RANGE_COLUMN, *self._by).alias("_piece"),
                struct(
                    *(value.alias(name) for name, value in carry_columns.items())
                ).alias("_carry"),
                count("*")
                .over(self._across.rowsBetween(*_UNBOUNDED_FRAME))
                .alias("_pieces"),
            )
            .filter(col("_pieces") > 1)
            .drop("_pieces")
        )

    def _extend(
        self, new_columns: dict[str, Column], carry_df: DataFrame | None
    ) -> Self:
        df = self._rows
        if carry_df is not None:
            join_condition = struct(_RANGE_COLUMN, *self._by) == col("_piece")
            df = df.join(broadcast(carry_df), join_condition, "left")
        return replace(self, _rows=df.withColumns(new_columns).drop("_piece", "_carry"))


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    size: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based `position` within each group, and optionally the group size."""
    return OrderedGroups.of(df, order_by, by, rows).position(size=size).result()


def split_replication_ranges(df: DataFrame, num_copies: Column) -> DataFrame:
    """Split each row's `num_copies` into chunks from `start` (inclusive) to `stop` (exclusive).

    Shuffling by `start` before replicating spreads a heavily replicated row across tasks.
    """
    chunk_starts = sequence(lit(0).cast("long"), col("stop") - 1, lit(COPIES_PER_RUN))
    return (
        df.withColumn("stop", num_copies)
        .filter(col("stop") > 0)
        .withColumn("start", explode(chunk_starts))
        .withColumn("stop", least("stop", col("start") + COPIES_PER_RUN))
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank`.

    Each partition is limited to `k` rows per group before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if not by:
        return df.orderBy(*order_by).limit(k).withColumn("rank", rank)
    return df.withColumn("rank", rank).filter(col("rank") <= k)
