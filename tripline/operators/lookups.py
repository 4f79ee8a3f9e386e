"""Skew-aware joins against per-key lookup tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tripline.functions.draws import explode_buckets
from tripline.runtime import materialize, materialize_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 1_000_000
SALT = "_salt"


def _estimate_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression estimating the in-memory size of a value of the given type."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"16L + 8L * coalesce(array_size({value}), 0)"
    if isinstance(kind, ArrayType):
        item_sql = _estimate_bytes_sql("item", kind.elementType)
        return f"16L + coalesce(aggregate({value}, 0L, (size, item) -> size + {item_sql}), 0)"
    return "8L"


def _estimate_row_bytes(df: DataFrame) -> Column:
    return expr(
        " + ".join(
            _estimate_bytes_sql(f"`{field.name}`", field.dataType)
            for field in df.schema
        )
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that is broadcast if small enough, and salted otherwise."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a lookup by materializing `df` and estimating its size."""
        return cls.with_totals(df)[0]

    @classmethod
    def with_totals(cls, df: DataFrame, *sum_cols: Column) -> tuple:
        """Return a lookup for `df`, followed by the sum of each of `sum_cols`."""
        table, num_bytes, *totals = materialize_with_metrics(
            df, _estimate_row_bytes(df), *sum_cols
        )
        return cls(table, num_bytes <= BROADCAST_BYTES), *totals

    @cached_property
    def shared_rows(self) -> Broadcast:
        """A `small` table as a list of dicts for Python tasks, collected and broadcast once."""
        rows = [row.asDict(recursive=True) for row in self.table.collect()]
        return self.table.sparkSession.sparkContext.broadcast(rows)

    def part(self, select: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Filter or project the lookup, re-estimating its size only if it is not `small`."""
        subset_df = select(self.table)
        return Lookup(subset_df, True) if self.small else Lookup.of(subset_df)

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        same_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup table; `how` is `inner`, `left`, `left_semi` or `left_anti`.

        If the table is too large to broadcast, the keys of `rows` are counted first to detect skew.
        Pass `same_keys` to count a cheaper source of those keys, such as `rows` before other joins.
        """
        if self.small:
            return rows.join(broadcast(self.table), list(keys), how)
        salted_df, replicated_df = self.salted(rows, keys, same_keys)
        return salted_df.join(replicated_df.hint("merge"), [*keys, SALT], how).drop(
            SALT
        )

    def salted(
        self, rows: DataFrame, keys: Sequence[str], same_keys: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return `rows` salted in proportion to key frequency, and the table replicated per salt.

        SALT is derived from the partition ID, so it separates duplicate rows and is retry-safe.
        """
        key_hash = xxhash64(*keys)
        skewed_keys = materialize(
            (rows if same_keys is None else same_keys)
            .groupBy(key_hash.alias("_key"))
            .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
        num_salts = coalesce("_salts", lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(broadcast(skewed_keys), key_hash == col("_key"), "left")
            return joined_df.withColumn(SALT, salt).drop("_key", "_salts")

        salted_df = with_salt(rows, spark_partition_id() % num_salts)
        return salted_df, with_salt(self.table, explode_buckets(num_salts))


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` without sending all rows of a skewed key to a single task."""
    return Lookup.of(table).attach(rows, keys, how)
