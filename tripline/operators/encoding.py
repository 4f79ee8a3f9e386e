"""Ordinal and one-hot encoding of categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from tripline.functions.vectors import assemble_vector, one_hot_encode
from tripline.operators.lookups import Lookup
from tripline.operators.ordering import with_position
from tripline.operators.profiling import unpivot
from tripline.runtime import collect_bounded, materialize_with_metrics

# A dense vector of this length takes 8 MB.
MAX_INDICATORS = 1_000_000


def ordinal_encode(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    code_nulls: bool = False,
    with_levels: bool = False,
    values: DataFrame | None = None,
) -> DataFrame:
    """Encode each column as its zero-based rank among the group's distinct values, sorted as text.

    Nulls stay null, or get the first code if `code_nulls` is set. `with_levels` adds each column
    `x`'s cardinality as `x_levels`. There is no limit on cardinality. Passing the categories as
    `values`, with the `by` columns plus `column` and `value`, avoids a scan of `df`.
    """

    def to_string_key(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(concat(lit("="), value), lit("")) if code_nulls else value

    if values is None:
        values = unpivot(
            df, {name: to_string_key(name) for name in columns}, "column", by
        )
    values, count = materialize_with_metrics(
        values.filter(col("value").isNotNull()).distinct()
    )
    codes = Lookup.of(
        with_position(values, ["value"], [*by, "column"], "levels", count)
    )

    def encode_column(input_df: DataFrame, name: str) -> DataFrame:
        column_codes = codes.part(
            lambda table: table.filter(col("column") == name).selectExpr(
                *by,
                "value AS _value",
                "position AS _code",
                f"levels AS `{name}_levels`",
            )
        )
        keyed_df, base_df = (
            table.withColumn("_value", to_string_key(name)) for table in (input_df, df)
        )
        joined_df = column_codes.attach(
            keyed_df, [*by, "_value"], "left", same_keys=base_df
        )
        return joined_df.drop(name, "_value").withColumnRenamed("_code", name)

    encoded_df = df
    for name in columns:
        encoded_df = encode_column(encoded_df, name)
    return encoded_df.select(
        *df.columns, *(f"{name}_levels" for name in columns if with_levels)
    )


def category_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the distinct non-null values of each string column, sorted in byte order."""
    values = (
        unpivot(df, {name: col(name) for name in columns}, "column").dropna().distinct()
    )
    rows = collect_bounded(
        values, MAX_INDICATORS, "category values; use rank codes for ids"
    )
    return {
        name: sorted(value for column, value in rows if column == name)
        for name in columns
    }


def one_hot_vector(numeric_cols: Sequence[str], levels: dict[str, list[str]]) -> Column:
    """Build a vector of the numeric columns followed by the one-hot encoded categorical columns."""
    indicators = (one_hot_encode(col(name), values) for name, values in levels.items())
    return concat(assemble_vector(numeric_cols), *indicators)
