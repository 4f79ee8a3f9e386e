"""Data profiling: value counts, summary statistics and normality tests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    col,
    count,
    count_if,
    exp,
    kurtosis,
    lit,
    log,
    sqrt,
    stack,
    try_divide,
    when,
)

from tripline.functions.numeric import snap_to_zero

MIN_NORMALITY_SAMPLE_SIZE = 8
MIN_P_VALUE = 1e-100


def unpivot(
    df: DataFrame,
    values: Mapping[str, Column],
    key_column: str,
    id_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per input row and entry of `values`, with its `key_column` and `value`."""
    stack_args = [arg for label, value in values.items() for arg in (lit(label), value)]
    return df.select(
        *id_columns, stack(lit(len(values)), *stack_args).alias(key_column, "value")
    )


def value_counts(
    df: DataFrame, dimensions: Mapping[str, Column], hit_condition: Column | None = None
) -> DataFrame:
    """Count `rows` per `dimension` and non-null `value` (cast to string) in a single scan.

    If `hit_condition` is given, also return the number of matching rows (`hits`) and their `rate`.
    """
    string_columns = {name: value.cast("string") for name, value in dimensions.items()}
    counts = (
        unpivot(
            df,
            string_columns,
            "dimension",
            [(lit(False) if hit_condition is None else hit_condition).alias("hit")],
        )
        .filter(col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(count("*").alias("rows"), count_if("hit").alias("hits"))
    )
    if hit_condition is None:
        return counts.drop("hits")
    return counts.withColumn("rate", col("hits") / col("rows"))


def value_summary(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's `missing` count, exact `distinct_values`, `minimum` and `maximum`."""
    return (
        df.groupBy(*by, column)
        .count()
        .groupBy(*by)
        .agg(
            F.sum(when(col(column).isNull(), col("count")).otherwise(0)).alias(
                "missing"
            ),
            count(column).alias("distinct_values"),
            F.min(column).alias("minimum"),
            F.max(column).alias("maximum"),
        )
    )


def normality(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Run the D'Agostino-Pearson normality test on each group.

    Returns `size`, `skewness`, `kurtosis`, `k2` and `p_value`. The statistics are null for groups
    that are constant or too small for the test.
    """
    is_testable = (count(column) >= MIN_NORMALITY_SAMPLE_SIZE) & (
        F.min(column) < F.max(column)
    )
    moments_df = df.groupBy(*by).agg(
        count(column).alias("size"),
        when(is_testable, snap_to_zero(F.skewness(column))).alias("skewness"),
        when(is_testable, kurtosis(column)).alias("kurtosis"),
        when(is_testable, count(column).cast("double")).alias("_n"),
    )
    n = col("_n")
    k2 = _skewness_z(col("skewness"), n) ** 2 + _kurtosis_z(col("kurtosis"), n) ** 2
    p_value = snap_to_zero(exp(-col("k2") / 2), MIN_P_VALUE)
    return moments_df.withColumn("k2", k2).withColumn("p_value", p_value).drop("_n")


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    scaled = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (beta - 1)) - 1
    return asinh(scaled * sqrt((w_squared - 1) / 2)) / sqrt(log(w_squared) / 2)


def _kurtosis_z(excess_kurtosis: Column, n: Column) -> Column:
    """Convert sample excess kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (excess_kurtosis + 6 / (n + 1)) / sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 = sqrt_beta1 * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = cbrt(try_divide(1 - 2 / dof, 1 + standardised * sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / sqrt(2 / (9 * dof))
