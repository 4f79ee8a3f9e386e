"""Exact order statistics, box plots and histograms, computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from tripline.functions.numeric import integer_divide
from tripline.operators.lookups import lookup_join
from tripline.operators.ordering import OrderedGroups
from tripline.runtime import materialize_with_metrics

WHISKER_IQR_MULTIPLIER = 1.5

# An IQR small enough to require more bins than this is only floating-point error.
MAX_BINS = 1e14


class Distribution:
    """The per-group distribution of a column's non-null values, stored as (`value`, `rows`) pairs.

    If a `weight` column is given, each input row is counted that many times.
    """

    def __init__(
        self, df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
    ):
        self.by = list(by)
        self.counts, num_distinct = materialize_with_metrics(
            df.filter(col(column).isNotNull())
            .groupBy(*by, col(column).alias("value"))
            .agg(F.sum(weight or lit(1)).alias("rows"))
        )
        ordered = OrderedGroups.of(self.counts, ["value"], by, num_distinct)
        self._groups = ordered.running_totals("rows").result().groupBy(*by)

    def quartiles(self) -> DataFrame:
        """Return each group's `size`, `minimum`, `q1`, `median`, `q3` and `maximum`."""
        return self._groups.agg(
            F.sum("rows").alias("size"),
            F.min("value").alias("minimum"),
            _interpolate_quantile(0.25).alias("q1"),
            _interpolate_quantile(0.5).alias("median"),
            _interpolate_quantile(0.75).alias("q3"),
            F.max("value").alias("maximum"),
        )

    def cuts(self, bins: int) -> DataFrame:
        """Return each group's quantile cut points and cumulative row counts.

        `cuts` holds the values at zero-based ranks floor(i * size / bins), for 0 < i < bins.
        `filled` holds the number of rows up to and including each cut, followed by the group size.
        """
        ranks = [integer_divide(col("total_rows") * i, bins) for i in range(1, bins)]
        cumulative_counts = [_value_at_rank(rank, "running_rows") for rank in ranks]
        return self._groups.agg(
            array(*map(_value_at_rank, ranks)).alias("cuts"),
            array(*cumulative_counts, F.sum("rows")).alias("filled"),
        )

    def percentile_bins(self, bins: int) -> DataFrame:
        """Return the `upper_cut` (null for the last bin) and number of `rows` per group and `bin`."""
        bin_index = col("bin")
        return (
            self.cuts(bins)
            .select("*", posexplode("filled").alias("bin", "up_to"))
            .select(
                *self.by,
                "bin",
                get("cuts", bin_index).alias("upper_cut"),
                (col("up_to") - coalesce(get("filled", bin_index - 1), lit(0))).alias(
                    "rows"
                ),
            )
        )

    def box_stats(self) -> DataFrame:
        """Return each group's size, quartiles, whiskers and outlier count.

        The whiskers are the most extreme values within 1.5 IQR of the quartiles.
        """
        value = col("value")
        fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
        above_lower_fence = value >= col("q1") - fence_offset
        below_upper_fence = value <= col("q3") + fence_offset
        return (
            lookup_join(self.counts, self.quartiles(), self.by)
            .groupBy(*self.by, "size", "q1", "median", "q3")
            .agg(
                F.min(when(above_lower_fence, value)).alias("low_whisker"),
                F.max(when(below_upper_fence, value)).alias("high_whisker"),
                F.sum(
                    when(above_lower_fence & below_upper_fence, 0).otherwise(
                        col("rows")
                    )
                ).alias("outliers"),
            )
        )

    def histogram(self) -> DataFrame:
        """Return each group's non-empty equal-width bins: `bin`, both edges and `rows`.

        The bin width is the smaller of the Sturges and Freedman-Diaconis estimates. Each bin
        includes its lower edge, and the last bin also includes its upper edge.
        """
        minimum = col("minimum")
        span = col("maximum") - col("minimum")
        fd_width = 2 * (col("q3") - col("q1")) / cbrt("size")
        width = least(
            span / (log2("size") + 1), when(fd_width > span / MAX_BINS, fd_width)
        )
        bin_specs = self.quartiles().withColumn(
            "bins", greatest(ceil(try_divide(span, width)), lit(1))
        )
        value = col("value")
        num_bins = col("bins")
        estimated_bin = col("guess")

        def get_edge(index: Column) -> Column:
            return when(index == num_bins, col("maximum")).otherwise(
                minimum + index * (span / num_bins)
            )

        # Rounding in the division can put a value on an edge one bin off, so check against the edges.
        corrected_bin = (
            estimated_bin
            + (value >= get_edge(estimated_bin + 1)).cast("int")
            - (value < get_edge(estimated_bin)).cast("int")
        )
        return (
            lookup_join(self.counts, bin_specs, self.by)
            .withColumn("guess", floor(try_divide(value - minimum, span) * num_bins))
            .withColumn("bin", least(corrected_bin, num_bins - 1))
            .groupBy(
                *self.by,
                "bin",
                get_edge(col("bin")).alias("lower_edge"),
                get_edge(col("bin") + 1).alias("upper_edge"),
            )
            .agg(F.sum("rows").alias("rows"))
        )


def _value_at_rank(rank: Column, column: str = "value") -> Column:
    contains_rank = rank.between(
        col("running_rows") - col("rows"), col("running_rows") - 1
    )
    return F.max(when(contains_rank, col(column)))


def _interpolate_quantile(quantile: float) -> Column:
    rank = (col("total_rows") - 1) * quantile
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def bin_number(value: Column, cut_points: Sequence[Column | float]) -> Column:
    """Count the cut points strictly below `value`; a value on a cut point gets the lower bin."""
    return sum(((value > cut_point).cast("int") for cut_point in cut_points), lit(0))


def approximate_percentiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percents: Sequence[int],
    relative_error: float = 1e-4,
) -> DataFrame:
    """Return a `cut` per group and `percent`, with rank error at most `relative_error` * `size`."""
    cut_points = percentile_approx(
        column, [percent / 100 for percent in percents], round(1 / relative_error)
    )
    return (
        df.groupBy(*by)
        .agg(count(column).alias("size"), cut_points.alias("cuts"))
        .select(*by, "size", posexplode("cuts").alias("place", "cut"))
        .select(*by, lit(list(percents))[col("place")].alias("percent"), "size", "cut")
    )
