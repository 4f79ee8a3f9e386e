"""Operators for grouped, ordered series with heavily skewed lengths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lead, sequence, when

from tripline.functions.labels import flag
from tripline.functions.numeric import integer_divide, snap_to_zero
from tripline.functions.vectors import aggregate_elementwise
from tripline.operators.lookups import Lookup, lookup_join
from tripline.operators.ordering import OrderedGroups
from tripline.runtime import materialize, materialize_with_metrics

CHUNK_STEPS = 65_536


def split_at_first_event(
    df: DataFrame, is_event: Column, order: str, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a `split` column: `test` from each group's first event onward, otherwise `train`.

    Returns the DataFrame and its row count, which is computed in the same pass.
    """
    first_event = F.min(when(is_event, col(order))).alias("_first_event")
    group_stats = df.groupBy(*by).agg(first_event, count("*").alias("_rows"))
    event_lookup, row_count = Lookup.with_totals(group_stats, col("_rows"))
    split = when(col(order) >= col("_first_event"), "test").otherwise("train")
    return (
        event_lookup.attach(df, by, "left").select(*df.columns, split.alias("split")),
        row_count,
    )


def flagged_runs(
    df: DataFrame,
    is_flagged: Column,
    order: str,
    by: Sequence[str],
    agg_exprs: Sequence[Column] = (),
    rows: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive flagged rows in each group (gaps and islands).

    For an `order` column `x`, each row has a zero-based `run` index, `first_x`, `last_x` and the
    `agg_exprs` aggregates. Runs are keyed by the running count of unflagged rows, so neither a run
    nor a group has to fit in a single task.
    `df` is scanned several times; pass its row count as `rows`, if known, to skip counting it.
    """
    first_col = f"first_{order}"
    last_col = f"last_{order}"
    ordered = OrderedGroups.of(
        df.withColumn("_quiet", 1 - flag(is_flagged)), [order], by, rows
    )
    runs, run_count = materialize_with_metrics(
        ordered.running_totals("_quiet")
        .result()
        .filter(col("_quiet") == 0)
        .groupBy(*by, "running__quiet")
        .agg(F.min(order).alias(first_col), F.max(order).alias(last_col), *agg_exprs)
        .drop("running__quiet")
    )
    numbered_runs = (
        OrderedGroups.of(runs, [first_col], by, run_count).position("run").result()
    )
    return numbered_runs.select(*by, "run", *runs.drop(*by).columns)


def compute_block_means(
    df: DataFrame,
    column: str,
    width: int,
    length: int,
    by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Average a vector column element-wise over blocks of `length` rows, ordered by `position`.

    Returns one row per group and `block`, with the row count as `readings`, the means under the
    input column name, and any `extra_aggs`. A trailing partial block is kept.
    """
    if length < 1:
        raise ValueError(f"a block needs at least one row, not {length}")
    return df.groupBy(*by, integer_divide(col("position"), length).alias("block")).agg(
        count("*").alias("readings"),
        aggregate_elementwise("avg", column, width).alias(column),
        *extra_aggs,
    )


def overlapping_chunks(
    df: DataFrame, step_col: str, before: int, after: int
) -> DataFrame:
    """Split series with zero-based steps into overlapping chunks for independent processing.

    Each `chunk` is padded with copies of the preceding `before` rows and the following `after`
    rows. `own` is false for these overlap rows.
    """
    step = col(step_col)
    chunk_ids = sequence(
        integer_divide(step - after, CHUNK_STEPS),
        integer_divide(step + before, CHUNK_STEPS),
    )
    exploded = df.withColumn("chunk", explode(chunk_ids))
    return exploded.withColumn("own", col("chunk") == integer_divide(step, CHUNK_STEPS))


def decompose(
    df: DataFrame, step_col: str, period: int, by: Sequence[str]
) -> DataFrame:
    """Decompose `value` into additive `trend`, `seasonal` and `remainder` components.

    The trend is the centred moving average over one period, or null if any value in the window is
    missing. The seasonal component is the mean detrended value per phase, centred to zero mean.
    """
    half_period, value = period // 2, col("value")
    chunk_window = Window.partitionBy(*by, "chunk").orderBy(step_col)
    end_weight = 1.0 if period % 2 else 0.5
    trend = sum(
        lead(value, offset).over(chunk_window)
        * ((end_weight if abs(offset) == half_period else 1.0) / period)
        for offset in range(-half_period, half_period + 1)
    )
    trend_df = materialize(
        overlapping_chunks(df, step_col, half_period, half_period)
        .withColumn("trend", trend)
        .filter("own")
        .select(*df.columns, "trend", (col(step_col) % period).alias("phase"))
    )
    group_window = Window.partitionBy(*by)
    phase_mean = col("figure")
    seasonal = when(
        count(phase_mean).over(group_window) == period,
        phase_mean - avg(phase_mean).over(group_window),
    )
    seasonal_df = (
        trend_df.groupBy(*by, "phase")
        .agg(avg(value - col("trend")).alias("figure"))
        .select(*by, "phase", seasonal.alias("seasonal"))
    )
    components = {name: col(name) for name in ("value", "trend", "seasonal")}
    components["remainder"] = value - col("trend") - col("seasonal")
    joined = lookup_join(trend_df, seasonal_df, [*by, "phase"]).drop("phase")
    return joined.withColumns(
        {name: snap_to_zero(expr) for name, expr in components.items()}
    )
