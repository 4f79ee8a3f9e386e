"""Weighted corpus mixing by upsampling and downsampling sources, using only DataFrame operations.

Target word counts are computed by water-filling: the budget is allocated in proportion to source
weights, sources are capped at their maximum epochs, and the excess is redistributed until no cap is
exceeded. Each source is repeated for its whole epochs. The fractional epoch is sampled in seeded
hash order to the nearest document, so a source misses its target by at most half a document.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from tripline.llm.documents import WORD_PATTERN, text_or_empty
from tripline.operators.lookups import Lookup
from tripline.runtime import materialize_with_metrics

ROWS_PER_STRATUM = 100_000
MIN_STRATUM_BITS = 8


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw")


def solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of `weight` that fill the budget, subject to each source's `cap`.

    If the caps sum to less than the budget, return a value at which every source is capped.
    """
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        num_capped, capped_words, uncapped_weight = (
            sources.filter(col("weight") > 0)
            .agg(
                count_if(is_capped),
                F.sum(when(is_capped, col("cap")).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if num_capped == prev_num_capped or uncapped_weight is None:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, num_rows: int, quotas: DataFrame
) -> DataFrame:
    """Find each source's hash cutoff (`last_draw`) whose sample is closest to `quota` words.

    Documents are stratified by the leading bits of their sampling hash. Cumulative word counts
    identify the stratum where the quota is reached, and only that stratum's documents are sorted,
    regardless of the source's size.
    """
    stratum_bits = max(MIN_STRATUM_BITS, (num_rows // ROWS_PER_STRATUM).bit_length())
    doc_sizes = doc_sizes.withColumn("stratum", shiftright("draw", 64 - stratum_bits))
    word_count = F.sum("size").alias("words")

    def remaining_quota(order_col: str) -> Column:
        running_total = F.sum("words").over(
            Window.partitionBy("origin").orderBy(order_col)
        )
        return col("quota") - (running_total - col("words"))

    strata = (
        doc_sizes.groupBy("origin", "stratum").agg(word_count).join(quotas, "origin")
    )
    cutoff_strata = Lookup.of(
        strata.withColumn("quota", remaining_quota("stratum"))
        .filter((col("quota") > 0) & (col("quota") <= col("words")))
        .drop("words")
    )
    fallback_cutoff = try_subtract(
        shiftleft(F.min("stratum"), 64 - stratum_bits), lit(1)
    )
    return (
        cutoff_strata.attach(doc_sizes, ["origin", "stratum"])
        .groupBy("origin", "stratum", "quota", "draw")
        .agg(word_count)
        .withColumn(
            "chosen", when(remaining_quota("draw") > col("words") / 2, col("draw"))
        )
        .groupBy("origin")
        .agg(coalesce(F.max("chosen"), fallback_cutoff).alias("last_draw"))
    )


@dataclass(frozen=True)
class Mix:
    """Sampling plan for document repeat counts. `sources` has a row per source with its `target`."""

    docs: DataFrame
    sized: DataFrame
    sources: Lookup
    seed: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_ratio: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
    ) -> Self:
        """Allocate `budget_ratio` times the word count of `docs` using (`source`, `weight`) rows.

        Null is treated as a regular source. Sources with no words or no positive weight get no
        allocation, and multiple weights for a source are summed. Null or empty text has size 0;
        long text is counted and sampled without truncation. IDs may be null. Rows with the same ID
        and text are each counted and get the same number of copies. Empty input gives an empty
        mix. Other columns, row order and partitioning do not affect the result.
        """
        if budget_ratio < 0 or max_epochs < 0:
            raise ValueError("budget_ratio and max_epochs cannot be negative")
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes, num_rows = materialize_with_metrics(
            docs.select("doc_id", _source_join_key(), word_count, _sampling_hash(seed))
        )
        sources, total_words = materialize_with_metrics(
            doc_sizes.select("origin", "size")
            .unionByName(
                weights.select(_source_join_key(), "weight"), allowMissingColumns=True
            )
            .groupBy("origin")
            .agg(
                F.sum("size").alias("source_size"),
                greatest(F.sum("weight"), lit(0.0)).alias("weight"),
            )
            .filter(col("source_size").isNotNull())
            .withColumn("cap", col("source_size") * float(max_epochs)),
            col("source_size"),
        )
        target = least(
            "cap",
            col("weight") * solve_words_per_weight(sources, budget_ratio * total_words),
        )
        epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
        sources = sources.withColumns({"target": target, "whole_epochs": epochs})
        quotas = sources.select(
            "origin", (target - epochs * col("source_size")).alias("quota")
        )
        sampling_plan = sources.join(
            _find_sampling_cutoffs(doc_sizes, num_rows, quotas), "origin", "left"
        )
        return cls(docs, doc_sizes, Lookup.of(sampling_plan), seed)

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        joined = self.sources.attach(df, ["origin"], same_keys=self.sized)
        return joined.withColumn("copies", col("whole_epochs") + extra_copy)

    def decisions(self) -> DataFrame:
        """Return each row's `size`, source size and `target`, sampled words and copy count."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self.sized).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row by its copy count."""
        keyed_docs = self.docs.select(
            _source_join_key(), _sampling_hash(self.seed), struct("*").alias("row")
        )
        copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed_docs).select("row", copies).select("row.*")


def cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Return (`source`, `weight`) rows, assigned round-robin in code point order, nulls last."""
    sorted_sources, _ = materialize_with_metrics(
        docs.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .withColumn("range", spark_partition_id())
    )
    global_window = Window.partitionBy(col("range") >= 0).orderBy("range")
    offset = (F.sum("count").over(global_window) - col("count")).alias("earlier")
    partition_offsets = sorted_sources.groupBy("range").count().select("range", offset)
    local_row_number = row_number().over(
        Window.partitionBy("range").orderBy(asc_nulls_last("source"))
    )
    weight_index = ((col("earlier") + local_row_number - 1) % len(weights)).cast("int")
    with_offsets = sorted_sources.join(broadcast(partition_offsets), "range")
    return with_offsets.select(
        "source", lit(list(weights))[weight_index].alias("weight")
    )
