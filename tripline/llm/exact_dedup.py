"""Exact deduplication using a digest index that supports incremental inserts and deletes.

Texts are duplicates if they are identical after removing whitespace. The index is sharded by the
SHA-256 of this normalised content. Each shard has a cuckoo filter and a bucket that maps full
digests to their canonical documents. A filter miss proves that a text is new. A hit is verified
against the bucket, and the matching rows are then compared by content. A filter that overflows is
rebuilt from the bucket at twice the size.

Duplicates within an input partition are pre-aggregated into one insert request (a claim), whose
response is joined back to that partition's rows only. This avoids skew: the duplicates of a
frequent text are never all shuffled to a single task.
"""

import math
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    length,
    lower,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
)

from tripline.functions.draws import bucket
from tripline.llm.cuckoo import CuckooFilter
from tripline.llm.documents import (
    WHITESPACE_PATTERN,
    filter_by_verdicts,
    row_key,
    text_or_empty,
)
from tripline.operators.lookups import Lookup
from tripline.runtime import (
    get_parallelism,
    materialize,
    materialize_with_metrics,
    create_single_partition_df,
)
from tripline.sources.store import Store

DIGESTS_PER_SHARD = 100_000

# Row types in a shard: its filter, one entry per indexed digest, and the latest insert responses.
FILTER, ENTRY, ANSWER = range(3)
_SHARD_SCHEMA = """shard long, role int, slots binary, digest binary, part int, keep_id long,
    length int, group_size long, admitted boolean"""


def _normalised_content() -> Column:
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").alias("content")


def _digest() -> Column:
    return unhex(sha2(_normalised_content(), 256)).alias("digest")


def _check_hash_collisions(docs: DataFrame, verdicts: DataFrame) -> None:
    """Raise if rows with different content share a digest, rather than drop one as a duplicate."""
    duplicate_keys = (
        verdicts.filter(col("group_size") > 1).select("key", "text_sha256").distinct()
    )
    texts = docs.select(row_key().alias("key"), "text")
    duplicates = Lookup.of(duplicate_keys).attach(texts, ["key"], same_keys=verdicts)
    contents = duplicates.select("text_sha256", _normalised_content()).distinct()
    if (
        num_collisions := contents.groupBy("text_sha256")
        .count()
        .filter(col("count") > 1)
        .count()
    ):
        raise ValueError(f"{num_collisions} digests are shared by different texts")


class _Shard:
    """One shard's cuckoo filter and digest entries, loaded into a task's memory."""

    def __init__(self, key: tuple[pa.Scalar], stored: pa.Table):
        rows = stored.to_pylist()
        self.number = key[0].as_py()
        self.layout = stored.schema
        self.bucket = {row["digest"]: row for row in rows if row["role"] == ENTRY}
        slots = [row["slots"] for row in rows if row["role"] == FILTER]
        self.filter = (
            CuckooFilter.from_bytes(*slots) if slots else CuckooFilter.of(self.bucket)
        )

    def find(self, digest: bytes) -> dict | None:
        return self.bucket.get(digest) if digest in self.filter else None

    def add(self, entry: dict) -> None:
        self.bucket[entry["digest"]] = entry
        if not self.filter.add(entry["digest"]):
            self.filter = CuckooFilter.of(self.bucket, 2 * self.filter.buckets)

    def remove(self, digest: bytes) -> None:
        del self.bucket[digest]
        self.filter.remove(digest)

    def rows(self, responses: list[dict]) -> pa.Table:
        filter_row = {
            "shard": self.number,
            "role": FILTER,
            "slots": self.filter.to_bytes(),
        }
        return pa.Table.from_pylist(
            [filter_row, *self.bucket.values(), *responses], self.layout
        )


def _insert_into_shard(
    key: tuple[pa.Scalar], claims: pa.Table, stored: pa.Table
) -> pa.Table:
    """Upsert claims in priority order and return the shard's rows plus one response per claim."""
    shard, entries = _Shard(key, stored), []
    responses = claims.sort_by(
        [("length", "descending"), ("keep_id", "ascending")]
    ).to_pylist()
    for claim in responses:
        entry = shard.find(claim["digest"])
        claim["admitted"] = entry is None
        if entry is None:
            shard.add(entry := claim | {"role": ENTRY, "part": None, "group_size": 0})
        entry["group_size"] += claim["group_size"]
        entries.append(entry)
    for claim, entry in zip(responses, entries):
        claim.update(
            role=ANSWER, keep_id=entry["keep_id"], group_size=entry["group_size"]
        )
    return shard.rows(responses)


def _delete_from_shard(
    key: tuple[pa.Scalar], digests: pa.Table, stored: pa.Table
) -> pa.Table:
    shard = _Shard(key, stored)
    for digest in filter(shard.find, digests["digest"].to_pylist()):
        shard.remove(digest)
    return shard.rows([])


@dataclass(frozen=True)
class DigestIndex:
    """An immutable, sharded index of corpus digests. `live` is the number of indexed digests."""

    table: DataFrame
    shards: int = 0
    live: int = 0

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create an empty index."""
        return cls(create_single_partition_df(spark, [], _SHARD_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load an index written by `save`."""
        store = Store(spark, directory)
        return cls(store.load("shards", _SHARD_SCHEMA), *store.load("layout").first())

    def save(self, directory: str) -> None:
        """Write the index as Parquet. `directory` must not be the one it was loaded from."""
        store = Store(self.table.sparkSession, directory)
        metadata = create_single_partition_df(
            store.spark, [(self.shards, self.live)], "shards long, live long"
        )
        store.save("shards", self.table)
        store.save("layout", metadata)

    def insert(
        self, docs: DataFrame, verify: bool = True
    ) -> tuple["DigestIndex", DataFrame]:
        """Insert documents and return the new index and each row's verdict with its `row_key`.

        An indexed text keeps its canonical document. For a new text, the longest row in code points
        is kept, with ties broken by smallest id. `group_size` counts all rows seen since the text
        was indexed. `verify` rescans `docs` to check its duplicates for hash collisions. Matching
        digests are trusted if it is off, and for texts from earlier calls, which are not stored.
        """
        rows, num_rows = materialize_with_metrics(
            docs.select(
                row_key().alias("key"),
                length(text_or_empty()).alias("length"),
                _digest(),
                spark_partition_id().alias("part"),
            )
        )
        rank_window = Window.partitionBy("digest", "part").orderBy(
            desc("length"), "key"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows = rows.select(
            "*",
            (row_number().over(rank_window) == 1).alias("claimant"),
            count("*").over(full_window).alias("group_size"),
        )
        keep_id = col("key.doc_id").cast("long").alias("keep_id")
        claims = rows.filter("claimant").select(
            "digest", "part", keep_id, "length", "group_size"
        )
        index, responses = self._change(claims, num_rows, _insert_into_shard)
        responses = responses.select(
            "digest", "part", "keep_id", "group_size", "admitted"
        )
        verdicts = (
            rows.drop("group_size")
            .join(responses, ["digest", "part"])
            .select(
                "key.doc_id",
                "keep_id",
                "group_size",
                (col("claimant") & col("admitted")).alias("kept"),
                lower(F.hex("digest")).alias("text_sha256"),
                "key",
            )
        )
        if verify:
            verdicts = materialize(verdicts)
            _check_hash_collisions(docs, verdicts)
        return index, verdicts

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index without the texts in `docs`, so they are treated as new again."""
        digests, num_digests = materialize_with_metrics(
            docs.select(_digest()).distinct()
        )
        return self._change(digests, num_digests, _delete_from_shard)[0]

    def _change(
        self, requests: DataFrame, num_rows: int, update_shard
    ) -> tuple["DigestIndex", DataFrame]:
        """Apply `update_shard` to each shard and its requests, resharding first if needed."""
        stored, num_shards, parallelism = (
            self.table,
            self.shards,
            get_parallelism(requests.sparkSession),
        )
        required_shards = math.ceil((self.live + num_rows + 1) / DIGESTS_PER_SHARD)
        if required_shards > num_shards:
            num_shards = max(required_shards, 2 * num_shards, 4 * parallelism)
            entries = stored.filter(col("role") == ENTRY)
            stored = entries.withColumn("shard", bucket(num_shards, "digest"))
        num_partitions = max(parallelism, required_shards)
        request_groups, stored_groups = (
            df.repartition(num_partitions, "shard").groupBy("shard")
            for df in (
                requests.withColumn("shard", bucket(num_shards, "digest")),
                stored,
            )
        )
        shard_rows = request_groups.cogroup(stored_groups).applyInArrow(
            update_shard, _SHARD_SCHEMA
        )
        updated, num_digests = materialize_with_metrics(
            shard_rows, (col("role") == ENTRY).cast("int")
        )
        is_response = col("role") == ANSWER
        return DigestIndex(
            updated.filter(~is_response), num_shards, num_digests
        ), updated.filter(is_response)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Null, empty and whitespace-only texts are duplicates of each other; long texts are hashed in
    full. Exactly one row per group is kept: the longest, with ties broken by smallest id, nulls
    last. Repeated rows are each counted. Empty input gives empty output; other columns are ignored.
    """
    return DigestIndex.empty(docs.sparkSession).insert(docs)[1].drop("key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns regardless of name."""
    return filter_by_verdicts(
        docs, DigestIndex.empty(docs.sparkSession).insert(docs)[1]
    )
