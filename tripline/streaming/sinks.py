"""Idempotent streaming sinks: a micro-batch replayed after a restart is applied only once."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by

from tripline.runtime import create_single_partition_df
from tripline.sources.store import Store

BATCHES_PER_COMPACTION = 16

_VERSION = "version"
_WHOLE, _CHANGES = "whole", "changes"


def latest_value_aggregates(*columns: str) -> list[Column]:
    """Build `BatchTable.merge` aggregates that keep the latest values for each key."""
    return [max_by(name, _VERSION).alias(name) for name in columns]


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one directory per micro-batch, overwritten if that batch is replayed.

    A directory holds either a full snapshot or the batch's changes. Reads start from the latest
    snapshot and apply subsequent changes, combining the rows of each key with the `merge`
    aggregates. Only fully written directories are visible to readers.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str] = ()
    merge: Sequence[Column] = ()

    def publish(self, snapshot: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the table as of this batch."""
        self.store.save(
            f"{self.name}/{_VERSION}={_format_version(batch_id, _WHOLE)}", snapshot
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch's rows."""
        self.store.save(
            f"{self.name}/{_VERSION}={_format_version(batch_id, _CHANGES)}", df
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert by key, writing only the changes except when periodically compacting the table."""
        if (batch_id + 1) % BATCHES_PER_COMPACTION:
            self.append(changes, batch_id)
        else:
            versioned_changes = changes.withColumn(
                _VERSION, lit(_format_version(batch_id, _CHANGES))
            )
            self.publish(
                self._merged(
                    versioned_changes.unionByName(self._rows(self._folders(batch_id)))
                ),
                batch_id,
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's latest state, or its state prior to batch ID `before` if given."""
        paths = self._folders(before)
        df = self._rows(paths)
        return self._merged(df) if self.keys and len(paths) > 1 else df.drop(_VERSION)

    def _folders(self, before: float) -> list[str]:
        paths = []
        for version_dir in sorted(self.store.complete(f"{self.name}/*"), reverse=True):
            batch_id, version_type = version_dir.removeprefix(f"{_VERSION}=").split("-")
            if int(batch_id) < before:
                paths.append(self.store.path(f"{self.name}/{version_dir}"))
                if version_type == _WHOLE:
                    break
        return paths

    def _rows(self, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = f"{self.schema}, {_VERSION} string"
        if not paths:
            return create_single_partition_df(spark, [], schema)
        reader = spark.read.schema(schema).option(
            "basePath", self.store.path(self.name)
        )
        return reader.parquet(*paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.merge)


def _format_version(batch_id: int, version_type: str) -> str:
    return f"{batch_id:012d}-{version_type}"
