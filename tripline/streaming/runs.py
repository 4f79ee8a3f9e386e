"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripline.sources.store import Store
from tripline.sources.tables import stream_table
from tripline.streaming.sinks import BatchTable, latest_value_aggregates

# Use RocksDB to keep unbounded state on executor disks instead of the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query copies the config when it starts."""
    with _query_start_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamRun:
    """The input directory, output store and trigger settings of a streaming job."""

    store: Store
    data_dir: str
    files_per_batch: int | None = None
    poll_seconds: float | None = None

    def source(self, table_name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return stream_table(
            self.store.spark, self.data_dir, table_name, self.files_per_batch
        )

    def process(
        self, writer: DataStreamWriter, name: str, growing_state: bool = False
    ) -> None:
        """Run the query, resuming from the checkpoint for `name` if one exists.

        Blocks until all available input is processed or, if polling, until the query is stopped.
        """
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        with _temporary_conf(
            self.store.spark, ROCKSDB_STATE_STORE_CONF if growing_state else {}
        ):
            query = writer.start(checkpointLocation=self.store.path(f"progress/{name}"))
        query.awaitTermination()

    def keep_current(
        self, aggregate: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        """Run a streaming aggregation, upsert each batch's updated groups and return the table."""
        value_columns = [column for column in aggregate.columns if column not in keys]
        table = BatchTable(
            self.store,
            name,
            aggregate.schema.toDDL(),
            keys,
            latest_value_aggregates(*value_columns),
        )
        writer = aggregate.writeStream.outputMode("update").foreachBatch(table.upsert)
        self.process(writer, name, growing_state=True)
        return table.read()
