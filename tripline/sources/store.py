"""Storage for named tables and exports in a job's output directory."""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripline.runtime import collect_bounded, get_checkpoint_dir

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
DEFAULT_LOG_DIR = "tripline-logs"
MAX_PARTITIONS = 100_000
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Store:
    """Named outputs under `folder`, by default a new subdirectory of the checkpoint directory.

    Saving overwrites only the output with that name. Append-only logs are stored in `log_folder`,
    which is `folder` if given, or otherwise a default directory shared across runs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        self.log_folder = (
            folder
            or f"{get_checkpoint_dir(spark).rpartition('/')[0]}/{DEFAULT_LOG_DIR}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output is fully written, based on its success marker."""
        return bool(self.complete(name))

    def complete(self, pattern: str) -> list[str]:
        """Return the base name of each fully written output that matches a glob pattern."""
        return [
            path.getParent().getName()
            for path in self._matches(f"{pattern}/{SUCCESS_MARKER}")
        ]

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored Parquet table. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def load_csv(self, name: str, schema: str) -> DataFrame:
        """Read a stored CSV export, whose header must match `schema`."""
        return self.spark.read.options(**CSV_OPTIONS).csv(
            self.path(name), schema, enforceSchema=False, mode="FAILFAST"
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        self._replacing(df).parquet(self.path(name))
        return self._read_back(name, df)

    def save_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with headers."""
        self._replacing(df).options(**CSV_OPTIONS).csv(self.path(name))

    def save_text(self, name: str, df: DataFrame, line: Column) -> None:
        """Write one line of text per row."""
        self._replacing(df.select(line)).text(self.path(name))

    def log(self, name: str, df: DataFrame, by: str) -> None:
        """Append rows to a log under a new `job_id` partition, so jobs can write concurrently."""
        df.write.partitionBy(by).parquet(
            f"{self.log_folder}/{name}/job_id={uuid.uuid4()}"
        )

    def save_partitions(
        self, name: str, df: DataFrame, by: Sequence[str], rerun_values: Collection = ()
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the full table.

        `rerun_values` lists values of the first `by` column whose existing rows must be deleted
        even if `df` has no new rows for them.
        """
        rerun_dirs = {f"{by[0]}={value}" for value in rerun_values}
        stale_partitions = {
            dirs for dirs in self._partitions(name, by) if dirs[0] in rerun_dirs
        }
        writer = self._replacing(df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*by).parquet(self.path(name))
        if stale_partitions:
            written = collect_bounded(
                df.select(*by).distinct(), MAX_PARTITIONS, "partitions"
            )
            stale_partitions -= {
                tuple(map("{}={}".format, by, values)) for values in written
            }
        for dirs in stale_partitions:
            self._replacing(df.drop(*by).limit(0)).parquet(
                self.path("/".join([name, *dirs]))
            )
        return self._read_back(name, df)

    def resume_partitions(
        self,
        name: str,
        by: str,
        partition_values: Collection[int],
        build: Callable[[list[int]], DataFrame],
    ) -> DataFrame:
        """Return the requested partitions of a stage, computing missing ones with `build`."""
        completed = self.complete(f"{name}/{by}=*")
        missing = [
            value for value in partition_values if f"{by}={value}" not in completed
        ]
        df = build(missing)
        if missing or not completed:
            self.save_partitions(name, df, [by])
            for value in missing:
                marker = self._hadoop_path(f"{name}/{by}={value}/{SUCCESS_MARKER}")
                self._file_system().create(marker).close()
        return self._read_back(name, df).filter(col(by).isin(list(partition_values)))

    @staticmethod
    def _replacing(df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite").option(SUCCESS_MARKER_CONF_KEY, True)

    def _read_back(self, name: str, df: DataFrame) -> DataFrame:
        return self.load(name, df.schema).select(df.columns)

    def _partitions(self, name: str, by: Sequence[str]) -> list[tuple[str, ...]]:
        """List a table's stored partitions, each as a tuple of directory names."""
        paths = self._matches("/".join([name, *(f"{column}=*" for column in by)]))
        return [tuple(path.toString().split("/")[-len(by) :]) for path in paths]

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))

    def _file_system(self):
        return self._hadoop_path("").getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _matches(self, pattern: str) -> list:
        statuses = self._file_system().globStatus(self._hadoop_path(pattern))
        return [status.getPath() for status in statuses or ()]
