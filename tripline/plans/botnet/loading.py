"""Ingest raw network flow captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripline.functions.labels import flow_class
from tripline.runtime import collect_bounded, run_concurrently
from tripline.sources.exports import (
    CAPTURE_SUFFIX,
    get_valid_records,
    extract_capture_scenario,
    parse_captures,
    rejected,
)
from tripline.sources.schemas import FLOW_FIELDS
from tripline.sources.store import MAX_PARTITIONS, Store
from tripline.sources.tables import read_lines

LINES_PER_SCENARIO = 2**44
FLOWS = "netflows.parquet"
REJECTED = "rejected_lines"


def list_scenarios(df: DataFrame) -> list[int]:
    """Return the sorted distinct scenario IDs, which are the stored tables' partition values."""
    scenario_rows = collect_bounded(
        df.select("scenario").dropna().distinct(), MAX_PARTITIONS, "scenarios"
    )
    return sorted(row.scenario for row in scenario_rows)


def _build_flow_table(parsed: DataFrame) -> DataFrame:
    flows = get_valid_records(parsed).select(
        "line_id",
        "scenario",
        *FLOW_FIELDS,
        flow_class(col("label")).alias("flow_class")
    )
    # Offset by scenario, since line IDs can collide across separately loaded scenarios.
    return flows.withColumn(
        "flow_id", col("scenario") * LINES_PER_SCENARIO + col("line_id")
    )


def load_missing_scenarios(
    store: Store,
    data_dir: str,
    scenarios: Sequence[int] | None = None,
    text_files: bool = False,
) -> Sequence[int]:
    """Ingest scenarios missing from `store`, as in `netflow_load`, and return all requested IDs."""
    lines = read_lines(store.spark, data_dir, "netflow_csv_lines", text_files)
    captures = lines.filter(col("file_path").endswith(CAPTURE_SUFFIX))
    scenario = extract_capture_scenario(col("file_path"))

    def load_scenarios(missing: list[int]) -> DataFrame:
        parsed = parse_captures(
            captures.filter(scenario.isin(missing) | scenario.isNull())
        )
        store.save_partitions(
            REJECTED, rejected(parsed, "scenario"), ["scenario"], missing
        )
        return _build_flow_table(parsed)

    if scenarios is None:
        scenarios = list_scenarios(captures.select(scenario.alias("scenario")))
    store.resume_partitions(FLOWS, "scenario", scenarios, load_scenarios)
    return scenarios


def netflow_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[int] | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Validate the flow captures, map their labels to classes and write a single typed table.

    Writes `netflows.parquet` and `rejected_lines`, so `output_dir` can serve as the `data_dir` of
    the botnet jobs. Overwrites only the loaded scenarios' partitions and returns all stored flows.
    If `text_files` is set, `data_dir` must contain the scenario directories.
    """
    lines = read_lines(spark, data_dir, "netflow_csv_lines", text_files)
    if scenarios is not None:
        lines = lines.filter(
            extract_capture_scenario(col("file_path")).isin(list(scenarios))
        )
    parsed = parse_captures(lines)
    store = Store(spark, output_dir)
    target_scenarios = list_scenarios(parsed) if scenarios is None else scenarios
    stored_flows, _ = run_concurrently(
        lambda: store.save_partitions(
            FLOWS, _build_flow_table(parsed), ["scenario"], target_scenarios
        ),
        lambda: store.save_partitions(
            REJECTED, rejected(parsed, "scenario"), ["scenario"], target_scenarios
        ),
    )
    return stored_flows.drop("flow_id")
