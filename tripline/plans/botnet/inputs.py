"""Input selection for the botnet jobs. Transformations support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tripline.functions.labels import BACKGROUND, flow_class
from tripline.sources.tables import read_table

ENDPOINT_COLUMNS = ["srcaddr", "dstaddr", "sport", "dport"]
VOLUME_COLUMNS = ["dur", "totpkts", "totbytes", "srcbytes"]

# An address that sends both infected and normal flows counts as two hosts.
HOST_KEYS = ["infected", "srcaddr"]

# Flows are counted by each endpoint's address and the opposite endpoint's port.
PAIRINGS = {"src_dport": ("srcaddr", "dport"), "dst_sport": ("dstaddr", "sport")}
PAIR_KEYS = ["scenario", "pairing", "address", "port"]


def read_flows(
    spark: SparkSession, data_dir: str, scenarios: Sequence[int] | None = None
) -> DataFrame:
    """Read the `netflows` table from `data_dir`, optionally filtered to `scenarios`."""
    flows = read_table(spark, data_dir, "netflows")
    return flows if scenarios is None else filter_scenarios(flows, scenarios)


def filter_scenarios(df: DataFrame, scenarios: Sequence[int]) -> DataFrame:
    """Filter rows to the given scenarios."""
    return df.filter(col("scenario").isin(list(scenarios)))


def get_labelled_flows(flows: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return non-background flows with no nulls in `required_cols`, adding `infected` (0 or 1)."""
    classified_flows = flows.withColumn("infected", flow_class(col("label")))
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    return classified_flows.filter(is_complete & (col("infected") != BACKGROUND))


def endpoint_counts(flows: DataFrame) -> DataFrame:
    """Count flows per scenario, pairing, address and port."""
    stack_args = ", ".join(
        f"'{name}', {address_col}, {port_col}"
        for name, (address_col, port_col) in PAIRINGS.items()
    )
    stack_expr = f"stack({len(PAIRINGS)}, {stack_args}) AS (pairing, address, port)"
    return (
        flows.selectExpr("scenario", stack_expr)
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("flows"))
    )


def pair_counts(flows: DataFrame) -> DataFrame:
    """Compute `endpoint_counts` for labelled flows with non-null addresses and ports."""
    return endpoint_counts(get_labelled_flows(flows, ENDPOINT_COLUMNS))


def state_symbols(flows: DataFrame) -> DataFrame:
    """Return each host's labelled flows with the connection state as `symbol`."""
    labelled_flows = get_labelled_flows(flows, ["srcaddr", "state"])
    return labelled_flows.select("flow_id", *HOST_KEYS, col("state").alias("symbol"))
