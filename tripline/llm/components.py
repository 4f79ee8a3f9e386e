"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tripline.operators.lookups import Lookup
from tripline.runtime import materialize


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each `node` has exactly one root and never appears as a `root` itself."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), count("*").alias("edges")
    )
    return degrees.filter((col("is_node") == 1) & (col("edges") > 1)).count() == 0


def _build_min_root_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup.of(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node; a component's root is its smallest node.

    `edges` has the same columns, in either direction and of any orderable type. Neighbours are only
    aggregated and joined, never collected. The iteration count is logarithmic in path length.
    """
    edges = materialize(
        edges.filter(col("node") != col("root"))
        .select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        large_star = _build_min_root_lookup(edges, "root").attach(
            edges, ["root"], "left"
        )
        large_star = large_star.select("node", coalesce("lowest", "root").alias("root"))
        min_roots = _build_min_root_lookup(large_star, "node")
        former_roots = min_roots.attach(large_star, ["node"], same_keys=edges).filter(
            "root != lowest"
        )
        small_star = min_roots.table.union(former_roots.select("root", "lowest"))
        edges = materialize(small_star.toDF("node", "root").distinct())
    return edges
