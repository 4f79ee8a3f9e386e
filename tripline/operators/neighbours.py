"""An exact k-nearest-neighbour join that avoids a cross join.

Both sides are partitioned by cell of the feature space. A query first searches its own cell, which
gives an upper bound on the distance to its k-th neighbour. It is then replicated only to the other
cells within that bound (none, for most queries), and the neighbour lists are merged.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from tripline.functions.draws import bucket, explode_buckets
from tripline.operators.batches import (
    Columns,
    map_groups,
    to_matrix,
    to_list_array,
    to_vector,
)
from tripline.operators.cell_search import PointSet, kth_squared_distance, search
from tripline.operators.cells import Cells, assign_cell, fit_cells
from tripline.operators.lookups import lookup_join
from tripline.operators.sampling import collect_sample
from tripline.runtime import run_concurrently, materialize, compute_task_count

ROWS_PER_TASK = 200_000
CELLS_PER_TASK = 4
MAX_CELLS = 500_000
SHARD_ROWS = 400_000
NUM_ANCHORS = 512

# A task keeps several copies of a cell in memory, so longer vectors mean fewer rows per cell.
VALUES_PER_CELL = 1_500_000

_QUERY_COLUMNS = ["id", "fold", "label"]
_NEIGHBOURS_SCHEMA = "id long, fold int, label int, neighbours array<struct<squared:double,id:long,label:int>>"


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Return each query's `id`, `fold`, `label` and `neighbours`, sorted by distance, then id.

    Queries have `id`, `fold`, `label` and `features`. Instead of `fold`, candidates have `trains`,
    a bitmask of the folds they are eligible for. Each neighbour holds its `squared` Euclidean
    distance, `id` and `label`. With `reach` below 1, other cells are searched only within that
    fraction of the bound, and a reported distance is at most 1 / `reach` times the true one.
    """
    layout = _plan_join_layout(queries, candidates, k, reach)
    if not layout.cells.crowded:
        return _knn_join(queries, candidates, layout)

    # Identical vectors cannot be split across cells, so deduplicate them to limit skew: at most k
    # duplicate candidates can be neighbours, and duplicate queries can share one result.
    duplicates_window = Window.partitionBy(
        xxhash64("features"), "features", "trains"
    ).orderBy("id")
    capped_candidates = candidates.withColumn(
        "twin", row_number().over(duplicates_window)
    ).filter(f"twin <= {k}")
    distinct_queries = queries.groupBy("fold", "features").agg(
        F.min("id").alias("id"), F.min("label").alias("label")
    )
    query_df, candidate_df = run_concurrently(
        lambda: materialize(distinct_queries), lambda: materialize(capped_candidates)
    )
    neighbours_df = _knn_join(
        query_df, candidate_df, _plan_join_layout(query_df, candidate_df, k, reach)
    )
    neighbours_by_vector = neighbours_df.join(query_df, ["id", "fold"]).select(
        "fold", "features", "neighbours"
    )
    return lookup_join(queries, neighbours_by_vector, ["fold", "features"]).select(
        *_QUERY_COLUMNS, "neighbours"
    )


def nearest_neighbours_excluding_self(
    queries: DataFrame, candidates: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Run `nearest_neighbours` without self-matches, for queries that are also candidates."""
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["id"] != col("id")
    )
    neighbours_df = nearest_neighbours(queries, candidates, k + 1, reach)
    return neighbours_df.withColumn("neighbours", F.slice(other_neighbours, 1, k))


class _JoinLayout(NamedTuple):
    """The partitioning of a k-NN join and the search functions its tasks run.

    A task processes a block: either a whole cell or, if cells are still too large at MAX_CELLS,
    one of its `shards` random parts. `anchors` is a small global sample of candidates, used to
    bound the search when a query's own block has fewer than `k` eligible candidates.
    """

    cells: Cells
    anchors: PointSet
    shards: int
    tasks: int
    k: int
    reach: float

    def search_home(self, block: pa.Table) -> Iterator[Columns]:
        query_rows, candidate_rows = _split_queries_and_candidates(block)
        queries, k = _to_query_points(query_rows), self.k
        matches = search(queries, _to_candidate_points(candidate_rows), k)
        bound = kth_squared_distance(matches, len(query_rows), k)
        is_unbounded = np.isinf(bound)
        unbounded_queries = PointSet(
            queries.points[is_unbounded], queries.bits[is_unbounded]
        )
        bound[is_unbounded] = kth_squared_distance(
            search(unbounded_queries, self.anchors, k), is_unbounded.sum(), k
        )

        query_indices, cell_ids = self.cells.within(
            queries.points, np.where(is_unbounded, bound, bound * self.reach**2)
        )
        block_ids = (cell_ids[:, None] * self.shards + np.arange(self.shards)).ravel()
        is_remote = block_ids != block["block"][0].as_py()
        visit_counts = np.bincount(
            np.repeat(query_indices, self.shards)[is_remote], minlength=len(query_rows)
        )
        yield _matches_to_columns(query_rows, candidate_rows, matches) | {
            "bound": bound,
            "visits": to_list_array(visit_counts, block_ids[is_remote]),
            "features": pc.if_else(visit_counts > 0, query_rows["features"], None),
        }

    def search_away(self, block: pa.Table) -> Iterator[Columns]:
        query_rows, candidate_rows = _split_queries_and_candidates(block)
        bound = to_vector(query_rows["bound"])
        matches = search(
            _to_query_points(query_rows),
            _to_candidate_points(candidate_rows),
            self.k,
            bound,
        )
        yield _matches_to_columns(query_rows, candidate_rows, matches)


def _plan_join_layout(
    queries: DataFrame, candidates: DataFrame, k: int, reach: float
) -> _JoinLayout:
    points = _union_queries_and_candidates(queries, candidates)
    (num_rows, num_candidates), dimension_row = run_concurrently(
        points.agg(count("*"), count("trains")).first,
        points.select(size("features")).first,
    )
    num_values = num_rows * dimension_row[0] if dimension_row else 0
    num_tasks = compute_task_count(points.sparkSession, num_rows, ROWS_PER_TASK)
    target_cells = min(
        max(num_tasks * CELLS_PER_TASK, math.ceil(num_values / VALUES_PER_CELL)),
        MAX_CELLS,
    )
    cells, anchors = run_concurrently(
        lambda: fit_cells(points, ["id", "fold", "trains"], num_rows, target_cells),
        lambda: collect_sample(
            candidates, NUM_ANCHORS / max(num_candidates, 1), ["id", "trains"]
        ),
    )
    num_shards = math.ceil(max(num_rows, 1) / target_cells / SHARD_ROWS)
    return _JoinLayout(
        cells, _to_candidate_points(anchors), num_shards, num_tasks, k, reach
    )


def _knn_join(
    queries: DataFrame, candidates: DataFrame, layout: _JoinLayout
) -> DataFrame:
    shard = bucket(layout.shards, "id")
    block_id = assign_cell("features", layout.cells) * layout.shards + shard
    local_input = _union_queries_and_candidates(queries, candidates).withColumn(
        "block", block_id
    )
    schema = f"{_NEIGHBOURS_SCHEMA}, bound double, visits array<long>, features array<double>"
    local_matches = materialize(
        map_groups(local_input, ["block"], layout.search_home, schema, layout.tasks)
    )

    # Salt the queries sent to each block (`lane`, one value per shard) to bound the group size.
    all_salts = explode_buckets(layout.shards)
    remote_queries = local_matches.withColumns(
        {"block": explode("visits"), "lane": shard}
    )
    replicated_candidates = candidates.withColumn("block", block_id).withColumn(
        "lane", all_salts
    )
    remote_input = remote_queries.drop("visits", "neighbours").unionByName(
        replicated_candidates, allowMissingColumns=True
    )
    num_tasks = layout.tasks * layout.shards
    remote_matches = map_groups(
        remote_input,
        ["block", "lane"],
        layout.search_away,
        _NEIGHBOURS_SCHEMA,
        num_tasks,
    )

    columns = [*_QUERY_COLUMNS, "neighbours"]
    nearest = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, layout.k)
    merged_matches = (
        local_matches.filter(size("visits") > 0)
        .select(columns)
        .unionByName(remote_matches.filter(size("neighbours") > 0).select(columns))
        .groupBy(*_QUERY_COLUMNS)
        .agg(nearest.alias("neighbours"))
    )
    return (
        local_matches.filter(size("visits") == 0)
        .select(columns)
        .unionByName(merged_matches)
    )


def _union_queries_and_candidates(
    queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    return queries.select(*_QUERY_COLUMNS, "features").unionByName(
        candidates.select("id", "trains", "label", "features"), allowMissingColumns=True
    )


def _split_queries_and_candidates(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a block into queries and candidates, sorting candidates by id to break ties."""
    is_query = pc.is_valid(block["fold"])
    return block.filter(is_query), block.filter(pc.invert(is_query)).sort_by("id")


def _to_query_points(rows: pa.Table) -> PointSet:
    return PointSet(
        to_matrix(rows["features"]), 1 << to_vector(rows["fold"]).astype(np.int64)
    )


def _to_candidate_points(rows: pa.Table) -> PointSet:
    return PointSet(to_matrix(rows["features"]), to_vector(rows["trains"]))


def _matches_to_columns(
    query_rows: pa.Table, candidate_rows: pa.Table, matches: np.ndarray
) -> Columns:
    matched_columns = [
        to_vector(candidate_rows[name])[matches["candidate"]]
        for name in ("id", "label")
    ]
    entries = pa.StructArray.from_arrays(
        [matches["squared"], *matched_columns], ["squared", "id", "label"]
    )
    neighbours = to_list_array(
        np.bincount(matches["query"], minlength=len(query_rows)), entries
    )
    return {name: query_rows[name] for name in _QUERY_COLUMNS} | {
        "neighbours": neighbours
    }
