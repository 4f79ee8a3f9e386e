"""Exact, size-aware Jaccard self-join on word shingles, based on Deng, Tao and Li (2018).

Small sets are joined on pairs of shingles from their prefixes, which is selective even when the
individual shingles are common. Large sets would generate too many pairs, so they probe an inverted
index of single shingles instead. The size boundary is chosen to minimize the estimated cost.

Identical sets are deduplicated first. Similar sets tend to share a `home` shingle, which serves as
their group key. The index stores groups rather than sets, so a large group of near duplicates takes
only a few entries in a posting list. Each group is compared exactly with itself and with the pool
of all its candidate groups of lower load, in tiles of bounded size. A comparison returns a spanning
forest and a link count per set rather than the matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tripline.functions.draws import bucket, explode_buckets
from tripline.llm.components import connected_components
from tripline.llm.documents import filter_by_verdicts
from tripline.llm.parcels import checkpoint_and_release_shuffle
from tripline.llm.shingle_sets import build_shingle_sets
from tripline.llm.words import text_indices
from tripline.operators.batches import Columns, map_groups, group_by_key, to_vector
from tripline.operators.lookups import Lookup, lookup_join
from tripline.runtime import collect_bounded, get_parallelism

TILE_SETS = 256
SHINGLES_PER_TILE = 500_000
COLUMNS_PER_PRODUCT = 4096

# Largest boundary worth evaluating: a set of this size has half a million pairs in its prefix.
MAX_BOUNDARY = 4096


def _prefix_length() -> Column:
    return (size("shingles") - col("needed") + 1).cast("int")


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets that could match, keeping the smallest `key` and a count of `copies`."""
    first_aggs = [
        first(name).alias(name)
        for name in sets.columns
        if name not in ("key", "digest")
    ]
    grouped = sets.filter(col("digest").isNotNull()).groupBy("digest")
    distinct = grouped.agg(
        F.min("key").alias("key"), count("*").alias("copies"), *first_aggs
    )
    return checkpoint_and_release_shuffle(distinct.withColumn("connected", lit(False)))


def _compute_group_stats(sets: DataFrame) -> Lookup:
    """Compute each group's `load` in tiles, `largest` set size and extra cost of pairs vs scans."""
    prefix_length = _prefix_length().cast("double")
    load = greatest(count("*") / TILE_SETS, F.sum(size("shingles")) / SHINGLES_PER_TILE)
    scan_cost = F.sum(prefix_length) + avg("list_entries") / F.sum("copies")
    return Lookup.of(
        sets.groupBy("home").agg(
            load.alias("load"),
            ((count("*") > 1) & ~F.min("connected")).alias("meets_itself"),
            F.max("size").alias("largest"),
            (F.sum(prefix_length * (prefix_length + 1) / 2) - scan_cost).alias(
                "extra_cost"
            ),
        )
    )


def choose_size_boundary(group_stats: DataFrame) -> int:
    """Return the set size cutoff at which pair enumeration saves the most, or 0 if none helps."""
    costs = (
        group_stats.filter(col("largest") <= MAX_BOUNDARY)
        .groupBy("largest")
        .sum("extra_cost")
    )
    sizes, extra_costs = zip(
        (0, 0), *sorted(collect_bounded(costs, MAX_BOUNDARY, "set sizes"))
    )
    return min(zip(accumulate(extra_costs), sizes))[1]


def _explode_signatures(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Explode sets into signatures. Matching sets share one, and at least one side `probes` it."""
    is_small = col("size") <= boundary
    metadata_cols = ["home", "load", "size"]
    # Extend the prefix by one so that matching sets share at least two shingles in it.
    extended_prefix = F.slice("shingles", 1, _prefix_length() + 1).alias("prefix")
    later_shingles = F.slice("prefix", col("place") + 2, size("prefix"))
    pair_signatures = (
        sets.filter(is_small)
        .select(*metadata_cols, extended_prefix)
        .select("*", posexplode("prefix").alias("place", "first"))
        .select(*metadata_cols, "first", explode(later_shingles).alias("second"))
        .select(*metadata_cols, lit(True).alias("probes"), xxhash64("first", "second"))
    )
    needs_scan = ~is_small | (col("needed") < 2)
    can_match_large = 100 * col("size") >= percent * (boundary + 1)
    single_signatures = sets.filter(needs_scan | can_match_large).select(
        *metadata_cols,
        needs_scan.alias("probes"),
        explode(F.slice("shingles", 1, _prefix_length())).alias("signature"),
    )
    return single_signatures.union(pair_signatures)


def _find_candidate_group_pairs(signatures: DataFrame, percent: int) -> DataFrame:
    """Find (`guest`, `host`) group pairs that share a signature; `guest` has the lower load."""
    postings = signatures.groupBy("signature", struct("load", "home").alias("own")).agg(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.max("probes").alias("probes"),
    )
    return checkpoint_and_release_shuffle(
        postings.alias("a")
        .join(postings.alias("b"), "signature")
        .filter((col("a.own") < col("b.own")) & (col("a.probes") | col("b.probes")))
        .filter(
            100 * least("a.most", "b.most") >= percent * greatest("a.least", "b.least")
        )
        .select(col("a.own").alias("guest"), col("b.own").alias("host"))
        .distinct()
    )


def _plan_group_comparisons(group_stats: DataFrame, neighbours: DataFrame) -> DataFrame:
    """List each group's comparisons: its sets' `own` side and the `other` side to compare with."""
    guest_pool = struct(
        F.sum("guest.load").alias("load"), xxhash64("host.home").alias("home")
    )
    pools = Lookup.of(neighbours.groupBy("host").agg(guest_pool.alias("pool")))
    own_group = struct("load", "home")
    return (
        group_stats.filter("meets_itself")
        .select("home", own_group.alias("own"), own_group.alias("other"))
        .union(pools.table.select("host.home", "host", "pool"))
        .union(pools.attach(neighbours, ["host"]).select("guest.home", "pool", "host"))
    )


def _count_overlaps(
    shingles: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    set_indices = text_indices(to_vector(shingles.value_lengths()))
    shingle_ids = to_vector(shingles.flatten().dictionary_encode().indices)
    chunks, columns = np.divmod(shingle_ids, COLUMNS_PER_PRODUCT)
    overlaps = np.zeros((len(left), len(right)))
    for entries in group_by_key(np.arange(len(set_indices)), chunks).values():
        incidence = np.zeros((len(shingles), columns[entries].max() + 1), np.float32)
        incidence[set_indices[entries], columns[entries]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots


def _compare_tiles(percent: int, members: pa.Table) -> Iterator[Columns]:
    keys = members.select(["key"]).flatten()
    sort_keys = [(name, "ascending") for name in keys.column_names]
    members = members.take(pc.sort_indices(keys, sort_keys))
    left, right = (
        np.flatnonzero(to_vector(members[side])) for side in ("on_left", "on_right")
    )
    overlaps = _count_overlaps(members["shingles"].combine_chunks(), left, right)
    sizes = to_vector(members["size"])
    adjacency = np.zeros((len(members), len(members)), bool)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    adjacency[np.ix_(left, right)] = 100 * overlaps >= percent * union_sizes
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    matched = np.flatnonzero(adjacency.any(axis=1))
    yield {
        "node": members["key"].take(matched),
        "root": members["key"].take(_find_component_roots(adjacency)[matched]),
        "links": adjacency[matched] @ to_vector(members["copies"]),
    }


def _compare(visits: DataFrame, percent: int) -> DataFrame:
    """Compare each set's tile on its `own` side with `other_tile` on the `other` side.

    Each matched set is returned as a `node` with its count of `links` and, as `root`, the smallest
    key reachable within that tile pair.
    """
    own_tile = struct("own.home", bucket(ceil("own.load"), "digest").alias("tile"))
    other_tile = struct("other.home", col("other_tile").alias("tile"))
    members = visits.select(
        least(own_tile, other_tile).alias("left"),
        greatest(own_tile, other_tile).alias("right"),
        (own_tile <= other_tile).alias("on_left"),
        (own_tile >= other_tile).alias("on_right"),
        *("key", "size", "copies", "shingles"),
    )
    spark = visits.sparkSession
    num_tasks = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "node {0}, root {0}, links long".format(dict(visits.dtypes)["key"])
    pair_cols = ["left", "right"]
    compare = partial(_compare_tiles, percent)
    return checkpoint_and_release_shuffle(
        map_groups(members, pair_cols, compare, schema, num_tasks).drop(*pair_cols)
    )


def _split_skewed_groups(
    sets: DataFrame, skewed_groups: Lookup, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Compare adjacent tiles of each skewed group and move each component to its own group.

    Returns the regrouped sets and the edges found. The new groups need no self-comparison, which
    makes the work on a group of near duplicates linear in its size.
    """
    num_tiles = ceil("load")
    own_group = struct("load", "home")
    adjacent_tiles = array(
        *(pmod(bucket(num_tiles, "digest") + step, num_tiles) for step in (-1, 0, 1))
    )
    side_cols = {
        "own": own_group,
        "other": own_group,
        "other_tile": explode(array_distinct(adjacent_tiles)),
    }
    comparisons = skewed_groups.attach(sets, ["home"]).withColumns(side_cols)
    edges = connected_components(_compare(comparisons, percent))
    members = edges.union(edges.select("root", "root").distinct()).toDF("key", "root")
    is_connected = col("root").isNotNull()
    group_key = when(is_connected, xxhash64("root")).otherwise(col("home"))
    regrouped = sets.join(members, "key", "left").withColumns(
        {"home": group_key, "connected": is_connected}
    )
    return checkpoint_and_release_shuffle(regrouped.drop("root")), edges


def _resolve_links_and_roots(
    sets: DataFrame, matches: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the total `links` and the component `root` for each `digest`."""
    duplicate_links = sets.select(
        col("key").alias("node"), "digest", (col("copies") - 1).alias("links")
    )
    return (
        duplicate_links.unionByName(
            matches.select("node", "links"), allowMissingColumns=True
        )
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("links").alias("links"),
            coalesce(F.min("root"), "node").alias("root"),
        )
        .drop("node")
    )


def _similarity_join(
    docs: DataFrame, width: int, percent: int, boundary: int | None, count_links: bool
) -> DataFrame:
    """Return each row's `key`, `size`, `root` (smallest key in its component) and `links` found."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100")
    doc_sets = build_shingle_sets(docs, width, percent)
    sets, known_edges = _distinct_sets(doc_sets), None
    group_stats = _compute_group_stats(sets)
    if not count_links:
        skewed_groups = group_stats.part(lambda table: table.filter(col("load") > 1))
        if skewed_groups.table.count():
            sets, known_edges = _split_skewed_groups(sets, skewed_groups, percent)
            group_stats = _compute_group_stats(sets)
    boundary = choose_size_boundary(group_stats.table) if boundary is None else boundary
    signatures = _explode_signatures(
        group_stats.attach(sets, ["home"]), boundary, percent
    )
    comparisons = lookup_join(
        sets,
        _plan_group_comparisons(
            group_stats.table, _find_candidate_group_pairs(signatures, percent)
        ),
        ["home"],
    )
    comparisons = comparisons.withColumn(
        "other_tile", explode_buckets(ceil("other.load"))
    )
    matches = _compare(comparisons, percent)
    edges = matches.select("node", "root")
    roots = connected_components(
        edges if known_edges is None else edges.union(known_edges)
    )
    is_isolated = col("digest").isNull()
    return (
        lookup_join(
            doc_sets.filter(~is_isolated),
            _resolve_links_and_roots(sets, matches, roots),
            ["digest"],
        )
        .unionByName(doc_sets.filter(is_isolated), allowMissingColumns=True)
        .fillna({"links": 0})
        .select("key", "size", coalesce("root", "key").alias("root"), "links")
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, with `count_links`, `n_links` per row.

    Two rows are linked if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. Shingles are ASCII-lowercased and identified by 64-bit hashes. `component_id` is the
    smallest id in the connected component. `boundary` overrides the maximum size of a small set and
    does not affect results. Identical sets always take linear work. Near duplicates of one text do
    so only without `count_links`, since counting requires comparing every pair.

    A text shorter than `width` words is a single shingle. A null or wordless text has no shingles
    and no links. Long texts are not truncated. Duplicate rows link to each other, and null ids sort
    last. Empty input gives empty output, and other columns are ignored.
    """
    joined = _similarity_join(docs, width, percent, boundary, count_links).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("root.doc_id").alias("component_id"),
        col("links").alias("n_links"),
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, with all its columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    joined = _similarity_join(docs, width, percent, None, count_links=False)
    return filter_by_verdicts(
        docs, joined.select("key", (col("key") == col("root")).alias("kept"))
    )
