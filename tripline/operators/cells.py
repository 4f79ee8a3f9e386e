"""Partition feature space into k-d tree cells with similar row counts, used as a shuffle key."""

import pickle
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripline.functions.draws import uniform
from tripline.operators.batches import map_groups, to_matrix, numpy_udf
from tripline.operators.sampling import collect_sample
from tripline.runtime import get_parallelism

SAMPLES_PER_CELL = 16
COARSE_CELLS = 1_024
LEAF = -1

BoundingBox = dict[int, tuple[float, float]]


class Cells(NamedTuple):
    """A k-d tree stored as arrays indexed by node; its leaves are the cells.

    A point goes to `child` if its `axis` coordinate is at most `cut`, else to `child + 1`. `low`
    and `high` are the node's bounds along that axis, and `size` counts the points used to build it.
    """

    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray

    @property
    def crowded(self) -> bool:
        """Whether duplicate vectors in the sample leave any cell far over capacity."""
        return self.size[self.child == LEAF].max() > 2 * SAMPLES_PER_CELL

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        node = np.zeros(len(points), dtype=np.int64)
        active = np.arange(len(points))
        while len(active := active[self.child[node[active]] != LEAF]):
            curr = node[active]
            node[active] = self.child[curr] + (
                points[active, self.axis[curr]] > self.cut[curr]
            )
        return node

    def box(self, point: np.ndarray) -> BoundingBox:
        """Return the bounding box of the cell containing `point`, omitting unbounded axes."""
        node, bounds = 0, {}
        while self.child[node] != LEAF:
            axis, cut = self.axis[node], self.cut[node]
            bounds[axis] = (
                (cut, self.high[node]) if point[axis] > cut else (self.low[node], cut)
            )
            node = self.child[node] + (point[axis] > cut)
        return bounds

    def within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, cell) pairs within each point's squared radius, sorted by point."""
        row = np.arange(len(points))
        node = np.zeros_like(row)
        slack = sq_radius * (1 + 1e-9)
        pairs = [np.empty((2, 0), dtype=np.int64)]
        while len(row):
            is_leaf = self.child[node] == LEAF
            pairs.append(np.stack([row[is_leaf], node[is_leaf]]))
            row = row[~is_leaf]
            node = node[~is_leaf]
            slack = slack[~is_leaf]
            value = points[row, self.axis[node]]
            is_right = value > self.cut[node]
            # The distance to the split plane replaces this axis's previous contribution.
            axis_offset = value - np.clip(value, self.low[node], self.high[node])
            far_slack = slack + axis_offset**2 - (value - self.cut[node]) ** 2
            crosses = far_slack >= 0
            row = np.append(row, row[crosses])
            slack = np.append(slack, far_slack[crosses])
            node = np.append(
                self.child[node] + is_right, (self.child[node] + ~is_right)[crosses]
            )
        row, cell = np.hstack(pairs)
        order = np.argsort(row, kind="stable")
        return row[order], cell[order]

    def grafted(self, subtrees: dict[int, "Cells"]) -> "Cells":
        """Return a copy of this tree with the given cells replaced by their subtrees."""
        parts = [Cells(*(array.copy() for array in self))]
        num_nodes = len(self.child)
        for cell, subtree in subtrees.items():
            child = np.where(subtree.child == LEAF, LEAF, subtree.child + num_nodes - 1)
            subtree = subtree._replace(child=child)
            for target, source in zip(parts[0], subtree):
                target[cell] = source[0]
            parts.append(Cells(*(array[1:] for array in subtree)))
            num_nodes += len(child) - 1
        return Cells(*map(np.concatenate, zip(*parts)))


def split_space(
    points: np.ndarray, leaf_size: int, box: BoundingBox | None = None
) -> Cells:
    """Build a k-d tree over `box` by splitting at the median of the highest-variance axis.

    Splitting stops when a cell has at most `leaf_size` points or all its points are identical.
    """
    queue = [(np.arange(len(points)), box or {})]
    nodes = []
    for indices, bounds in queue:
        variance = np.zeros(1)
        if len(indices) > leaf_size:
            variance = (points[indices] - points[indices[0]]).var(axis=0)
        if not variance.any():
            nodes.append((LEAF, 0, 0.0, 0.0, 0.0, len(indices)))
            continue
        axis = variance.argmax()
        values = points[indices, axis]
        distinct, counts = np.unique(values, return_counts=True)
        cut = distinct[np.abs(counts.cumsum()[:-1] - len(indices) / 2).argmin()]
        low, high = bounds.get(axis, (-np.inf, np.inf))
        nodes.append((len(queue), axis, cut, low, high, len(indices)))
        queue.append((indices[values <= cut], bounds | {axis: (low, cut)}))
        queue.append((indices[values > cut], bounds | {axis: (cut, high)}))
    return Cells(*map(np.array, zip(*nodes)))


def assign_cell(features_col: str, cells: Cells) -> Column:
    """Return the cell ID for a vector column. Only features used in splits are sent to Python."""
    axes, remapped_axes = np.unique(cells.axis, return_inverse=True)
    split_features = expr(
        f"array({', '.join(f'`{features_col}`[{axis}]' for axis in axes)})"
    )
    return numpy_udf(cells._replace(axis=remapped_axes).home, "long")(split_features)


def fit_cells(
    df: DataFrame, keys: Sequence[str], num_rows: int, num_cells: int
) -> Cells:
    """Fit about `num_cells` balanced cells to the `features` of `num_rows` rows with unique `keys`.

    A coarse tree is built from a small sample. If more cells are needed and the tree is not
    already `crowded`, executors subdivide each coarse cell using its share of a larger sample.
    """
    fraction_per_cell = SAMPLES_PER_CELL / max(num_rows, 1)
    sample = collect_sample(df, min(num_cells, COARSE_CELLS) * fraction_per_cell, keys)
    coarse = split_space(to_matrix(sample["features"]), SAMPLES_PER_CELL)
    if num_cells <= COARSE_CELLS or coarse.crowded:
        return coarse

    def subdivide(group):
        points = to_matrix(group["features"])
        subtree = split_space(points, SAMPLES_PER_CELL, coarse.box(points[0]))
        yield {"division": pickle.dumps(tuple(subtree))}

    sample_df = df.filter(
        uniform(*keys, seed="finer") < num_cells * fraction_per_cell
    ).select("features", assign_cell("features", coarse).alias("cell"))
    subtrees = map_groups(
        sample_df,
        ["cell"],
        subdivide,
        "division binary",
        get_parallelism(df.sparkSession),
    )
    return coarse.grafted(
        {cell: Cells(*pickle.loads(blob)) for cell, blob in subtrees.collect()}
    )
