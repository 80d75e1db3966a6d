"""Approximate nearest neighbour search with one vantage-point tree per shard (Yianilos, 1993).

Each node splits its points at their median distance to a vantage point. By the triangle inequality, the difference
between a query's and a point's distances to that vantage point is a lower bound on the distance between them. A subtree
is pruned if that bound, times a factor, exceeds the current k-th nearest distance. A factor of one gives exact results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, lit

from fleetpulse.llm.shards import Matches, Vectors, select_finite_vectors, search_shards

LEAF_SIZE = 64

_VANTAGE_CANDIDATES = 16
_QUERY_BATCH_SIZE = 4096
_EPSILON = 1e-9


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    factor: float = 1.0,
    shard_components: int = 2**20,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query by Euclidean distance, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    distance as ``score``; ties go to the smaller id. With ``factor`` 1 the search is exact. Larger values are faster,
    and the neighbour at each rank is at most ``factor`` times as far as the true one; use ``recall`` to tune it.

    Rows are skipped if the id or vector is null, the vector is zero, or a component is null or not finite.
    Rows are deduplicated by id, keeping the smallest vector, and shorter vectors are zero-padded. Other
    columns are ignored. The result is empty if there are no queries or no candidates.
    """
    if not factor >= 1:
        raise ValueError(f"factor must be at least 1, not {factor}")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return select_finite_vectors(df).where(exists("vector", lambda x: x != 0))

    def search_shard(shard: Vectors, query_block: Vectors) -> Matches:
        tree = VantagePointTree(shard)
        num_batches = math.ceil(len(query_block.ids) / _QUERY_BATCH_SIZE)
        batches = map(
            Vectors,
            np.array_split(query_block.ids, num_batches),
            np.array_split(query_block.matrix, num_batches),
        )
        return tuple(
            map(
                np.concatenate,
                zip(*(tree.search(batch, k, factor).matches() for batch in batches)),
            )
        )

    neighbours = search_shards(
        select_valid_vectors(embeddings),
        select_valid_vectors(queries),
        search_shard,
        k=k,
        number_type="double",
        shard_components=shard_components,
    )
    return neighbours.withColumnRenamed("cost", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1d)").first()[0]


@dataclass
class _Node:
    """A subtree with its ``rows`` and their minimum and maximum distance to the parent's vantage point."""

    rows: np.ndarray
    low: float = 0.0
    high: float = 0.0
    vantage: np.ndarray | None = None
    children: list["_Node"] = field(default_factory=list)


class Neighbours:
    """The current top-k ``rows`` and ``distances`` per query. Empty slots hold the index one past the last row."""

    def __init__(self, shard: Vectors, queries: Vectors, k: int):
        self.shard = shard
        self.queries = queries
        self.comparisons = 0
        self.rows = np.full((len(queries.ids), k), len(shard.ids))
        self.distances = np.full(self.rows.shape, np.inf)

    def matches(self) -> Matches:
        """Return the query ids, neighbour ids and distances of the filled slots."""
        query_idx, rank = np.nonzero(self.rows < len(self.shard.ids))
        return (
            self.queries.ids[query_idx],
            self.shard.ids[self.rows[query_idx, rank]],
            self.distances[query_idx, rank],
        )

    def offer(self, query_idx: np.ndarray, leaf_rows: np.ndarray) -> None:
        """Update the top-k from a leaf: prefilter with one matrix product, then compute exact distances for the rest."""
        self.comparisons += len(query_idx) * len(leaf_rows)
        queries = self.queries.matrix[query_idx]
        points = self.shard.matrix[leaf_rows]
        squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        too_far = squared_norms * (1 - _EPSILON) - 2 * queries @ points.T > np.square(
            self.distances[query_idx, -1:]
        )
        query_pos, point_pos = np.nonzero(
            ~too_far & (self.queries.ids[query_idx, None] != self.shard.ids[leaf_rows])
        )
        updated_idx, inverse = np.unique(query_idx[query_pos], return_inverse=True)
        padding = ((0, 0), (len(leaf_rows), 0))
        distances = np.pad(self.distances[updated_idx], padding, constant_values=np.inf)
        candidates = np.pad(
            self.rows[updated_idx], padding, constant_values=len(self.shard.ids)
        )
        distances[inverse, point_pos], candidates[inverse, point_pos] = (
            _euclidean_distances(queries[query_pos], points[point_pos]),
            leaf_rows[point_pos],
        )
        top_k = np.lexsort((candidates, distances))[:, : self.rows.shape[1]]
        self.distances[updated_idx] = np.take_along_axis(distances, top_k, axis=1)
        self.rows[updated_idx] = np.take_along_axis(candidates, top_k, axis=1)


class VantagePointTree:
    """A vantage-point tree over one shard. Nodes split by rank, so it is balanced even if all points are equal."""

    def __init__(self, shard: Vectors):
        self.shard = shard
        self.root = self._split(_Node(np.arange(len(shard.ids))))

    def search(self, queries: Vectors, k: int, factor: float) -> Neighbours:
        """Search a batch of queries: scan each query's own leaf for an initial radius, then traverse the other leaves."""
        neighbours = Neighbours(self.shard, queries, k)
        all_query_idx = np.arange(len(queries.ids))
        initial_leaf = np.empty_like(all_query_idx)
        for leaf, query_idx in self._homes(self.root, queries.matrix, all_query_idx):
            neighbours.offer(query_idx, leaf.rows)
            initial_leaf[query_idx] = leaf.rows[0]
        stack = [(self.root, all_query_idx, np.zeros(len(all_query_idx)))]
        while stack:
            node, query_idx, lower_bounds = stack.pop()
            within_radius = ~(
                factor * lower_bounds > neighbours.distances[query_idx, -1]
            )
            query_idx = query_idx[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if len(query_idx) and not node.children:
                neighbours.offer(
                    query_idx[initial_leaf[query_idx] != node.rows[0]], node.rows
                )
            elif len(query_idx):
                distances = _euclidean_distances(
                    queries.matrix[query_idx], node.vantage
                )
                for child in node.children:
                    child_bounds = (
                        np.maximum(child.low - distances, distances - child.high)
                        - _EPSILON * child.high
                    )
                    stack.append(
                        (child, query_idx, np.maximum(lower_bounds, child_bounds))
                    )
        return neighbours

    def _split(self, node: _Node) -> _Node:
        if len(node.rows) > LEAF_SIZE:
            points = self.shard.matrix[node.rows]
            # Choose the vantage point whose distances to the sampled points have the highest variance.
            sample = points[:: len(points) // LEAF_SIZE]
            node.vantage = max(
                sample[:_VANTAGE_CANDIDATES],
                key=lambda point: _euclidean_distances(sample, point).var(),
            ).copy()
            distances = _euclidean_distances(points, node.vantage)
            for half in np.array_split(np.argsort(distances, kind="stable"), 2):
                node.children.append(
                    self._split(
                        _Node(node.rows[half], distances[half[0]], distances[half[-1]])
                    )
                )
        return node

    def _homes(
        self, node: _Node, queries: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[_Node, np.ndarray]]:
        if len(query_idx) and not node.children:
            yield node, query_idx
        elif len(query_idx):
            inner, outer = node.children
            is_inside = (
                _euclidean_distances(queries[query_idx], node.vantage) <= inner.high
            )
            yield from self._homes(inner, queries, query_idx[is_inside])
            yield from self._homes(outer, queries, query_idx[~is_inside])


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=1))
