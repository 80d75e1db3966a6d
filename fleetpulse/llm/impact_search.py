"""Exact top-k by inner product, score-at-a-time over impact-ordered postings (after Anh and Moffat, 2006).

Each dimension has a posting list of the vectors that are non-zero in it, split into segments by quantised value. A
query scans segments in descending order of impact. After each batch it computes an upper bound on the remaining score
of any vector, and terminates early once that bound prunes all but a few candidates. Those are rescored exactly.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, transform

from fleetpulse.llm.shards import Matches, Vectors, select_finite_vectors, search_shards

# A shard's components are quantised to at most this many impact levels on either side of zero.
IMPACT_LEVELS = 24

# Check for early termination after scanning each of these fractions of the postings.
SCAN_FRACTIONS = (0.125, 0.25, 0.5, 0.625, 0.75, 0.875, 1.0)

# Rescoring a vector costs about as much as scanning its postings, so switch once only this fraction remain candidates.
RESCORE_FRACTION = 0.05

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9e18
_EPSILON = 1e-9


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    scale: int = 256,
    shard_components: int = 2**20
) -> DataFrame:
    """Return the ``k`` rows with the highest integer inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and ``embedding``; each component x is quantised to ``floor(scale * x)``. Returns
    ``query_id``, one-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. Rows are dropped if the id or
    vector is null, a component is null or non-finite, or the norm is large enough for a score to overflow 64 bits.
    Rows are deduplicated by id, keeping the minimum vector, and shorter vectors are zero-padded. Other columns are
    ignored, and the result is empty if there are no queries or candidates.
    """

    def quantise(df: DataFrame) -> DataFrame:
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) * float(scale) + 1) ** 2
        )
        valid_df = select_finite_vectors(df).where(squared_norm < _MAX_SQUARED_NORM)
        return valid_df.withColumn(
            "vector", transform("vector", lambda x: floor(x.cast("double") * scale))
        )

    def search(shard: Vectors, query_block: Vectors) -> Matches:
        index = ImpactIndex(shard.matrix)
        rows, scores = zip(
            *(
                index.top(query, k, shard.ids != query_id)
                for query_id, query in zip(query_block.ids, query_block.matrix)
            )
        )
        return (
            np.repeat(query_block.ids, list(map(len, rows))),
            shard.ids[np.concatenate(rows)],
            -np.concatenate(scores),
        )

    matches_df = search_shards(
        quantise(embeddings),
        quantise(queries),
        search,
        k=k,
        number_type="long",
        shard_components=shard_components,
    )
    return matches_df.selectExpr("query_id", "rank", "vec_id", "-cost AS score")


class ImpactIndex:
    """An inverted index over one shard of integer vectors, with a posting segment per dimension and quantised value."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.step = max(1, -(-np.abs(matrix).max() // IMPACT_LEVELS))
        levels = (matrix.T + self.step // 2) // self.step
        dimensions, rows = np.nonzero(levels)
        num_levels = 2 * IMPACT_LEVELS + 1
        keys = dimensions * num_levels + levels[dimensions, rows] + IMPACT_LEVELS
        segment_keys, self.sizes = np.unique(keys, return_counts=True)
        self.dimensions, self.values = segment_keys // num_levels, (
            segment_keys % num_levels - IMPACT_LEVELS
        ) * float(self.step)
        self.postings = np.split(
            rows[np.argsort(keys, kind="stable")], np.cumsum(self.sizes)[:-1]
        )

    def top(
        self, query: np.ndarray, k: int, eligible_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the top ``k`` eligible rows."""
        candidates = np.flatnonzero(eligible_mask)
        if len(candidates) > k > 0:
            candidates = self.possible_members(query, k, eligible_mask)
        scores = self.matrix[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_indices], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, eligible_mask: np.ndarray
    ) -> np.ndarray:
        """Return the eligible rows that score bounds cannot prune from the top ``k``.

        Requires more than ``k`` eligible rows.
        """
        impacts = query[self.dimensions] * self.values
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_sizes = np.cumsum(self.sizes[order])
        # Allow for quantisation error (at most half a step) and floating-point rounding in the accumulators.
        tolerance = np.abs(query).sum(dtype=float) * (
            self.step // 2 + _EPSILON * self.step * IMPACT_LEVELS
        )
        accumulators = np.where(eligible_mask, 0.0, -np.inf)
        num_scanned = 0
        for stop in np.searchsorted(
            cumulative_sizes,
            np.multiply(SCAN_FRACTIONS, cumulative_sizes.max(initial=0)),
            side="right",
        ):
            if stop > num_scanned:
                segments, num_scanned = order[num_scanned:stop], stop
                rows = np.concatenate(
                    [self.postings[segment] for segment in segments.tolist()]
                )
                accumulators += np.bincount(
                    rows,
                    np.repeat(impacts[segments], self.sizes[segments]),
                    len(eligible_mask),
                )
            # A row is in at most one segment per dimension, so each dimension adds at most its largest unscanned impact.
            max_remaining_impacts = np.zeros(len(query))
            np.maximum.at(
                max_remaining_impacts,
                self.dimensions[order[num_scanned:]],
                impacts[order[num_scanned:]],
            )
            threshold = (
                self.matrix[np.argpartition(accumulators, -k)[-k:]] @ query
            ).min()
            candidates = np.flatnonzero(
                accumulators >= threshold - max_remaining_impacts.sum() - tolerance
            )
            if len(candidates) <= k + RESCORE_FRACTION * len(eligible_mask):
                break
        return candidates
