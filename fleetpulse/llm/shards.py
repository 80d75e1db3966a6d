"""Sharded top-k vector search: each shard of vectors is indexed and searched with one block of queries at a time.

Each task holds one query block in memory, streams through a group of shards (a *lane*), and keeps a running top k per
query. A query is therefore shuffled once per lane rather than once per shard, and a vector once per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, lit, pmod, row_number, size

# Maximum size of a query block, as a multiple of the shard size.
SHARDS_PER_BLOCK = 8


@dataclass(frozen=True)
class Vectors:
    """Ids in ascending order with one matrix row per id, so row order matches id order."""

    ids: np.ndarray
    matrix: np.ndarray

    def as_wide_as(self, other: "Vectors") -> "Vectors":
        """Return these vectors, zero-padded if ``other`` has more dimensions."""
        pad_width = other.matrix.shape[1] - self.matrix.shape[1]
        return (
            Vectors(self.ids, np.pad(self.matrix, ((0, 0), (0, pad_width))))
            if pad_width > 0
            else self
        )


# Parallel arrays of query ids, vector ids and costs. Lower cost is better.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as ``vector``), dropping rows with null or non-finite values."""
    vectors = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    return vectors.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[Vectors, Vectors], Matches],
    *,
    k: int,
    number_type: str,
    shard_components: int,
) -> DataFrame:
    """Return each query's top ``k`` matches from ``search(shard, block)``: ``query_id``, ``rank``, ``vec_id``, ``cost``.

    Vectors are hash-partitioned by id into shards of about ``shard_components`` elements, which bounds task memory and
    avoids skew from identical vectors. Tasks compute in ``number_type``, either long or double. Duplicate ids are
    resolved by keeping the minimum vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    corpus_size, query_size = (
        df.select(F.sum(size("vector"))).first()[0] or 1 for df in (vectors, queries)
    )
    num_shards = math.ceil(corpus_size / shard_components)
    num_blocks = math.ceil(query_size / shard_components / SHARDS_PER_BLOCK)
    # Choose the lane count so that the replicated queries and the replicated vectors have about the same total size.
    num_lanes = min(
        num_shards, max(num_blocks * corpus_size // query_size, math.isqrt(num_shards))
    )
    corpus_df = _deduplicate_by_id(vectors).withColumn(
        "shard", pmod(F.hash("vec_id"), lit(num_shards))
    )
    corpus_df = corpus_df.selectExpr(
        "*",
        f"shard % {num_lanes} AS lane",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    query_df = _deduplicate_by_id(queries).selectExpr(
        "*",
        "-1 AS shard",
        f"explode(sequence(0, {num_lanes - 1})) AS lane",
        f"pmod(hash(vec_id), {num_blocks}) AS block",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block, top_k = None, []
        for shard_id, shard in _iter_shard_matrices(batches, number_type):
            if shard_id < 0:
                query_block = shard
            elif query_block is not None:
                top_k = [
                    _top_k_matches(
                        [
                            *top_k,
                            search(
                                shard.as_wide_as(query_block),
                                query_block.as_wide_as(shard),
                            ),
                        ],
                        k,
                    )
                ]
        return (
            pa.record_batch(list(matches), names=["query_id", "vec_id", "cost"])
            for matches in top_k
        )

    top_k_per_lane = (
        corpus_df.unionByName(query_df)
        .repartitionById(num_blocks * num_lanes, col("block") * num_lanes + col("lane"))
        .sortWithinPartitions("shard", "vec_id")
        .mapInArrow(search_partition, f"query_id long, vec_id long, cost {number_type}")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return top_k_per_lane.select(
        "query_id", rank.alias("rank"), "vec_id", "cost"
    ).where(col("rank") <= k)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _iter_shard_matrices(
    batches: Iterator[pa.RecordBatch], number_type: str
) -> Iterator[tuple[int, Vectors]]:
    """Regroup batches that are sorted by ``shard`` into one matrix per shard."""
    batch_slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.unique(batch["shard"], return_index=True)[1].tolist(), len(batch)]
        )
    )
    for shard_id, shard_slices in groupby(
        batch_slices, lambda batch_slice: batch_slice["shard"][0].as_py()
    ):
        rows = pa.concat_batches(list(shard_slices))
        lengths = rows["vector"].value_lengths().to_numpy()
        matrix = np.zeros(
            (len(rows), max(lengths.max(), 1)),
            {"long": np.int64, "double": np.float64}[number_type],
        )
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            rows["vector"].flatten().to_numpy()
        )
        yield shard_id, Vectors(rows["vec_id"].to_numpy(), matrix)


def _top_k_matches(candidates: list[Matches], k: int) -> Matches:
    query_ids, vec_ids, costs = map(np.concatenate, zip(*candidates))
    order = np.lexsort((vec_ids, costs, query_ids))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_indices], vec_ids[top_indices], costs[top_indices]
