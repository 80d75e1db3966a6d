"""Test inner-product and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from fleetpulse.llm import impact_search, queries, vantage_search
from fleetpulse.llm.shards import Vectors
from tests.llm.corpus import TABLE_SCHEMAS, run_sql
from tests.support import assert_same_rows, frame, values

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
    (None, [1.0, 1.0]),
]


def generate_vectors(seed: int) -> dict[int, list[float]]:
    """Generate quantized vectors with many ties: a third are duplicates, and a few are short, empty, zero or large."""
    rng = np.random.default_rng(seed)
    vectors = (rng.integers(-300, 300, (300, 6)) / 512).tolist() + (
        rng.integers(-1, 2, (100, 6)) / 2
    ).tolist()
    vectors += [vectors[0]] * 200 + [[], [0.0] * 6, [0.25], [2.0 ** (4 * seed)] * 7]
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors))


def brute_force_top_k(vectors: dict[int, list[float]], k: int, cost_fn) -> list[tuple]:
    ids = sorted(vectors)
    matrix = np.array(
        [vectors[vec_id] + [0.0] * (7 - len(vectors[vec_id])) for vec_id in ids]
    )
    return [
        (query_id, rank, vec_id, cost)
        for query_id, query in zip(ids, matrix)
        for rank, (cost, vec_id) in enumerate(
            sorted(p for p in zip(cost_fn(matrix, query), ids) if p[1] != query_id), 1
        )
        if rank <= k
    ]


def make_embeddings_df(vectors: dict[int, list[float]], *extra_rows: tuple):
    rows = [
        *vectors.items(),
        *list(vectors.items())[:20],
        *INVALID_VECTORS,
        *extra_rows,
    ]
    return frame(TABLE_SCHEMAS["embeddings"], rows).selectExpr(
        "*", "0 AS shard", "0 AS vector", "0 AS score"
    )


@pytest.mark.parametrize(
    ("seed", "shard_components"), [(0, 10**6), (1, 200), (4, 2000)]
)
def test_inner_products_are_exact(spark, seed, shard_components):
    vectors = generate_vectors(seed)
    embeddings_df = make_embeddings_df(vectors, (904, [1e30]))
    actual_df = impact_search.top_inner_products(
        embeddings_df, embeddings_df, k=5, shard_components=shard_components
    )
    assert values(
        actual_df.orderBy("query_id", "rank"), "query_id", "rank", "vec_id", "-score"
    ) == brute_force_top_k(
        vectors,
        5,
        lambda matrix, query: -np.floor(256 * matrix) @ np.floor(256 * query),
    )


@pytest.mark.parametrize(
    ("seed", "shard_components"), [(0, 10**6), (1, 200), (4, 2000)]
)
def test_nearest_neighbours_are_exact_with_approximation_factor_one(
    spark, seed, shard_components
):
    vectors = generate_vectors(seed)
    actual_df = vantage_search.nearest_neighbours(
        make_embeddings_df(vectors),
        make_embeddings_df(vectors),
        k=10,
        shard_components=shard_components,
    )
    assert values(actual_df.orderBy("query_id", "rank")) == brute_force_top_k(
        {vec_id: vector for vec_id, vector in vectors.items() if any(vector)},
        10,
        lambda matrix, query: np.linalg.norm(matrix - query, axis=1),
    )


@pytest.mark.parametrize(
    "search", [impact_search.top_inner_products, vantage_search.nearest_neighbours]
)
@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, search, count):
    embeddings_df = make_embeddings_df({n: [1.0, n] for n in range(count)})
    assert search(embeddings_df, embeddings_df, k=5).count() == count * (count - 1)


def test_impact_index_terminates_early_with_few_candidates():
    class ReadCountingList(list):
        read = 0

        def __getitem__(self, segment):
            self.read += len(postings := super().__getitem__(segment))
            return postings

    matrix = np.random.default_rng(0).normal(0, 32, (8000, 64)).astype(np.int64)
    index = impact_search.ImpactIndex(matrix)
    index.postings = ReadCountingList(index.postings)
    candidates = index.possible_members(matrix[0], 5, np.arange(8000) > 0)
    assert set(np.argsort(-matrix @ matrix[0])[1:6]) <= set(candidates)
    assert len(candidates) < 500 and index.postings.read < 0.8 * matrix.size


def test_larger_approximation_factor_prunes_more_within_error_bound():
    points = Vectors(np.arange(20_000), np.random.default_rng(0).random((20_000, 4)))
    tree = vantage_search.VantagePointTree(points)
    query_vectors = Vectors(points.ids[:200], points.matrix[:200])
    exact = tree.search(query_vectors, 10, 1)
    approximate = tree.search(query_vectors, 10, 2)
    assert approximate.comparisons < 0.7 * exact.comparisons < 0.1 * 200 * 20_000
    assert (exact.distances <= approximate.distances).all() and (
        approximate.distances <= 2 * exact.distances
    ).all()


def test_accuracy_against_reference_sql_on_sample_embeddings(spark, sample_source):
    corpus_dir = sample_source.replace("sf0.01", "sf0.1")
    assert_same_rows(
        queries.highest_inner_products(spark, corpus_dir),
        run_sql(corpus_dir, queries.HIGHEST_INNER_PRODUCTS_SQL),
    )
    exact_df = spark.createDataFrame(
        run_sql(corpus_dir, queries.NEAREST_EMBEDDINGS_SQL)
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus_dir, factor=1).drop("score"),
        exact_df.drop("score"),
    )
    assert (
        vantage_search.recall(queries.nearest_embeddings(spark, corpus_dir), exact_df)
        >= 0.95
    )
    assert (
        vantage_search.recall(
            queries.nearest_embeddings(spark, corpus_dir, factor=50), exact_df
        )
        < 0.9
    )
