"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random ordering. A cluster of
near-duplicates contracts in one or two iterations, and any graph in a number of iterations logarithmic in its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from fleetpulse.cluster import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``leader``, the representative node of its component.

    Each iteration is checkpointed, which tolerates executor loss and lets Spark split the skewed join partitions
    caused by high-degree nodes.
    """
    edges_df = checkpoint(edges_df.select("a", "b"))
    leader_dfs = []
    while not leader_dfs or not edges_df.isEmpty():
        leaders_df = checkpoint(_min_hash_neighbours(edges_df, seed=len(leader_dfs)))
        for endpoint in ("a", "b"):
            edges_df = (
                edges_df.join(leaders_df.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges_df = checkpoint(
            edges_df.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        leader_dfs.append(leaders_df)
    components_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        lookup_df = components_df.selectExpr("node AS leader", "leader AS final")
        components_df = leaders_df.join(lookup_df, "leader", "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return components_df


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
            )
            for endpoint in ("a", "b")
        )
    )
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"),
            min_endpoint["node"].alias("neighbour"),
        )
        .groupBy("node")
        .agg(min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("leader"))
    )
