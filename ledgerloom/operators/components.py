"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each iteration contracts every node into the node with the lowest hash among itself and its neighbours.
    On average this removes at least a quarter of the nodes regardless of topology, so even a long chain
    converges in O(log n) iterations. Fully contracted components are excluded from later iterations.
    Nodes with only self-loops are omitted from the output.
    """
    mappings = []
    edges, edge_count = _materialize_distinct_edges(edges)
    while edge_count:
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges, edge_count = _materialize_distinct_edges(edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "merged"), ["component"])
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the materialized edges and their count."""
    normalized = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize_and_count(normalized.toDF("a", "b").distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("lower_end"),
        )
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("component"))
    )
