"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step reconnects nodes to the minimum node in their neighbourhood. The edge count never grows,
and a chain of n nodes converges in about log n iterations, versus n for label propagation. Minima
are aggregated and joined back, and the edges of high-degree nodes (hubs) are salted to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    when,
    xxhash64,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.workspace import IterationCheckpoint


def connected_components(edges: DataFrame, *, hub_edges: int = 100_000) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Roots have no row of their own, and edges with a null endpoint are ignored. Nodes with more
    than ``hub_edges`` edges are salted across all tasks, which does not affect the result.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    checkpoint = IterationCheckpoint()
    forest = checkpoint.advance(oriented_edges.distinct())
    can_have_hubs = forest.count() > hub_edges
    while not _has_converged(forest):
        hubs = _find_hubs(forest, hub_edges) if can_have_hubs else []
        # Hash while the edges are still distinct; the large-star step can create many duplicates.
        hashed_edges = forest.withColumn("edge_hash", xxhash64("node", "root"))
        forest = checkpoint.advance(_small_star(_large_star(hashed_edges, hubs), hubs))
    return forest


def _large_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = _with_min_neighbour(edges, "root", hubs)
    return joined_df.select(
        "node", coalesce("lowest", "root").alias("root"), "edge_hash"
    )


def _small_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = _with_min_neighbour(edges, "node", hubs)
    return joined_df.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint: str, hubs: list) -> DataFrame:
    """Add ``lowest``, the minimum of the endpoint's smaller neighbours, or null if it has none."""
    min_neighbours = edges.groupBy(col("node").alias(endpoint)).agg(
        F.min("root").alias("lowest")
    )
    if not hubs:
        return edges.join(min_neighbours, endpoint, "left")
    num_salts = when(
        col(endpoint).isin(hubs), get_shuffle_partitions(edges.sparkSession)
    ).otherwise(1)
    salted_df = edges.withColumn("salt", pmod("edge_hash", num_salts).cast("int"))
    exploded_df = min_neighbours.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(exploded_df, [endpoint, "salt"], "left").drop("salt")


def _filter_nodes(edges: DataFrame, condition: Column) -> DataFrame:
    """Filter nodes (``end``) by degree (``edges``) and whether they have a parent (``below``)."""
    stacked = stack(lit(2), "node", lit(True), "root", lit(False))
    endpoints = edges.select(stacked.alias("end", "below"))
    stats = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.max("below").alias("below")
    )
    return stats.filter(condition)


def _find_hubs(edges: DataFrame, hub_edges: int) -> list:
    """Return the highest-degree nodes, at most two per task; no others can overload a task."""
    hubs_df = _filter_nodes(edges, col("edges") > hub_edges).orderBy(desc("edges"))
    return [
        row.end for row in hubs_df.take(2 * get_shuffle_partitions(edges.sparkSession))
    ]


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    return _filter_nodes(edges, col("below") & (col("edges") > 1)).isEmpty()
