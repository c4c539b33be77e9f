"""Weighted PageRank over the graph of items that co-occur in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from tillhouse.operators.baskets import Baskets, symmetrize_pairs
from tillhouse.sources.workspace import (
    IterationCheckpoint,
    materialize,
    create_work_folder,
)

ITERATIONS_PER_STEP = 5
# Each (item, score) pair takes 16 bytes, so this caps the broadcast at 8 MB.
MAX_BROADCAST_ITEMS = 500_000


def _build_edges(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Build weighted edges from ``item`` to a ``target`` item, or large basket if ``to_basket``.

    A large basket is a virtual node that replaces the pairwise edges among its items: each sends
    its contribution and receives the basket's total. A self-loop of weight -1 cancels the item's
    own contribution.
    """
    edges = symmetrize_pairs(pairs).select("item_a", lit(False), "item_b", "together")
    if baskets.large is not None:
        basket_edges = baskets.large.select("item", lit(True), "basket", lit(1))
        self_loops = baskets.large.select("item", lit(False), "item", lit(-1))
        edges = edges.union(basket_edges).union(self_loops)
    return edges.toDF("item", "to_basket", "target", "weight")


def _sum_edge_weights(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    weights = symmetrize_pairs(pairs).select(col("item_a").alias("item"), "together")
    if baskets.large is not None:
        weights = weights.union(baskets.large.select("item", col("size") - 1))
    return weights.groupBy("item").agg(F.sum("together").alias("total_weight"))


def rank_items(
    baskets: Baskets, pairs: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that shares a basket with another.

    ``pairs`` is the materialized output of ``count_small_basket_pairs``. Iterations run on
    aggregated edges rather than ticket lines, since their count is bounded by the number of item
    pairs. Up to ``MAX_BROADCAST_ITEMS`` scores are broadcast; beyond that, both sides are shuffled.
    """
    total_weights = materialize(_sum_edge_weights(baskets, pairs))
    num_items = total_weights.count()
    initial_score = 1 / max(num_items, 1)
    scores = total_weights.select("item", lit(initial_score).alias("score"))
    checkpoint = IterationCheckpoint()
    share = (col("weight") / col("total_weight")).alias("share")
    with create_work_folder(pairs.sparkSession, "links") as work_dir:
        weighted_edges = _build_edges(baskets, pairs).join(total_weights, "item")
        edges = materialize(
            weighted_edges.select("item", "to_basket", "target", share), work_dir
        )
        for iteration in range(1, iterations + 1):
            prev_scores = (
                broadcast(scores) if num_items <= MAX_BROADCAST_ITEMS else scores
            )
            score = (1 - damping) * initial_score + damping * col("flow")
            scores = _propagate_scores(prev_scores, edges, baskets.large).select(
                "item", score.alias("score")
            )
            if iteration % ITERATIONS_PER_STEP == 0 or iteration == iterations:
                scores = checkpoint.advance(scores)
    return scores


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, large_baskets: DataFrame | None
) -> DataFrame:
    inflow = F.sum(col("score") * col("share")).alias("flow")
    flows = edges.join(scores, "item").groupBy("to_basket", "target").agg(inflow)
    if large_baskets is None:
        return flows.select(col("target").alias("item"), "flow")
    condition = when(col("to_basket"), col("target")) == col("basket")
    target_item = coalesce("item", "target").alias("item")
    return (
        flows.join(large_baskets, condition, "left")
        .groupBy(target_item)
        .agg(F.sum("flow").alias("flow"))
    )
