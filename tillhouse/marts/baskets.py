"""Market basket analysis. A basket is the set of items on one ticket."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    size,
    sort_array,
)

from tillhouse.operators.baskets import (
    count_small_basket_pairs,
    count_cooccurring_items,
    find_frequent_pairs,
    split_by_size,
)
from tillhouse.operators.pagerank import rank_items
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.inputs import read_input
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.workspace import materialize


def get_basket_lines(store_sales: DataFrame) -> DataFrame:
    """Return the ``basket`` and ``item`` of each ticket line. Items are unique within a ticket."""
    return store_sales.select("ss_ticket_number", "ss_item_sk").toDF("basket", "item")


def find_frequent_items(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Materialize the items found in at least ``min_baskets`` baskets, with a ``baskets`` count.

    An itemset is never more frequent than its rarest item, so infrequent items can be pruned early.
    """
    item_counts = lines.groupBy("item").agg(count("*").alias("baskets"))
    return materialize(item_counts.filter(col("baskets") >= min_baskets))


def basket_pairs(
    spark: SparkSession, input_dir: str, *, min_baskets: int = 3
) -> DataFrame:
    """Find the pairs of items that are bought together, with confidence and lift.

    Confidence is the fraction of baskets with ``item_a`` that also contain ``item_b``. Lift is
    confidence divided by the support of ``item_b``. Baskets of all sizes are included.
    """
    lines = get_basket_lines(read_input(spark, input_dir, "store_sales"))
    items = find_frequent_items(lines, min_baskets)
    pairs = find_frequent_pairs(
        split_by_size(lines.join(items, "item", "left_semi")), min_baskets
    )
    total_baskets = lines.select(count_distinct("basket")).scalar()
    confidence = col("together") / col("baskets_a")
    return (
        pairs.join(items.toDF("item_a", "baskets_a"), "item_a")
        .join(items.toDF("item_b", "baskets_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            "together",
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("baskets_b")).alias("lift"),
        )
    )


def frequent_itemsets(
    spark: SparkSession, input_dir: str, *, min_baskets: int = 5, one_in: int = 500
) -> DataFrame:
    """Find all frequent itemsets of two or more items, as candidates for bundles.

    An itemset must appear in at least ``min_baskets`` baskets and have support of at least
    ``1 / one_in``. Infrequent items are pruned before running parallel FP-growth. The number of
    frequent items is at most ``one_in`` times the mean basket size, which bounds the size of even
    the largest pruned basket.
    """
    lines = get_basket_lines(read_input(spark, input_dir, "store_sales"))
    total_baskets = lines.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets / one_in))
    baskets = materialize(
        lines.join(find_frequent_items(lines, min_count), "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter(size("items") >= 2)
    )
    eligible_basket_count = baskets.count()
    if eligible_basket_count < min_count:
        itemsets = create_report_df(spark, [], "items array<bigint>, freq bigint")
    else:
        # FPGrowth uses ceil(minSupport * count); subtracting 0.5 avoids a float rounding error.
        fp_growth = FPGrowth(
            itemsCol="items", minSupport=(min_count - 0.5) / eligible_basket_count
        )
        itemsets = (
            fp_growth.setNumPartitions(get_shuffle_partitions(spark))
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter(size("items") >= 2).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("itemset"),
        size("items").alias("item_count"),
        col("freq").alias("baskets"),
        (col("freq") / total_baskets).alias("support"),
    )


def item_copurchase_rank(
    spark: SparkSession, input_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank items by centrality in the co-purchase graph, to find those that drive cross-selling.

    The score is PageRank with edges weighted by the number of baskets that two items share.
    """
    baskets = split_by_size(
        get_basket_lines(read_input(spark, input_dir, "store_sales"))
    )
    pairs = materialize(count_small_basket_pairs(baskets))
    scores = rank_items(baskets, pairs, iterations, damping)
    ranked = count_cooccurring_items(baskets, pairs).join(scores, "item")
    return ranked.toDF("ss_item_sk", "neighbours", "score")
