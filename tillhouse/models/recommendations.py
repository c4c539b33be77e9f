"""Item recommendations based on association rules mined from baskets.

The model consists of all item-to-item rules that meet the support and confidence thresholds. An
item's score is its summed affinity to the customer's purchases, plus a small popularity term.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tillhouse.errors import InvalidArgument
from tillhouse.marts.baskets import get_basket_lines, find_frequent_items
from tillhouse.operators.baskets import (
    symmetrize_pairs,
    split_by_size,
    compute_weighted_pairs,
)
from tillhouse.operators.ordering import top_n_per_group, with_exclusive_prefix_sums
from tillhouse.sources.inputs import read_input
from tillhouse.sources.workspace import materialize

# Added to an item's basket count to shrink the noisy affinity estimates of rare items.
SHRINKAGE_BASKETS = 5
POPULARITY_WEIGHT = 0.1


def mine_association_rules(
    lines: DataFrame, min_baskets: int, min_affinity: float, telling_size: int
) -> DataFrame:
    """Mine ``bought`` -> ``item`` rules, with their weighted confidence as ``affinity``.

    Larger baskets are weaker evidence for any one pair, so above ``telling_size`` a basket's weight
    is inversely proportional to its size. A pair that occurs only in baskets weighted below
    ``min_affinity`` cannot reach that threshold. Those baskets therefore contribute to every rule
    without their pairs being enumerated, and the cost is linear in the number of lines.
    """
    if not 0 < min_affinity <= 1:
        raise InvalidArgument("the least affinity must be above 0 and at most 1")
    frequent_items = find_frequent_items(lines, min_baskets)
    frequent_lines = lines.join(frequent_items, "item", "left_semi")
    baskets = split_by_size(frequent_lines, math.ceil(telling_size / min_affinity))
    weight = least(lit(1), telling_size / col("size")).cast("decimal(8, 7)")
    affinity = col("weight").cast("double") / (col("baskets") + SHRINKAGE_BASKETS)
    return (
        symmetrize_pairs(
            compute_weighted_pairs(baskets, weight).filter(
                col("together") >= min_baskets
            )
        )
        .withColumnsRenamed({"item_a": "bought", "item_b": "item"})
        .join(frequent_items.withColumnRenamed("item", "bought"), "bought")
        .select("bought", "item", affinity.alias("affinity"))
        .filter(col("affinity") >= min_affinity)
    )


def recommend_items(purchases: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unpurchased items for each customer.

    ``purchases`` must be materialized and contain distinct (``customer``, ``item``) rows.

    Items that no rule links to a customer's purchases are ranked by popularity alone. For a
    customer with k purchases, any such item that can qualify is among the k + ``count`` most
    popular, so pruning the rest gives the same result as scoring all items.
    """
    customers = purchases.groupBy("customer").agg(F.count("*").alias("purchases"))
    buyer_counts = purchases.groupBy("item").agg(F.count("*").alias("buyers"))
    sort_order = [desc("buyers"), asc("item")]
    ranks = materialize(
        with_exclusive_prefix_sums(buyer_counts, [], sort_order, place=lit(1))
    )

    rank = explode(sequence(lit(0), col("purchases") + (count - 1))).alias("place")
    popular = (
        customers.select("customer", rank)
        .join(ranks, "place")
        .select("customer", "item")
    )
    related = purchases.withColumnRenamed("item", "bought").join(rules, "bought")
    candidates = (
        related.unionByName(popular, allowMissingColumns=True)
        .groupBy("customer", "item")
        .agg(zeroifnull(F.sum("affinity")).alias("affinity"))
        .join(purchases, ["customer", "item"], "left_anti")
        .join(ranks, "item")
    )
    popularity = col("buyers") / customers.select(F.count("*")).scalar()
    score = (col("affinity") + POPULARITY_WEIGHT * popularity).alias("score")
    scored = candidates.select("customer", "item", score)
    top_items = top_n_per_group(
        scored, count, ["customer"], [desc("score"), asc("item")]
    )
    return top_items.select("customer", "position", "item", "score")


def item_recommendations(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = 10,
    held_out_days: int = 60,
    min_baskets: int = 3,
    min_affinity: float = 0.03,
    telling_size: int = 10,
) -> DataFrame:
    """Recommend unpurchased items to each customer, training on all but the last ``held_out_days``.

    Returns one row per customer and ``position``, ranked by descending score. The holdout period is
    reserved for evaluation. Rules must meet both ``min_baskets`` (support) and ``min_affinity``.
    """
    lines = read_input(spark, input_dir, "store_sales")
    lines = lines.dropna(subset=["ss_customer_sk", "ss_sold_date_sk"])
    max_date_sk = lines.select(F.max("ss_sold_date_sk")).first()[0] or 0
    training = lines.filter(col("ss_sold_date_sk") <= max_date_sk - held_out_days)
    purchases = (
        training.select("ss_customer_sk", "ss_item_sk")
        .toDF("customer", "item")
        .distinct()
    )
    # Co-locate each customer's purchases so candidates are partially aggregated before the shuffle.
    purchases = materialize(purchases.orderBy("customer", "item"))
    rules = mine_association_rules(
        get_basket_lines(training), min_baskets, min_affinity, telling_size
    )
    recommendations = recommend_items(purchases, materialize(rules), count)
    return recommendations.toDF("ss_customer_sk", "position", "ss_item_sk", "score")
