"""Item revenue marts: top items per store and ABC classification."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, try_divide, when

from tillhouse.functions.money import from_cents
from tillhouse.operators.ordering import top_n_per_group, with_exclusive_prefix_sums
from tillhouse.plans.clean_sales import read_clean_sales
from tillhouse.sources.workspace import materialize


def _revenue_sort_order() -> list[Column]:
    return [desc("revenue_cents"), asc("item_id")]


def top_items_per_store(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each store's top ``count`` items by revenue, with their share of the store total.

    Ties are broken by ascending item ID. Sales without an item or a net amount are excluded.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    sales = clean_sales.once(
        "store_id", "item_id", "quantity", "net_cents", complete=True
    )
    # The store subtotal has a null item_id, so it sorts first and passes the top-N filter. This
    # way sales are aggregated only once and computing the shares needs no join.
    totals = sales.groupingSets(
        [["store_id", "item_id"], ["store_id"]], "store_id", "item_id"
    ).agg(F.sum("quantity").alias("units"), F.sum("net_cents").alias("revenue_cents"))
    is_item = col("item_id").isNotNull()
    top_rows = top_n_per_group(
        totals, count + 1, ["store_id"], [is_item, *_revenue_sort_order()]
    )
    store_window = Window.partitionBy("store_id")
    store_total = F.max(when(~is_item, col("revenue_cents"))).over(store_window)
    return top_rows.select(
        "store_id",
        (col("position") - 1).alias("position"),
        "item_id",
        "units",
        from_cents("revenue_cents").alias("revenue"),
        try_divide("revenue_cents", store_total).alias("revenue_share"),
    ).filter(is_item)


def item_abc_classes(
    spark: SparkSession, input_dir: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify items as A, B or C by the cumulative revenue share of higher-ranked items.

    An item is in class A if that share is below ``a_percent``, B if it is below ``b_percent``, and
    C otherwise. Ties are broken by ascending item ID.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    sales = clean_sales.once("item_id", "net_cents", complete=True)
    items = materialize(
        sales.groupBy("item_id").agg(F.sum("net_cents").alias("revenue_cents"))
    )
    revenue = col("revenue_cents")
    preceding_revenue = col("cents_before")
    ranked = with_exclusive_prefix_sums(
        items, [], _revenue_sort_order(), items_before=lit(1), cents_before=revenue
    )
    total_revenue = items.select(F.sum(revenue).cast("decimal(20,0)")).scalar()
    scaled_preceding_revenue = preceding_revenue.cast("decimal(20,0)") * 100
    return ranked.select(
        "item_id",
        from_cents(revenue).alias("revenue"),
        (col("items_before") + 1).alias("position"),
        from_cents(preceding_revenue + revenue).alias("cumulative_revenue"),
        when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
