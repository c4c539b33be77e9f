"""Promotion performance mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tillhouse.functions.money import from_cents
from tillhouse.plans.orders import clean_orders
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_ZSTD


def promo_category_mart(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Compare promotional and regular orders per region and category.

    Orders with a null ``is_promo`` are included in the totals but excluded from the comparison.
    """
    is_promo = col("is_promo")
    qty = col("qty")
    amount = col("amount_cents")
    orders = clean_orders(read_input(spark, input_dir, "store_orders"))
    mart = orders.groupBy("region", "category").agg(
        count("*").alias("order_count"),
        from_cents(F.sum(amount)).alias("revenue"),
        count_if(is_promo).alias("promo_orders"),
        from_cents(F.sum(when(is_promo, amount).otherwise(0))).alias("promo_revenue"),
        (avg(when(is_promo, qty)) / avg(when(~is_promo, qty))).alias("qty_lift"),
    )
    dataset = Dataset("gold/promo_category", PARQUET_ZSTD, mart.schema)
    return Lake(spark, lake_root).store(dataset, mart)
