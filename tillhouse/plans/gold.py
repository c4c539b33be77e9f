"""Gold layer: the store and daily data marts consumed by BI."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
)

from tillhouse.functions.dates import year_label
from tillhouse.functions.money import from_cents, mean_half_up
from tillhouse.operators.ordering import top_n
from tillhouse.plans.clean_sales import CleanSales, read_clean_sales
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.partitioned import PartitionedDataset
from tillhouse.sources.schemas import BIGINT, DATE, DOUBLE, STRING, columns

STORE_LABELS = ("region", "city", "store_name")

SALES_BY_STORE = Dataset(
    "gold/sales_by_store",
    PARQUET_ZSTD,
    columns(
        region=STRING,
        city=STRING,
        store_name=STRING,
        sales_count=BIGINT,
        total_quantity=BIGINT,
        total_revenue=DOUBLE,
        avg_order_value=DOUBLE,
        unique_customers=BIGINT,
    ),
)
DAILY_REVENUE = Dataset(
    "gold/daily_revenue",
    PARQUET_ZSTD,
    columns(sale_date=DATE, orders=BIGINT, revenue=DOUBLE, avg_discount=DOUBLE),
)
DAILY_REVENUE_BY_YEAR = PartitionedDataset(
    "gold/daily_revenue_by_year",
    PARQUET_ZSTD,
    DAILY_REVENUE.schema,
    "sale_year",
    lambda: year_label("sale_date"),
)


def canonical_store_id(label_columns: Sequence[str]) -> Column:
    """Return the minimum ``store_id`` among store dimension rows with the same labels.

    Grouping sales by this id instead of by the labels keeps string columns out of the shuffle.
    """
    return F.min("store_id").over(Window.partitionBy(*label_columns))


def with_outlet(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``outlet_id``, a key shared by stores with the same region, city and name."""
    outlets = stores.select(
        "store_id", canonical_store_id(STORE_LABELS).alias("outlet_id")
    )
    return sales.join(outlets, "store_id")


def outlet_aggregates() -> list[Column]:
    """Return the store mart's aggregate expressions; ``sales_count`` excludes null quantities."""
    return [
        F.count("quantity").alias("sales_count"),
        F.sum("quantity").alias("total_quantity"),
        from_cents(F.sum("net_cents")).alias("total_revenue"),
        from_cents(mean_half_up("net_cents")).alias("avg_order_value"),
    ]


def join_outlet_labels(outlet_totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Replace ``outlet_id`` with the region, city and store name."""
    labels = stores.select(col("store_id").alias("outlet_id"), *STORE_LABELS)
    measures = [name for name in outlet_totals.columns if name != "outlet_id"]
    return outlet_totals.join(labels, "outlet_id").select(*STORE_LABELS, *measures)


def build_sales_by_store(clean_sales: CleanSales) -> DataFrame:
    """Aggregate clean sales into the store mart.

    The distinct count first groups by outlet and customer, which mitigates skew from a large store.
    """
    unique_customers = count_distinct("customer_email").alias("unique_customers")
    sales = clean_sales.once("store_id", "quantity", "net_cents", "customer_email")
    totals = (
        with_outlet(sales, clean_sales.stores)
        .groupBy("outlet_id")
        .agg(*outlet_aggregates(), unique_customers)
    )
    return join_outlet_labels(totals, clean_sales.stores)


def build_daily_revenue(clean_sales: CleanSales) -> DataFrame:
    """Aggregate clean sales into the daily mart. Supports batch and streaming input."""
    sales = clean_sales.once("sale_date", "net_cents", "discount_thousandths")
    return sales.groupBy("sale_date").agg(
        F.count("*").alias("orders"),
        from_cents(F.sum("net_cents")).alias("revenue"),
        (mean_half_up("discount_thousandths") / 1000).alias("avg_discount"),
    )


def store_sort_order() -> list[Column]:
    """Return the store mart's sort order: revenue descending, then labels, with nulls last."""
    return [desc_nulls_last("total_revenue"), *map(asc_nulls_last, STORE_LABELS)]


def day_sort_order() -> list[Column]:
    """Return the daily mart's sort order: ``sale_date`` ascending, with nulls first."""
    return [asc_nulls_first("sale_date")]


def gold_sales_by_store(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the store mart: sales, units, revenue, average order value and distinct customers.

    Returns one row per region, city and store name, highest revenue first; stores that share all
    three are merged. Sales with a null net amount are counted but excluded from revenue and the
    average.
    """
    mart = build_sales_by_store(read_clean_sales(spark, input_dir)).orderBy(
        store_sort_order()
    )
    return Lake(spark, lake_root).store(SALES_BY_STORE, mart)


def gold_daily_revenue(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build the daily mart: orders, revenue and average discount per UTC sale date.

    Late-arriving sales are attributed to their sale date. Sales with a null date are grouped into
    one row, which sorts first.
    """
    mart = build_daily_revenue(read_clean_sales(spark, input_dir)).orderBy(
        day_sort_order()
    )
    return Lake(spark, lake_root).store(DAILY_REVENUE, mart)


def gold_top_stores(
    spark: SparkSession, input_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top stores by revenue, as a sanity check on the store mart."""
    return top_n(
        build_sales_by_store(read_clean_sales(spark, input_dir)),
        count,
        store_sort_order(),
    )


def gold_first_days(
    spark: SparkSession, input_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the earliest days of the daily mart, as a sanity check."""
    return top_n(
        build_daily_revenue(read_clean_sales(spark, input_dir)), count, day_sort_order()
    )
