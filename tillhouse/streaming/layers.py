"""Streaming Bronze, Silver and Gold jobs, built from the same transformations as the batch layers.

Each job processes the available files and returns its output table. If ``every`` is set to a
trigger interval, such as ``"5 minutes"``, the job keeps running instead.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, stack

from tillhouse.operators.copies import deduplicate_stream
from tillhouse.plans import gold
from tillhouse.plans.bronze import BRONZE_SALES
from tillhouse.plans.clean_sales import CleanSales
from tillhouse.plans.silver import SILVER_SALES, build_silver
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable
from tillhouse.sources.schemas import STRING, columns
from tillhouse.streaming.runner import (
    append_stream,
    run_foreach_batch,
    read_input_stream,
    read_sales_and_stores,
)

LIVE_BRONZE = Dataset(
    "live/bronze_sales",
    BRONZE_SALES.layout,
    columns(BRONZE_SALES.schema, received_month=STRING),
)
LIVE_SILVER = Dataset("live/silver_sales", SILVER_SALES.layout, SILVER_SALES.schema)
LIVE_DAILY_REVENUE = replace(gold.DAILY_REVENUE_BY_YEAR, name="live/daily_revenue")
# Use a single partition so that each new version of the mart is staged and then swapped in.
LIVE_SALES_BY_STORE = PartitionedDataset(
    "live/sales_by_store",
    gold.SALES_BY_STORE.layout,
    gold.SALES_BY_STORE.schema,
    "stores",
    lambda: lit("all"),
    in_order=True,
)


def stream_bronze_landing(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Ingest raw sales into Bronze unchanged, partitioned by the month they were received.

    Each input row is written exactly once, even across restarts.
    """
    raw_df = read_input_stream(spark, input_dir, "raw_sales")
    bronze_df = raw_df.withColumn("received_month", BRONZE_SALES.partition_of())
    return append_stream(
        Lake(spark, lake_root), LIVE_BRONZE, bronze_df, every, "received_month"
    )


def stream_silver_sales(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Clean, deduplicate and enrich sales as they arrive, appending them to Silver.

    Late sales and sales without a timestamp are kept, so the table matches a batch run on the same
    files.
    """
    raw_df, stores_df = read_sales_and_stores(spark, input_dir)
    return append_stream(
        Lake(spark, lake_root), LIVE_SILVER, build_silver(raw_df, stores_df), every
    )


def stream_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain the daily revenue mart, updating past days when sales arrive late.

    Each micro-batch holds the full totals of the days it changed, so the upsert is idempotent.
    """
    lake = Lake(spark, lake_root)
    revenue_df = gold.build_daily_revenue(
        CleanSales.from_raw(*read_sales_and_stores(spark, input_dir))
    )
    mart = PartitionedTable(lake, LIVE_DAILY_REVENUE)
    mart.recover()

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        mart.upsert(batch_df, ["sale_date"])

    run_foreach_batch(lake, LIVE_DAILY_REVENUE, revenue_df, every, upsert_batch)
    return mart.read()


def _deduplicate_sales_and_customers(sales_df: DataFrame) -> DataFrame:
    """Emit one row per distinct sale, with its measures, and one per distinct outlet and customer.

    Streams do not support distinct counts, but they do support deduplication. Both row types are
    stacked so that they share a single deduplication step.
    """
    null_col = lit(None)
    sale_cols = ("sale_id", "quantity", "net_cents", null_col)
    customer_cols = (null_col, null_col, null_col, "customer_email")
    stacked = stack(lit(2), *sale_cols, *customer_cols)
    stacked_cols = stacked.alias("sale_id", "quantity", "net_cents", "customer_email")
    key_cols = ["outlet_id", "sale_id", "customer_email"]
    return deduplicate_stream(sales_df.select("outlet_id", stacked_cols), key_cols)


def stream_sales_by_store(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain the sales-by-store mart, including exact distinct customer counts.

    The mart has one row per store, so each micro-batch fully replaces it from the running totals.
    """
    lake = Lake(spark, lake_root)
    raw_df, stores_df = read_sales_and_stores(spark, input_dir)
    deduped_df = _deduplicate_sales_and_customers(
        gold.with_outlet(CleanSales.from_raw(raw_df, stores_df).rows, stores_df)
    )
    customer_count = count("customer_email").alias("unique_customers")
    totals_df = deduped_df.groupBy("outlet_id").agg(
        *gold.outlet_aggregates(), customer_count
    )
    mart = PartitionedTable(lake, LIVE_SALES_BY_STORE)
    mart.recover()

    def overwrite_mart(batch_df: DataFrame, _: int) -> None:
        mart.replace(
            mart.partitions(), gold.join_outlet_labels(batch_df, stores_df).coalesce(1)
        )

    run_foreach_batch(
        lake,
        LIVE_SALES_BY_STORE,
        totals_df,
        every,
        overwrite_mart,
        output_mode="complete",
    )
    return mart.read()
