"""Raw extracts for downstream consumers: a cross-channel ledger, a sample and a CSV export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import from_julian_day, parse_utc_timestamp, to_utc_date
from tillhouse.operators.sampling import sample_stored_rows
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.inputs import FACT_TABLES, read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_SNAPPY
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STORE_ORDERS,
    STRING,
    columns,
)

SALES_LEDGER = Dataset(
    "bronze/sales_ledger",
    PARQUET_SNAPPY,
    columns(
        channel=STRING,
        source_id=BIGINT,
        store_id=BIGINT,
        item_id=BIGINT,
        category=STRING,
        quantity=INT,
        unit_price=DOUBLE,
        sale_date=DATE,
    ),
)


def build_sales_ledger(
    till_sales: DataFrame, tickets: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union the three sources into a common schema, filling missing columns with null."""
    channel_dfs = [
        till_sales.select(
            lit("till").alias("channel"),
            col("sale_id").alias("source_id"),
            "store_id",
            "item_id",
            "quantity",
            "unit_price",
            to_utc_date("sale_ts").alias("sale_date"),
        ),
        tickets.select(
            lit("ticket").alias("channel"),
            col("ss_ticket_number").alias("source_id"),
            col("ss_store_sk").alias("store_id"),
            col("ss_item_sk").alias("item_id"),
            col("ss_quantity").alias("quantity"),
            col("ss_sales_price").alias("unit_price"),
            from_julian_day(col("ss_sold_date_sk")).alias("sale_date"),
        ),
        orders.select(
            lit("order").alias("channel"),
            col("order_id").alias("source_id"),
            "store_id",
            "category",
            col("qty").alias("quantity"),
            col("price").alias("unit_price"),
            to_utc_date(parse_utc_timestamp("order_date")).alias("sale_date"),
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), channel_dfs
    )
    return combined_df.select(SALES_LEDGER.schema.names)


def channel_sales_ledger(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Union till sales, ticket lines and store orders into one raw ledger.

    Rows are not filtered or deduplicated. Missing columns and invalid dates become null.
    """
    ledger = build_sales_ledger(
        *(read_input(spark, input_dir, table) for table in FACT_TABLES)
    )
    return Lake(spark, lake_root).store(SALES_LEDGER, ledger)


def sales_sample(
    spark: SparkSession, input_dir: str, *, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Return a deterministic sample of the uncleaned raw sales for development and spot checks.

    Rows are sampled independently, duplicates included. The same files and seed give the same rows.
    """
    return sample_stored_rows(read_input(spark, input_dir, "raw_sales"), fraction, seed)


def orders_csv_exchange(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the orders as CSV for other tools, and return them as read back from the export.

    The round trip is lossless: nulls and empty strings stay distinct, and spaces, quotes and line
    breaks are preserved. The read fails on a malformed record or an unexpected header.
    """
    export_dir = Lake(spark, lake_root).path("exports", "orders")
    write_csv(read_input(spark, input_dir, "store_orders"), export_dir)
    return read_csv(spark, export_dir, STORE_ORDERS)
