"""Bronze layer: stores inputs unmodified so that downstream layers can always be rebuilt."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64, zeroifnull

from tillhouse.errors import InvalidArgument
from tillhouse.functions.dates import month_label, to_utc_date
from tillhouse.sources import schemas
from tillhouse.sources.inputs import read_sales_and_stores
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_SNAPPY
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable

BRONZE_SALES = PartitionedDataset(
    "bronze/sales",
    PARQUET_SNAPPY,
    schemas.RAW_SALES,
    "received_month",
    lambda: month_label(to_utc_date("received_ts")),
    in_order=True,
)
BRONZE_CORRECTIONS = PartitionedDataset(
    "bronze/sale_corrections",
    PARQUET_SNAPPY,
    schemas.SALE_CORRECTIONS,
    "change_month",
    lambda: month_label(to_utc_date("changed_ts")),
)
BRONZE_STORES = Dataset("bronze/stores", PARQUET_SNAPPY, schemas.STORES)

_DELIVERY_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


def ingest_delivery(bronze: PartitionedTable, df: DataFrame, name: str) -> str:
    """Append a delivery idempotently, keyed on its name and contents, and return its ID."""
    if not _DELIVERY_NAME_PATTERN.fullmatch(name):
        raise InvalidArgument(f"{name!r} cannot name a delivery")
    checksum_expr = F.sum(xxhash64("*", *map(isnull, df.columns)).cast("decimal(20)"))
    row_count, checksum = df.agg(count("*"), zeroifnull(checksum_expr)).first()
    delivery_id = f"{name}-{row_count}-{int(checksum) % 2**64:016x}"
    bronze.recover()
    if not bronze.has_applied(delivery_id):
        bronze.append(df, change_id=delivery_id)
    return delivery_id


def ingest_stores(lake: Lake, stores: DataFrame) -> DataFrame:
    """Overwrite the Bronze store dimension if it has changed, and return the persisted table."""
    if lake.finished_at(BRONZE_STORES) is not None:
        existing_df = lake.read(BRONZE_STORES)
        if (
            stores.union(existing_df)
            .groupBy(stores.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return existing_df
    lake.write(BRONZE_STORES, stores)
    return lake.read(BRONZE_STORES)


def bronze_landing(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Land raw sales and the store dimension in Bronze without cleaning, and return the sales.

    Both inputs are validated against their schemas before any existing output is overwritten.
    """
    raw_sales, stores = read_sales_and_stores(spark, input_dir)
    lake = Lake(spark, lake_root)
    bronze_sales = lake.store(BRONZE_SALES, raw_sales)
    lake.store(BRONZE_STORES, stores)
    return bronze_sales
