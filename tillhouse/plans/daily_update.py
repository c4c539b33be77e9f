"""Daily incremental load of one delivery of sales and corrections through Bronze, Silver and Gold.

Every step is idempotent, so an interrupted run can be retried with the same delivery.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.errors import InvalidArgument, IncompleteTransaction
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.plans import gold
from tillhouse.plans.bronze import (
    BRONZE_CORRECTIONS,
    BRONZE_SALES,
    BRONZE_STORES,
    ingest_delivery,
    ingest_stores,
)
from tillhouse.plans.clean_sales import CleanSales
from tillhouse.plans.corrections import merge_corrections
from tillhouse.plans.incremental import load_deliveries
from tillhouse.plans.silver import SILVER_SALES
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.inputs import has_input, read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.workspace import materialize, create_work_folder


def refresh_marts(lake: Lake, silver: PartitionedTable, stores: DataFrame) -> None:
    """Refresh both Gold marts from Silver, materializing each before overwriting the old version.

    The daily mart is recomputed only for months written since its last refresh. The store mart
    counts all-time distinct customers, so it scans four columns of the entire Silver table.
    """
    refreshed_at = lake.finished_at(gold.DAILY_REVENUE)
    changed_months = silver.written_since(refreshed_at or 0)
    daily_mart = gold.build_daily_revenue(
        CleanSales.from_silver(silver.read(changed_months), stores)
    )
    if unchanged_months := set(silver.partitions()).difference(changed_months):
        is_unchanged = SILVER_SALES.partition_of().isin(unchanged_months)
        daily_mart = daily_mart.unionByName(
            lake.read(gold.DAILY_REVENUE).filter(is_unchanged)
        )
    store_mart = gold.build_sales_by_store(
        CleanSales.from_silver(silver.read(), stores)
    )

    def write_mart(mart: tuple) -> None:
        dataset, df, sort_order = mart
        with create_work_folder(lake.spark, "mart") as work_dir:
            lake.write(
                dataset,
                materialize(df, work_dir).coalesce(1).sortWithinPartitions(sort_order),
            )

    marts = [
        (gold.DAILY_REVENUE, daily_mart, gold.day_sort_order()),
        (gold.SALES_BY_STORE, store_mart, gold.store_sort_order()),
    ]
    run_concurrently(lake.spark, write_mart, marts)


def apply_delivery(
    lake: Lake,
    name: str,
    sales: DataFrame | None = None,
    corrections: DataFrame | None = None,
    stores: DataFrame | None = None,
) -> None:
    """Ingest a delivery into Bronze, then update Silver and both marts.

    If ``stores`` is omitted, the existing store dimension is used. A new one applies from this
    delivery onward; earlier sales are revalidated and re-enriched only by backfilling their month.
    """
    silver = PartitionedTable(lake, SILVER_SALES)
    if (lake.finished_at(SILVER_SALES) or 0) < (lake.finished_at(BRONZE_SALES) or 0):
        raise IncompleteTransaction(
            f"the full run under {lake.root} has not finished; resume it first"
        )
    stores = lake.read(BRONZE_STORES) if stores is None else ingest_stores(lake, stores)
    silver.recover()
    if sales is not None:
        ingest_delivery(PartitionedTable(lake, BRONZE_SALES), sales, name)
    load_deliveries(lake, silver, stores)
    if corrections is not None:
        bronze = PartitionedTable(lake, BRONZE_CORRECTIONS)
        delivery_id = ingest_delivery(bronze, corrections, name)
        if not silver.has_applied(f"corrections+{delivery_id}"):
            merge_corrections(silver, bronze.appended(delivery_id), stores)
            silver.mark_applied(f"corrections+{delivery_id}")

    sources_updated_at = max(
        silver.last_applied_millis(), lake.finished_at(BRONZE_STORES)
    )
    refresh_times = (
        lake.finished_at(mart) or 0
        for mart in (gold.SALES_BY_STORE, gold.DAILY_REVENUE)
    )
    if min(refresh_times) <= sources_updated_at:
        refresh_marts(lake, silver, stores)


def summarize_lake(lake: Lake) -> DataFrame:
    """Return the rows of both marts plus the Silver and Bronze totals, labelled by ``dataset``."""
    count = F.count("*").alias("sales_count")
    quantity = F.sum("quantity").alias("total_quantity")
    revenue = from_cents(F.sum(to_cents("net_amount"))).alias("revenue")
    transforms = {
        gold.SALES_BY_STORE: lambda df: df.withColumnRenamed(
            "total_revenue", "revenue"
        ),
        gold.DAILY_REVENUE: lambda df: df.withColumnRenamed("orders", "sales_count"),
        SILVER_SALES: lambda df: df.agg(count, quantity, revenue),
        BRONZE_SALES: lambda df: df.agg(count),
    }
    summaries = (
        transform(lake.read(dataset)).withColumn("dataset", lit(dataset.name))
        for dataset, transform in transforms.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    ).select(
        "dataset",
        *gold.STORE_LABELS,
        "sale_date",
        "sales_count",
        "total_quantity",
        "revenue",
        "avg_order_value",
        "unique_customers",
        "avg_discount",
    )


def update_lake(
    spark: SparkSession, input_dir: str, lake_root: str, *, name: str
) -> DataFrame:
    """Load one delivery of sales and corrections into all layers; return the marts and totals.

    The input directory holds only new data; ``raw_sales``, ``sale_corrections`` and ``stores`` are
    all optional. Late duplicates and stale corrections never restore, duplicate or revert a sale,
    and rerunning a delivery under the same name modifies no data files.
    """
    if not filesystem.exists(spark, input_dir):
        raise InvalidArgument(f"there is no delivery at {input_dir}")
    tables = (
        (
            read_input(spark, input_dir, table)
            if has_input(spark, input_dir, table)
            else None
        )
        for table in ("raw_sales", "sale_corrections", "stores")
    )
    lake = Lake(spark, lake_root)
    apply_delivery(lake, name, *tables)
    return summarize_lake(lake)
