"""Compact small files into fewer, larger ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct

from tillhouse.errors import InvalidArgument
from tillhouse.functions.money import integer_divide
from tillhouse.functions.text import parent_folder
from tillhouse.maintenance.inventory import SMALL_FILE_BYTES, deduplicate_files
from tillhouse.operators.ordering import with_exclusive_prefix_sums
from tillhouse.plans.bronze import BRONZE_CORRECTIONS, BRONZE_SALES
from tillhouse.plans.gold import DAILY_REVENUE_BY_YEAR
from tillhouse.plans.silver import SILVER_SALES
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import TARGET_FILE_BYTES, PartitionedTable
from tillhouse.sources.reports import create_report_df
from tillhouse.streaming import layers, monitor, visits, voids

PARTITIONED_DATASETS = {
    dataset.name: dataset
    for dataset in (
        BRONZE_SALES,
        BRONZE_CORRECTIONS,
        SILVER_SALES,
        DAILY_REVENUE_BY_YEAR,
        layers.LIVE_DAILY_REVENUE,
        layers.LIVE_SALES_BY_STORE,
        monitor.LIVE_QUALITY,
        visits.LIVE_VISITS,
        voids.LIVE_QUICK_VOIDS,
        voids.SEEN_SALES,
        voids.SEEN_DELETES,
    )
}


def compaction_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the small files in each table folder into compaction batches.

    Files are batched in path order, so files loaded together end up in the same output file.
    """
    files = deduplicate_files(read_input(spark, input_dir, "table_files")).drop(
        "record_count"
    )
    small_files = files.filter(col("size_bytes") < SMALL_FILE_BYTES)
    files_with_offsets = with_exclusive_prefix_sums(
        small_files.withColumn("folder", parent_folder("file_path")),
        ["table_name", "folder"],
        [asc("file_path")],
        bytes_before=col("size_bytes"),
    )
    batch_id = integer_divide(col("bytes_before"), TARGET_FILE_BYTES).alias("batch")
    batches = files_with_offsets.groupBy("table_name", "folder", batch_id).agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
    )
    return batches.filter(col("file_count") >= 2)


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the partitions that have more files than their size requires.

    Returns each partition's file count and size in bytes before and after compaction.
    """
    if not table.is_committed():
        raise InvalidArgument(f"there is no finished dataset at {table.path}")
    table.recover()
    stats_before = {name: table.footprint(name) for name in table.partitions()}
    table.repack(table.fragmented(stats_before, target_bytes, spare_files=0))

    partition_column = table.dataset.partition_column
    columns = [
        partition_column,
        "files_before",
        "bytes_before",
        "files_after",
        "bytes_after",
    ]
    rows = (
        dict(zip(columns, (name, *stats_before[name], *table.footprint(name))))
        for name in stats_before
    )
    schema = f"{partition_column} string, " + ", ".join(
        f"{name} bigint" for name in columns[1:]
    )
    return create_report_df(table.spark, rows, schema)


def compact_dataset(
    spark: SparkSession,
    lake_root: str,
    *,
    dataset: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a partitioned dataset by name and report per-partition file stats before and after.

    Stop the job that writes the dataset first, as tables do not support concurrent writers.
    """
    if dataset not in PARTITIONED_DATASETS:
        raise InvalidArgument(
            f"{dataset!r} is none of {', '.join(PARTITIONED_DATASETS)}"
        )
    table = PartitionedTable(Lake(spark, lake_root), PARTITIONED_DATASETS[dataset])
    return compact(table, target_bytes)


def compact_bronze(
    spark: SparkSession, lake_root: str, *, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the Bronze sales table, then report each month's totals and file stats.

    A month's old files are replaced only after the new files' row count is checked, so an
    interrupted run loses no data. Files replaced by earlier runs occupy storage until they are
    expired; see ``vacuum_plan``.
    """
    bronze = PartitionedTable(Lake(spark, lake_root), BRONZE_SALES)
    file_stats = compact(bronze, target_bytes)
    monthly_totals = (
        bronze.scan()
        .groupBy("received_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sale_id").alias("sale_ids"),
            F.sum("quantity").alias("quantity_total"),
        )
    )
    return monthly_totals.join(file_stats, "received_month")
