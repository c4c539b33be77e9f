"""Benchmark of sorting before a write, which can matter more than the choice of codec."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.benchmarks.trials import (
    Measurements,
    cached_write_input,
    benchmark_reads,
    count_splits_and_rows,
    write_copy,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import PARQUET_ZSTD, Layout
from tillhouse.sources.reports import create_report_df

UNSORTED = "unsorted"
SORT_ORDERS = ("store_id,sale_ts", "item_id,sale_ts", "customer_email,sale_ts")


def sort_order_study(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    orders: Sequence[str] = SORT_ORDERS,
    layout: Layout = PARQUET_ZSTD,
    writers: int | None = None,
) -> DataFrame:
    """Measure how sorting sales before writing affects storage size, write time and read time.

    Each sort order is a comma-separated list of columns. Its ``write_s`` includes the sort.
    """
    lake = Lake(spark, lake_root)
    sales = read_input(spark, input_dir, "raw_sales")
    # The in-file row index is the last sort key, so range partitioning can split up equal rows.
    indexed_sales = sales.withColumn(
        "place", sales.metadataColumn("_metadata")["row_index"]
    )

    def run_trial(name: str, df: DataFrame) -> Measurements:
        folder = f"benchmarks/sort_orders/{name.replace(',', '-')}"
        copy_df, write_metrics = write_copy(lake, folder, df.drop("place"), layout)
        (read_metrics,) = benchmark_reads([copy_df], quantity_total=F.sum("quantity"))
        return {"sort_order": name} | write_metrics | read_metrics

    with cached_write_input(indexed_sales, writers) as cached_df:
        num_partitions = max(1, count_splits_and_rows(cached_df)[0])
        variants = {UNSORTED: cached_df}
        for order in orders:
            sort_keys = [*order.split(","), "place"]
            variants[order] = cached_df.repartitionByRange(
                num_partitions, *sort_keys
            ).sortWithinPartitions(*sort_keys)
        trials = [run_trial(name, variant_df) for name, variant_df in variants.items()]
    report = create_report_df(
        spark,
        trials,
        "sort_order string, row_count bigint, quantity_total bigint, file_count bigint,"
        " size_bytes bigint, write_s double, read_s double",
    )
    return report.withColumn(
        "size_vs_unsorted", col("size_bytes") / trials[0]["size_bytes"]
    )
