"""Benchmarks for file-based datasets: one directory per layout, written from one cached input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, try_divide, when

from tillhouse.benchmarks.questions import PAID_PER_STORE_SQL
from tillhouse.benchmarks.trials import (
    Measurements,
    cached_write_input,
    benchmark_reads,
    time_aggregation,
    write_copy,
)
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.functions.units import GB, MB
from tillhouse.sources.csv_files import write_csv, write_report_csv
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import Layout, parse_layouts, require_codecs_available
from tillhouse.sources.listing import list_data_files
from tillhouse.sources.reports import create_report_df

BENCHMARK_COLUMNS = (
    "ss_item_sk",
    "ss_customer_sk",
    "ss_store_sk",
    "ss_quantity",
    "ss_wholesale_cost",
    "ss_list_price",
    "ss_sales_price",
    "ss_ext_sales_price",
    "ss_net_paid",
    "ss_net_profit",
)

AGGREGATION_LAYOUTS = parse_layouts(
    "parquet:snappy parquet:zstd parquet:gzip orc:snappy orc:zstd orc:zlib"
)
PARQUET_LAYOUTS = parse_layouts(
    "parquet:none parquet:snappy parquet:lz4 parquet:zstd:3 parquet:gzip:9"
)
ORC_LAYOUTS = parse_layouts("orc:none orc:snappy orc:lz4 orc:zstd orc:zlib")
BROTLI_LAYOUT = Layout("parquet", "brotli", 9)
LEVEL_LAYOUTS = parse_layouts(
    "parquet:zstd:1 parquet:zstd:3 parquet:zstd:9 parquet:gzip:1 parquet:gzip:9"
    " orc:zstd:1 orc:zstd:3 orc:zstd:9"
)


def benchmark_aggregation(
    lake: Lake, sales_df: DataFrame, tried: Sequence[Layout], writers: int | None = None
) -> DataFrame:
    """Write ticket lines in each layout and time the per-store aggregation on each copy."""
    spark = lake.spark
    require_codecs_available(spark, *tried)
    with cached_write_input(sales_df, writers) as cached_df:
        copies = [
            write_copy(lake, "benchmarks/format_codec", cached_df, layout)
            for layout in tried
        ]
    trials = []
    for layout, (copy_df, write_metrics) in zip(tried, copies):
        view_name = f"sales_{layout.name}"
        copy_df.createOrReplaceTempView(view_name)
        trials.append(
            write_metrics | time_aggregation(spark, PAID_PER_STORE_SQL, view_name)
        )
        spark.catalog.dropTempView(view_name)
    report_df = create_report_df(
        spark,
        trials,
        "file_format string, codec string, row_count bigint, groups bigint, total double,"
        " size_bytes bigint, file_count bigint,"
        " write_s double, agg_first_s double, agg_next_s double",
    )
    column_mapping = {
        "groups": "store_groups",
        "total": "net_paid",
        "size_bytes": "size_mb",
    }
    return report_df.withColumn(
        "size_bytes", col("size_bytes") / MB
    ).withColumnsRenamed(column_mapping)


def benchmark_write_and_read(
    lake: Lake,
    output_dir: str,
    source_df: DataFrame,
    tried: Sequence[Layout],
    writers: int | None,
    **aggregates: Column,
) -> list[Measurements]:
    """Time a write and a full scan in each layout, then compute ``aggregates`` on each copy.

    Fails before the first write if a codec is unavailable on the cluster.
    """
    require_codecs_available(lake.spark, *tried)
    with cached_write_input(source_df, writers) as cached_df:
        copies = [write_copy(lake, output_dir, cached_df, layout) for layout in tried]
    read_results = benchmark_reads([copy_df for copy_df, _ in copies], **aggregates)
    return [
        write_metrics | read_metrics
        for (_, write_metrics), read_metrics in zip(copies, read_results)
    ]


def format_codec_benchmark(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    tried: Sequence[Layout] = AGGREGATION_LAYOUTS,
    writers: int | None = None,
) -> DataFrame:
    """Compare layouts by size, file count, write time, and first-run vs. warm aggregation time.

    Writes ten columns of ``store_sales`` once per layout, then aggregates line count and net paid
    per store three times on each copy. Prints and returns a report with one row per layout.
    """
    sales_df = read_input(spark, input_dir, "store_sales", *BENCHMARK_COLUMNS)
    report_df = benchmark_aggregation(Lake(spark, lake_root), sales_df, tried, writers)
    report_df.show(len(tried), truncate=False)
    return report_df


def parquet_compression_study(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    with_brotli: bool = False,
    writers: int | None = None,
) -> DataFrame:
    """Benchmark Parquet codecs on the orders and rank them by size and write time.

    ``ratio`` is the uncompressed size divided by the compressed size. Counts and totals come from
    a full scan of each copy.
    """
    layouts = (*PARQUET_LAYOUTS, BROTLI_LAYOUT) if with_brotli else PARQUET_LAYOUTS
    orders_df = read_input(spark, input_dir, "store_orders")
    lake = Lake(spark, lake_root)
    output_dir = "benchmarks/parquet_codecs"
    report_df = create_report_df(
        spark,
        benchmark_write_and_read(
            lake, output_dir, orders_df, layouts, writers, qty_total=F.sum("qty")
        ),
        "codec string, codec_level int, row_count bigint, qty_total bigint, size_bytes bigint,"
        " write_s double, read_s double",
    )
    size = col("size_bytes")
    uncompressed_size = F.max(when(col("codec") == "none", size)).over(
        Window.partitionBy()
    )
    return report_df.select(
        "codec",
        "codec_level",
        "row_count",
        "qty_total",
        (size / MB).alias("size_mb"),
        "write_s",
        "read_s",
        F.round(uncompressed_size / size, 2).alias("ratio"),
        rank().over(Window.orderBy(size)).alias("size_rank"),
        rank().over(Window.orderBy("write_s")).alias("write_rank"),
    )


def format_read_write_benchmark(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    tried: Sequence[Layout] = PARQUET_LAYOUTS + ORC_LAYOUTS,
    writers: int | None = None,
) -> DataFrame:
    """Compare Parquet with ORC by size, write time and full scan time.

    The report and a listing of the output files are saved as CSV under ``reports``.
    """
    lake = Lake(spark, lake_root)
    output_dir = "benchmarks/read_write"
    orders_df = read_input(spark, input_dir, "store_orders")
    price_total = from_cents(F.sum(to_cents("price")))
    metrics_df = create_report_df(
        spark,
        benchmark_write_and_read(
            lake, output_dir, orders_df, tried, writers, price_total=price_total
        ),
        "file_format string, codec string, row_count bigint, price_total double, size_bytes bigint,"
        " write_s double, read_s double",
    )
    report_df = metrics_df.select(
        "file_format",
        "codec",
        "row_count",
        "price_total",
        F.round(col("size_bytes") / GB, 4).alias("size_gb"),
        F.round(col("size_bytes") / MB, 2).alias("size_mb"),
        "write_s",
        "read_s",
    )
    write_csv(
        list_data_files(spark, lake.path(output_dir)),
        lake.path("reports", "read_write_files"),
    )
    write_report_csv(report_df, lake.path("reports", "read_write"))
    return report_df


def codec_level_sweep(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    tried: Sequence[Layout] = LEVEL_LAYOUTS,
    writers: int | None = None,
) -> DataFrame:
    """Compare the size and write time of the raw sales across compression levels.

    Every copy has the same rows per file. ``size_vs_level1`` is the size relative to level 1 of
    the same format and codec.
    """
    sales_df = read_input(spark, input_dir, "raw_sales")
    lake = Lake(spark, lake_root)
    output_dir = "benchmarks/levels"
    report_df = create_report_df(
        spark,
        benchmark_write_and_read(
            lake, output_dir, sales_df, tried, writers, quantity_total=F.sum("quantity")
        ),
        "file_format string, codec string, codec_level int, row_count bigint,"
        " quantity_total bigint, size_bytes bigint, write_s double",
    )
    size = col("size_bytes")
    codec_window = Window.partitionBy("file_format", "codec")
    level1_size = F.max(when(col("codec_level") == 1, size)).over(codec_window)
    return report_df.withColumn("size_vs_level1", try_divide(size, level1_size))
