"""Benchmarks on typed catalog tables, which are loaded and queried by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.benchmarks.questions import PAID_PER_STORE_SQL, PRICE_PER_CATEGORY
from tillhouse.benchmarks.trials import (
    Measurements,
    describe_layout,
    cached_write_input,
    time_aggregation,
)
from tillhouse.errors import VerificationFailed
from tillhouse.sources import catalog, filesystem
from tillhouse.sources.csv_files import write_csv, write_report_csv
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import ORC_ZSTD, Layout, require_codecs_available
from tillhouse.sources.listing import list_data_files
from tillhouse.sources.reports import create_report_df

MATRIX_LAYOUTS = tuple(
    Layout(file_format, codec)
    for file_format in ("parquet", "orc")
    for codec in ("snappy", "zstd", "gzip", "lz4", "none")
)

_TIME_DECIMALS = {"write_s": 2, "agg_first_s": 3, "agg_next_s": 3}


def run_load_trial(
    lake: Lake,
    table: str,
    layout: Layout,
    df: DataFrame,
    source_row_count: int,
    query: str,
) -> Measurements:
    """Recreate a table, time the insert and a SQL query, and verify the row count."""
    spark = lake.spark
    catalog.recreate_table(lake, table, df.schema, layout)
    write_s = catalog.insert_rows(lake, table, df)
    query_metrics = time_aggregation(spark, query, table)
    if query_metrics["row_count"] != source_row_count:
        raise VerificationFailed(
            f"{table} holds {query_metrics['row_count']} rows, not {source_row_count}"
        )
    footprint = filesystem.footprint(spark, catalog.get_table_location(spark, table))
    load_metrics = {"source_rows": source_row_count, "write_s": write_s}
    return describe_layout(layout) | load_metrics | footprint._asdict() | query_metrics


def _build_report(spark: SparkSession, trials: list[Measurements]) -> DataFrame:
    report = create_report_df(
        spark,
        trials,
        "file_format string, codec string, source_rows bigint, row_count bigint, groups bigint,"
        " total double, size_bytes bigint, file_count bigint,"
        " write_s double, agg_first_s double, agg_next_s double",
    )
    return report.withColumns(
        {name: F.round(name, n) for name, n in _TIME_DECIMALS.items()}
    )


def lake_table_load(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    layout: Layout = ORC_ZSTD,
    schema_name: str = catalog.LAKE_SCHEMA,
) -> DataFrame:
    """Load the wide ticket facts into a typed table, verify the load and time the store aggregation.

    The report and the table's file listing are saved as CSV under ``reports``.
    """
    lake = Lake(spark, lake_root)
    table = f"{schema_name}.store_sales"
    ticket_lines = read_input(spark, input_dir, "store_sales")
    trial = run_load_trial(
        lake, table, layout, ticket_lines, ticket_lines.count(), PAID_PER_STORE_SQL
    )
    column_renames = {"groups": "store_groups", "total": "net_paid"}
    report = _build_report(spark, [trial]).withColumnsRenamed(column_renames)
    files = list_data_files(spark, catalog.get_table_location(spark, table))
    write_csv(files, lake.path("reports", "table_load_files"))
    write_report_csv(report, lake.path("reports", "table_load"))
    return report


def lake_table_codec_matrix(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    tried: Sequence[Layout] = MATRIX_LAYOUTS,
    schema_name: str = catalog.LAKE_SCHEMA,
    writers: int | None = None,
) -> DataFrame:
    """Load orders into one table per layout and compare size, insert time and aggregation time.

    Each table is recreated and its row count verified. The report is saved as CSV under ``reports``.
    """
    require_codecs_available(spark, *tried)
    lake = Lake(spark, lake_root)
    trials = []
    with cached_write_input(
        read_input(spark, input_dir, "store_orders"), writers
    ) as orders:
        source_row_count = orders.count()
        for layout in tried:
            table = f"{schema_name}.orders_{layout.name}"
            trials.append(
                run_load_trial(
                    lake, table, layout, orders, source_row_count, PRICE_PER_CATEGORY
                )
            )
    column_renames = {"groups": "category_groups", "total": "price_total"}
    report = (
        _build_report(spark, trials)
        .drop("source_rows")
        .withColumnsRenamed(column_renames)
    )
    write_report_csv(report, lake.path("reports", "table_codec_matrix"))
    return report
