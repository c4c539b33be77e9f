"""Synthetic load-test data, sized by ``rows`` or, by default, by the input table's row count."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSetting
from tillhouse.operators.copies import deduplicate_with_counts
from tillhouse.plans.bronze import BRONZE_SALES
from tillhouse.plans.medallion import build_layers, show_marts
from tillhouse.sources import catalog, generators
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_SNAPPY
from tillhouse.sources.schemas import STORE_ORDERS


def _resolve_row_count(
    spark: SparkSession, input_dir: str | None, table: str, rows: int | None
) -> int:
    if rows is not None:
        return rows
    if input_dir is None:
        raise MissingSetting(
            f"give a number of rows, or an input folder whose {table} to match"
        )
    return read_input(spark, input_dir, table).count()


def _populate_orders_table(lake: Lake, name: str, orders: DataFrame) -> DataFrame:
    table = f"{catalog.LAKE_SCHEMA}.{name}"
    catalog.recreate_table(lake, table, STORE_ORDERS)
    catalog.insert_rows(lake, table, orders)
    return lake.spark.table(table)


def bronze_synthetic_sales(
    spark: SparkSession,
    input_dir: str | None = None,
    lake_root: str | None = None,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Write deliberately dirty sales to Bronze; return them deduplicated with a ``copies`` count."""
    sales = generators.dirty_sales(
        spark, _resolve_row_count(spark, input_dir, "raw_sales", rows)
    )
    dataset = Dataset("bronze/synthetic_sales", PARQUET_SNAPPY, sales.schema)
    return deduplicate_with_counts(
        Lake(spark, lake_root).store(dataset, sales), "sale_id"
    )


def synthetic_medallion_elt(
    spark: SparkSession,
    input_dir: str | None = None,
    lake_root: str | None = None,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Load-test all three layers on generated sales, in the lake's ``load_test`` directory."""
    sales = generators.dirty_sales(
        spark, _resolve_row_count(spark, input_dir, "raw_sales", rows)
    )
    lake = Lake(spark, Lake(spark, lake_root).path("load_test"))
    # Generated sales have no received timestamp to partition Bronze by.
    bronze = Dataset(BRONZE_SALES.name, BRONZE_SALES.layout, sales.schema)
    report = build_layers(
        lake, sales, generators.generate_demo_stores(spark), bronze_sales=bronze
    )
    show_marts(lake)
    return report


def synthetic_store_sales(
    spark: SparkSession, input_dir: str | None = None, *, rows: int | None = None
) -> DataFrame:
    """Generate the ten-column sales dataset for the file format benchmark."""
    return generators.benchmark_sales(
        spark, _resolve_row_count(spark, input_dir, "store_sales", rows)
    )


def synthetic_orders_random(
    spark: SparkSession,
    input_dir: str | None = None,
    *,
    rows: int | None = None,
    seed: int = 42,
    seconds_apart: int = 45,
) -> DataFrame:
    """Generate random orders with low-cardinality labels and skewed prices, for compression tests."""
    row_count = _resolve_row_count(spark, input_dir, "store_orders", rows)
    return generators.random_orders(spark, row_count, seed, seconds_apart)


def synthetic_orders_sequence(
    spark: SparkSession,
    input_dir: str | None = None,
    lake_root: str | None = None,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Populate the ``orders_sequence`` table with deterministic orders from one number sequence."""
    orders = generators.generate_sequence_orders(
        spark, _resolve_row_count(spark, input_dir, "store_orders", rows)
    )
    return _populate_orders_table(Lake(spark, lake_root), "orders_sequence", orders)


def synthetic_orders_grid(
    spark: SparkSession,
    input_dir: str | None = None,
    lake_root: str | None = None,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Populate the ``orders_grid`` table with deterministic orders, in multiples of 1,000 rows."""
    grid_rows = math.ceil(
        _resolve_row_count(spark, input_dir, "store_orders", rows)
        / generators.GRID_WIDTH
    )
    orders = generators.generate_grid_orders(spark, grid_rows)
    return _populate_orders_table(Lake(spark, lake_root), "orders_grid", orders)
