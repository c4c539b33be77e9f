"""Synthetic retail data generators for load tests and storage benchmarks at any scale.

Every value is a deterministic function of the row ID and a seed, so output is reproducible across
clusters and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    expr,
    format_string,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillhouse.functions import draws
from tillhouse.operators.sampling import sample_keys

# Categorical values for generated orders. Sequence orders use the shorter lists.
REGIONS = (
    "Москва",
    "Санкт-Петербург",
    "Казань",
    "Екатеринбург",
    "Новосибирск",
    "Сочи",
    "Краснодар",
)
CATEGORIES = ("Электроника", "Одежда", "Продукты", "Дом", "Спорт", "Книги", "Игрушки")
SEQUENCE_REGIONS = ("Москва", "СПб", "Казань", "Екатеринбург", "Новосибирск")
SEQUENCE_CATEGORIES = ("Электроника", "Одежда", "Продукты")

DEMO_STORES = 12
DEMO_REGIONS = 7
FIRST_DAY = "2024-01-01"
ITEMS = 18_000
GRID_WIDTH = 1000

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 5_000_000


def _partitioned_range(spark: SparkSession, count: int, first: int = 0) -> DataFrame:
    """Return ``count`` sequential IDs, partitioned to use available cores and limit file size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(count / _MIN_ROWS_PER_TASK)
    )
    num_partitions = max(1, parallelism, math.ceil(count / _MAX_ROWS_PER_TASK))
    return spark.range(first, first + count, numPartitions=num_partitions)


def _seconds_interval(count: Column) -> Column:
    return expr("INTERVAL 1 SECOND") * count


def generate_demo_stores(spark: SparkSession) -> DataFrame:
    """Generate the store dimension for ``dirty_sales``, with labels derived from the store ID."""
    row_id = col("id")
    return _partitioned_range(spark, DEMO_STORES, first=1).select(
        row_id.alias("store_id"),
        format_string("Лавка %d", row_id).alias("store_name"),
        format_string("Город %d", row_id).alias("city"),
        format_string("Округ %d", (row_id - 1) % DEMO_REGIONS + 1).alias("region"),
    )


def dirty_sales(
    spark: SparkSession, count: int, seeds: tuple[int, int, int, int] = (1, 2, 3, 7)
) -> DataFrame:
    """Generate point-of-sale records 15 seconds apart, with quality issues for Silver to clean.

    15% have a non-positive quantity, 5% have a null email, and 1% are duplicated far from the
    original row. ``seeds`` control the price, discount, null emails and duplicates, in that order.
    """
    price_seed, discount_seed, email_seed, duplicate_seed = seeds
    row_id = col("id")
    email = concat(lit("user"), row_id.cast("string"), lit("@example.com"))
    start_epoch_seconds = unix_seconds(lit(f"{FIRST_DAY} 00:00:00Z").cast("timestamp"))
    sales_df = _partitioned_range(spark, count).select(
        row_id.alias("sale_id"),
        (row_id % DEMO_STORES + 1).cast("int").alias("store_id"),
        (row_id % ITEMS + 1).cast("int").alias("item_id"),
        (row_id % 20 - 2).cast("int").alias("quantity"),
        draws.uniform_amount(price_seed, row_id, 150).alias("unit_price"),
        draws.uniform_amount(discount_seed, row_id, 0.3, decimals=3).alias(
            "discount_pct"
        ),
        timestamp_seconds(start_epoch_seconds + 15 * row_id).alias("sale_ts"),
        when(draws.uniform(email_seed, row_id) >= 0.05, email).alias("customer_email"),
    )
    return sales_df.unionByName(sample_keys(sales_df, "sale_id", 0.01, duplicate_seed))


def benchmark_sales(spark: SparkSession, count: int, first_seed: int = 1) -> DataFrame:
    """Generate ticket line items with four cyclic columns and six uniformly distributed amounts."""
    row_id = col("id")
    upper_bounds = {
        "ss_wholesale_cost": 100,
        "ss_list_price": 200,
        "ss_sales_price": 150,
        "ss_ext_sales_price": 15_000,
        "ss_net_paid": 10_000,
        "ss_net_profit": 5_000,
    }
    return _partitioned_range(spark, count).select(
        (row_id % ITEMS).alias("ss_item_sk"),
        (row_id % 100_000).alias("ss_customer_sk"),
        (row_id % DEMO_STORES).alias("ss_store_sk"),
        (row_id % 100).cast("int").alias("ss_quantity"),
        *(
            draws.uniform_amount(seed, row_id, upper_bound).alias(name)
            for seed, (name, upper_bound) in enumerate(
                upper_bounds.items(), start=first_seed
            )
        ),
    )


def random_orders(
    spark: SparkSession, count: int, seed: int = 42, seconds_apart: int = 45
) -> DataFrame:
    """Generate compressible order data with low-cardinality labels and log-normal prices."""
    row_id = col("id")
    price = exp(4 + draws.normal(f"{seed}/price", row_id))
    order_ts = lit(FIRST_DAY).cast("timestamp_ntz") + _seconds_interval(
        row_id * seconds_apart
    )
    return _partitioned_range(spark, count).select(
        row_id.alias("order_id"),
        draws.uniform_integer(f"{seed}/store", row_id, 1, 199).alias("store_id"),
        draws.choice(f"{seed}/region", row_id, REGIONS).alias("region"),
        draws.choice(f"{seed}/category", row_id, CATEGORIES).alias("category"),
        draws.round_to_decimals(price, 2).alias("price"),
        draws.uniform_integer(f"{seed}/qty", row_id, 1, 9).cast("int").alias("qty"),
        order_ts.cast("string").alias("order_date"),
        (draws.uniform(f"{seed}/promo", row_id) < 0.5).alias("is_promo"),
    )


def generate_sequence_orders(spark: SparkSession, count: int) -> DataFrame:
    """Generate orders with IDs 1 to ``count``, whose aggregates can be verified by hand."""
    ids_df = _partitioned_range(spark, count, first=1)
    return _generate_deterministic_orders(
        ids_df, SEQUENCE_REGIONS, SEQUENCE_CATEGORIES, price_steps=1000
    )


def generate_grid_orders(spark: SparkSession, grid_rows: int) -> DataFrame:
    """Generate one order per grid cell, with ID ``GRID_WIDTH * row + column``.

    Rows and columns are 1-based, so the IDs form a contiguous range and no cross join is needed.
    """
    ids_df = _partitioned_range(spark, grid_rows * GRID_WIDTH, first=GRID_WIDTH + 1)
    return _generate_deterministic_orders(
        ids_df, REGIONS, CATEGORIES, price_steps=10_000
    )


def _generate_deterministic_orders(
    ids_df: DataFrame,
    regions: Sequence[str],
    categories: Sequence[str],
    price_steps: int,
) -> DataFrame:
    row_id = col("id")
    return ids_df.select(
        row_id.alias("order_id"),
        (row_id % 200).alias("store_id"),
        draws.cycle_values(row_id, regions).alias("region"),
        draws.cycle_values(row_id, categories).alias("category"),
        (row_id % price_steps * 10.0).alias("price"),
        (row_id % 10).cast("int").alias("qty"),
        lit(FIRST_DAY).alias("order_date"),
        (row_id % 2 == 0).alias("is_promo"),
    )
