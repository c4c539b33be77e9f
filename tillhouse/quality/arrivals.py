"""Arrival lag and hot key reports for raw sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.dates import (
    DAY_MICROS,
    HOUR_MICROS,
    SECOND_MICROS,
    micros_between,
)
from tillhouse.functions.text import normalise_text
from tillhouse.operators.copies import deduplicate
from tillhouse.operators.frequent import find_frequent_values
from tillhouse.operators.quantiles import nearest_rank, select_order_statistics
from tillhouse.sources.inputs import read_input
from tillhouse.sources.workspace import materialize


def compute_arrival_lags(raw: DataFrame) -> DataFrame:
    """Count each store's sales by lag bucket, with the exact 95th percentile and maximum lag."""
    lag = col("lag")
    raw_lags = raw.select(
        "sale_id", "store_id", micros_between("sale_ts", "received_ts").alias("lag")
    )
    lags = materialize(deduplicate(raw_lags, "sale_id").drop("sale_id"))
    lag_buckets = {
        "undated": lag.isNull(),
        "early": lag < 0,
        "within_hour": lag.between(0, HOUR_MICROS),
        "within_day": (lag > HOUR_MICROS) & (lag <= DAY_MICROS),
        "later": lag > DAY_MICROS,
    }
    counts = lags.groupBy("store_id").agg(
        count("*").alias("sale_count"),
        *(count_if(condition).alias(name) for name, condition in lag_buckets.items()),
        F.max(lag).alias("max_lag"),
    )
    percentiles = select_order_statistics(
        lags, ["store_id"], "lag", {"p95": nearest_rank(95, 100)}
    )
    percentiles = percentiles.withColumnRenamed("store_id", "store")
    return counts.join(
        percentiles, col("store_id").eqNullSafe(col("store")), "left"
    ).select(
        "store_id",
        "sale_count",
        *lag_buckets,
        (col("p95") / SECOND_MICROS).alias("p95_lag_s"),
        (col("max_lag") / SECOND_MICROS).alias("max_lag_s"),
    )


def late_arrival_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report Bronze arrival lag per store, to decide how long to accept late data for a day.

    Each sale is counted once in one of five lag buckets, including invalid sales and those from
    unknown stores. The 95th percentile is exact.
    """
    return compute_arrival_lags(read_input(spark, input_dir, "raw_sales"))


def approx_hot_keys(
    spark: SparkSession, input_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Find, in bounded memory, the store, item and customer keys that will skew joins and marts.

    Returns one row per value that occurs in more than ``1 / one_in`` of the raw rows, including
    duplicate and invalid rows.
    """
    raw = read_input(spark, input_dir, "raw_sales")
    keys = raw.select(
        "store_id", "item_id", normalise_text("customer_email").alias("customer_email")
    )
    return find_frequent_values(keys, one_in).toDF(
        "key_name", "key_value", "approx_rows", "total_rows"
    )
