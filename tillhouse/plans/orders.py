"""Silver layer for store order exports, which have string dates and may have conflicting versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc_nulls_last, when

from tillhouse.functions.dates import parse_utc_timestamp
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.functions.text import normalise_label
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import ORC_ZSTD, PARQUET_ZSTD
from tillhouse.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STORE_ORDERS,
    STRING,
    TIMESTAMP,
    columns,
)

SILVER_ORDERS = Dataset(
    "silver/orders",
    ORC_ZSTD,
    columns(
        order_id=BIGINT,
        store_id=BIGINT,
        region=STRING,
        category=STRING,
        price=DOUBLE,
        qty=INT,
        amount=DOUBLE,
        order_ts=TIMESTAMP,
        is_promo=BOOLEAN,
    ),
)
REJECTED_ORDERS = Dataset(
    "quarantine/orders", PARQUET_ZSTD, columns(STORE_ORDERS, reasons=STRING)
)

# order_ts determines the latest version; the other columns are deterministic tie-breakers.
_VERSION_SORT_COLUMNS = (
    "order_ts",
    "qty",
    "price",
    "store_id",
    "region",
    "category",
    "is_promo",
)


def _validation_rules() -> dict[str, Column]:
    """Return the order validation rules, keyed by rejection reason. A null result fails the rule."""
    return {
        "bad_date": col("order_ts").isNotNull(),
        "bad_price": col("price") > 0,
        "bad_qty": col("qty") > 0,
    }


def _get_latest_versions(orders: DataFrame, *tie_breakers: str) -> DataFrame:
    versions = orders.withColumns(
        {
            "region": normalise_label("region"),
            "category": normalise_label("category"),
            "order_ts": parse_utc_timestamp("order_date"),
        }
    )
    newest_first = [
        desc_nulls_last(name) for name in (*_VERSION_SORT_COLUMNS, *tie_breakers)
    ]
    return top_n_per_group(versions, 1, ["order_id"], newest_first).drop("position")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order, if valid, with ``order_ts`` and ``amount_cents``.

    Validation runs after deduplication, so a cancelled order never falls back to an older version.
    """
    latest_orders = _get_latest_versions(orders).drop("order_date")
    for rule in _validation_rules().values():
        latest_orders = latest_orders.filter(rule)
    return latest_orders.withColumn("amount_cents", to_cents("price") * col("qty"))


def get_rejected_orders(orders: DataFrame) -> DataFrame:
    """Return the latest versions that fail validation, with their raw date and ``reasons``."""
    violations = (
        when(rule, None).otherwise(reason)
        for reason, rule in _validation_rules().items()
    )
    reasons = concat_ws(",", *violations).alias("reasons")
    latest_orders = _get_latest_versions(orders, "order_date").select(
        *orders.columns, reasons
    )
    return latest_orders.filter(col("reasons") != "")


def silver_orders(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean the exported orders: parse dates, normalise labels, deduplicate and drop invalid rows.

    Returns one row per order: its latest version, provided it has a valid date and a positive price
    and quantity. Labels are lowercased, and blank labels become null.
    """
    orders = clean_orders(read_input(spark, input_dir, "store_orders"))
    orders_with_amount = orders.withColumn("amount", from_cents("amount_cents"))
    return Lake(spark, lake_root).store(SILVER_ORDERS, orders_with_amount)


def order_rejects(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine every order rejected from Silver, so that its store can fix the export.

    Returns one row per order: its latest version, with the raw date string and all failed rules.
    """
    rejects = get_rejected_orders(read_input(spark, input_dir, "store_orders"))
    return Lake(spark, lake_root).store(REJECTED_ORDERS, rejects)
