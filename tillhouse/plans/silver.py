"""Silver layer: valid, deduplicated sales enriched with amounts, sale date and store labels.

Rows that share a ``sale_id`` are exact duplicates, so validation runs before deduplication: the
filters are pushed down to the scan, and invalid rows are never shuffled.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from tillhouse.functions.dates import month_label, to_utc_date
from tillhouse.functions.money import (
    to_cents,
    from_cents,
    multiply_half_up,
    to_thousandths,
)
from tillhouse.functions.text import normalise_text
from tillhouse.operators.copies import deduplicate_with_counts, deduplicate
from tillhouse.sources.inputs import read_sales_and_stores
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import ORC_ZSTD, PARQUET_ZSTD
from tillhouse.sources.partitioned import PartitionedDataset
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    RAW_SALES,
    STRING,
    TIMESTAMP,
    columns,
)

SILVER_SCHEMA = columns(
    sale_id=BIGINT,
    store_id=BIGINT,
    store_name=STRING,
    city=STRING,
    region=STRING,
    item_id=BIGINT,
    quantity=INT,
    unit_price=DOUBLE,
    discount_pct=DOUBLE,
    gross_amount=DOUBLE,
    discount_amount=DOUBLE,
    net_amount=DOUBLE,
    sale_ts=TIMESTAMP,
    sale_date=DATE,
    customer_email=STRING,
)
SILVER_SALES = PartitionedDataset(
    "silver/sales",
    ORC_ZSTD,
    SILVER_SCHEMA,
    "sale_month",
    lambda: month_label("sale_date"),
)
REJECTED_SALES = Dataset(
    "quarantine/sales", PARQUET_ZSTD, columns(RAW_SALES, reasons=STRING, copies=BIGINT)
)

REJECTION_REASONS = ("bad_quantity", "bad_price", "missing_email", "unknown_store")


def _validation_rules() -> dict[str, Column]:
    """Return the row-level validation rules, keyed by rejection reason. A null result fails."""
    return {
        "bad_quantity": col("quantity") > 0,
        "bad_price": col("unit_price") > 0,
        "missing_email": col("customer_email").isNotNull(),
    }


def filter_valid_sales(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule, unchanged and including duplicates."""
    for rule in _validation_rules().values():
        raw = raw.filter(rule)
    return raw.join(stores.select("store_id"), "store_id", "left_semi")


def flag_violations(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a boolean column for each of ``REJECTION_REASONS``, keeping all rows."""
    known_stores = stores.select("store_id", lit(False).alias("unknown_store"))
    flags = {
        reason: ~coalesce(rule, lit(False))
        for reason, rule in _validation_rules().items()
    }
    flags["unknown_store"] = col("unknown_store").isNull()
    return raw.join(known_stores, "store_id", "left").withColumns(flags)


def has_violation() -> Column:
    """Return a predicate matching the rows from ``flag_violations`` that Silver rejects."""
    return reduce(operator.or_, map(col, REJECTION_REASONS))


def with_measures(sales: DataFrame) -> DataFrame:
    """Normalise the email and add the UTC sale date and the integer measures."""
    gross = col("quantity") * to_cents("unit_price")
    discount = multiply_half_up(col("gross_cents"), col("discount_thousandths"))
    return sales.withColumns(
        {
            "customer_email": normalise_text("customer_email"),
            "sale_date": to_utc_date("sale_ts"),
            "gross_cents": gross,
            "discount_thousandths": to_thousandths("discount_pct"),
        }
    ).withColumn("net_cents", col("gross_cents") - discount)


def enrich_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add amounts and store labels to valid sales and project them to the Silver schema.

    Spark broadcasts the store dimension only if its files are small, and otherwise shuffles.
    """
    amounts = {
        "gross_amount": from_cents("gross_cents"),
        "discount_amount": from_cents(col("gross_cents") - col("net_cents")),
        "net_amount": from_cents("net_cents"),
    }
    enriched = with_measures(sales).withColumns(amounts).join(stores, "store_id")
    return enriched.select(SILVER_SCHEMA.names)


def build_silver(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Transform batch or streaming Bronze rows into Silver. Enrichment runs after the shuffle."""
    sales = filter_valid_sales(raw, stores).drop("received_ts")
    return enrich_sales(deduplicate(sales, "sale_id"), stores)


def with_integer_measures(silver: DataFrame) -> DataFrame:
    """Add the integer measures that the marts aggregate to stored Silver rows."""
    return silver.withColumns(
        {
            "net_cents": to_cents("net_amount"),
            "discount_thousandths": to_thousandths("discount_pct"),
        }
    )


def get_rejected_sales(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each rejected sale, unchanged, with its ``reasons`` and row count (``copies``)."""
    reasons = concat_ws(
        ",", *(when(col(reason), reason) for reason in REJECTION_REASONS)
    )
    rejected = deduplicate_with_counts(
        flag_violations(raw, stores).filter(has_violation()), "sale_id"
    )
    return rejected.select(*raw.columns, reasons.alias("reasons"), "copies")


def silver_sales(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build Silver from raw sales: validate, deduplicate, compute amounts and add store labels.

    Returns one row per valid sale. Sales with a null discount, timestamp or item are kept, with
    nulls in the derived columns.
    """
    silver = build_silver(*read_sales_and_stores(spark, input_dir))
    return Lake(spark, lake_root).store(SILVER_SALES, silver)


def silver_rejects(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine every sale rejected from Silver, so that it can be fixed at the source.

    Returns one row per sale, unchanged, with all failed rules and the number of occurrences.
    """
    rejects = get_rejected_sales(*read_sales_and_stores(spark, input_dir))
    return Lake(spark, lake_root).store(REJECTED_SALES, rejects)
