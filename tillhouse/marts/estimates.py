"""Approximate marts with known error bounds, for when exact results are too expensive."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sqrt,
    trunc,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.money import from_cents
from tillhouse.operators.sampling import sample_keys
from tillhouse.plans.clean_sales import CleanSales, read_clean_sales
from tillhouse.plans.gold import join_outlet_labels, with_outlet
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.schemas import BIGINT, BINARY, DATE, STRING, columns

# A HyperLogLog sketch of 2^15 registers takes at most 32 KiB and has a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000

CUSTOMER_SKETCHES = Dataset(
    "gold/customer_sketches",
    PARQUET_ZSTD,
    columns(store_id=BIGINT, region=STRING, sale_date=DATE, customers=BINARY),
)


def _customer_sketch() -> Column:
    # Hash the email first: HLL sketches ignore empty strings, which are valid customer keys here.
    return hll_sketch_agg(xxhash64("customer_email"), HLL_LG_CONFIG_K)


def approx_store_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and items per store.

    Duplicates don't affect a sketch, so sales need no deduplication. Only one sketch per store and
    task is shuffled.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    sales = with_outlet(clean_sales.rows, clean_sales.stores)
    estimates = sales.groupBy("outlet_id").agg(
        hll_sketch_estimate(_customer_sketch()).alias("approx_customers"),
        hll_sketch_estimate(hll_sketch_agg("item_id", HLL_LG_CONFIG_K)).alias(
            "approx_items"
        ),
    )
    return join_outlet_labels(estimates, clean_sales.stores)


def build_daily_customer_sketches(clean_sales: CleanSales) -> DataFrame:
    """Build an HLL sketch of customers for each store and day."""
    sales = clean_sales.rows.filter(col("sale_ts").isNotNull())
    sketches = sales.groupBy("store_id", "sale_date").agg(
        _customer_sketch().alias("customers")
    )
    return sketches.join(clean_sales.stores.select("store_id", "region"), "store_id")


def roll_up_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per region-month, region, month and overall."""
    # Pre-aggregate to months so that the cube replicates only a few sketches.
    monthly = sketches.groupBy(
        "region", trunc("sale_date", "month").alias("month_start")
    ).agg(count("*").alias("store_days"), hll_union_agg("customers").alias("customers"))
    scope = get(
        lit(["region_month", "region", "month", "total"]), grouping_id().cast("int")
    )
    rolled_up = monthly.cube("region", "month_start").agg(
        scope.alias("scope"),
        F.sum("store_days").alias("store_days"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return rolled_up.select(
        "scope", "region", "month_start", "store_days", "approx_customers"
    )


def approx_customer_rollup(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write daily customer sketches per store, then roll them up by region and month.

    ``scope`` gives each row's aggregation level: region and month, region, month or total. A
    customer seen on multiple days or in multiple stores is counted once.
    """
    sketches = build_daily_customer_sketches(read_clean_sales(spark, input_dir))
    return roll_up_customers(Lake(spark, lake_root).store(CUSTOMER_SKETCHES, sketches))


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per store, to show skew that the mean hides.

    Each quantile is the net amount of an actual sale in that store, close to the exact rank.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "net_cents", list(probabilities.values()), QUANTILE_ACCURACY
    )
    sales = read_clean_sales(spark, input_dir).once(
        "store_id", "net_cents", complete=True
    )
    return sales.groupBy("store_id").agg(
        count("*").alias("sale_count"),
        *(
            from_cents(quantiles[index]).alias(name)
            for index, name in enumerate(probabilities)
        ),
    )


def sampled_revenue_estimate(
    spark: SparkSession, input_dir: str, *, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Estimate revenue per region from a sample of the sales, with its standard error.

    Sampling depends only on ``sale_id``, so duplicates are kept or dropped together and it can run
    before the deduplication shuffle. Both values are Horvitz-Thompson estimates under Bernoulli
    sampling.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    sampled = replace(
        clean_sales, rows=sample_keys(clean_sales.rows, "sale_id", fraction, seed)
    )
    deduplicated = sampled.once("store_id", "net_cents", complete=True)
    per_store = deduplicated.groupBy("store_id").agg(
        count("*").alias("sales"),
        F.sum("net_cents").alias("net_cents"),
        F.sum(from_cents("net_cents") ** 2).alias("squares"),
    )
    sale_count, net_cents, sum_sq = (
        zeroifnull(F.sum(name)) for name in per_store.columns[1:]
    )
    return (
        clean_sales.stores.join(per_store, "store_id", "left")
        .groupBy("region")
        .agg(
            sale_count.alias("sampled_sales"),
            from_cents(net_cents * (1 / fraction)).alias("revenue_estimate"),
            (sqrt(sum_sq * (1 - fraction)) / fraction).alias("standard_error"),
        )
    )
