"""Store marts. Sales are pre-aggregated, so window partitions hold only stores or calendar days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    lit,
    median,
    rank,
    sequence,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import from_julian_day
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.operators.totals import ensure_total_row
from tillhouse.plans.clean_sales import CleanSales, read_clean_sales
from tillhouse.plans.gold import canonical_store_id
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_ZSTD


def aggregate_daily_store_revenue(clean_sales: CleanSales) -> DataFrame:
    """Compute ``revenue_cents`` per store and day from clean sales that have a net amount."""
    sales = clean_sales.once("store_id", "sale_date", "net_cents", complete=True)
    return sales.groupBy("store_id", "sale_date").agg(
        F.sum("net_cents").alias("revenue_cents")
    )


def fill_missing_days(
    daily_revenue: DataFrame, through: Column | None = None
) -> DataFrame:
    """Zero-fill missing days from each store's first date to its last, or to ``through`` if set."""
    day = col("sale_date")
    revenue = col("revenue_cents")
    next_sale_date = lead(day).over(Window.partitionBy("store_id").orderBy(day))
    gap_end = coalesce(date_sub(next_sale_date, 1), day if through is None else through)
    return (
        daily_revenue.withColumn("quiet_days", datediff(gap_end, day))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .select(
            "store_id",
            date_add(day, col("offset")).alias("sale_date"),
            zeroifnull(when(col("offset") == 0, revenue)).alias("revenue_cents"),
        )
    )


def revenue_geo_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up sales, revenue and exact distinct customers by city, by region and overall.

    ``geo_level`` distinguishes subtotals from rows with a null region or city. Distinct customer
    counts are not additive across levels.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    geo_keys = clean_sales.stores.select(
        "store_id",
        canonical_store_id(["region"]).alias("region_id"),
        canonical_store_id(["region", "city"]).alias("city_id"),
    )
    # Pre-aggregate by customer, since the rollup replicates each input row for all three levels.
    customers = (
        clean_sales.once("store_id", "customer_email", "net_cents")
        .join(geo_keys, "store_id")
        .groupBy("region_id", "city_id", "customer_email")
        .agg(count("*").alias("sales"), F.sum("net_cents").alias("net_cents"))
    )
    rollup = customers.rollup("region_id", "city_id").agg(
        when(grouping("region_id") == 1, "total")
        .when(grouping("city_id") == 1, "region")
        .otherwise("city")
        .alias("geo_level"),
        F.sum("sales").alias("sales_count"),
        from_cents(F.sum("net_cents")).alias("revenue"),
        count_distinct("customer_email").alias("unique_customers"),
    )
    rollup = ensure_total_row(
        rollup, "geo_level", "total", ["sales_count", "unique_customers"]
    )
    level = col("geo_level")
    total_revenue = F.max(when(level == "total", col("revenue"))).over(
        Window.partitionBy()
    )
    join_condition = col("store_id") == coalesce("city_id", "region_id")
    return rollup.join(clean_sales.stores, join_condition, "left").select(
        level,
        "region",
        when(level == "city", col("city")).alias("city"),
        "sales_count",
        "revenue",
        "unique_customers",
        try_divide("revenue", total_revenue).alias("revenue_share"),
    )


def store_monthly_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each store's monthly revenue, month-over-month growth and regional rank.

    Growth is null if the store had no revenue in the previous calendar month. Ties share a rank.
    """
    clean_sales = read_clean_sales(spark, input_dir)
    monthly_revenue = (
        clean_sales.once("store_id", "sale_date", "net_cents", complete=True)
        .groupBy("store_id", trunc("sale_date", "month").alias("month_start"))
        .agg(F.sum("net_cents").alias("revenue_cents"))
        .join(clean_sales.stores.select("store_id", "region"), "store_id")
    )
    revenue = col("revenue_cents")
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(store_window) == add_months(
        "month_start", -1
    )
    previous_revenue = when(is_consecutive, lag(revenue).over(store_window))
    rank_window = Window.partitionBy("region", "month_start").orderBy(revenue.desc())
    return monthly_revenue.select(
        "store_id",
        "month_start",
        "region",
        from_cents(revenue).alias("revenue"),
        from_cents(previous_revenue).alias("previous_revenue"),
        try_divide(revenue - previous_revenue, previous_revenue).alias("growth"),
        rank().over(rank_window).alias("region_rank"),
    )


def store_rolling_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily revenue per store with rolling 7-day, 28-day and year-to-date totals.

    Returns one row per day from the store's first sale to its last; missing days count as zero.
    """
    series = fill_missing_days(
        aggregate_daily_store_revenue(read_clean_sales(spark, input_dir))
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "revenue_28d": store_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("store_id", year("sale_date")).orderBy(
            "sale_date"
        ),
    }
    totals = {
        name: from_cents(F.sum("revenue_cents").over(spec))
        for name, spec in windows.items()
    }
    measures = {"revenue": from_cents("revenue_cents"), **totals}
    return series.withColumns(measures).drop("revenue_cents")


def store_revenue_anomalies(
    spark: SparkSession, input_dir: str, *, min_days: int = 14, threshold: float = 5.0
) -> DataFrame:
    """Return the days on which a store's revenue is an outlier relative to its median.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    daily_revenue = aggregate_daily_store_revenue(read_clean_sales(spark, input_dir))
    store_window = Window.partitionBy("store_id")
    deviation = col("revenue_cents") - col("median_cents")
    mad = col("mad_cents")
    return (
        daily_revenue.withColumn("days", count("*").over(store_window))
        .withColumn("median_cents", median("revenue_cents").over(store_window))
        .withColumn("mad_cents", median(F.abs(deviation)).over(store_window))
        .filter(
            (col("days") >= min_days) & (mad > 0) & (F.abs(deviation) > threshold * mad)
        )
        .select(
            "store_id",
            "sale_date",
            from_cents("revenue_cents").alias("revenue"),
            from_cents("median_cents").alias("median_revenue"),
            from_cents(mad).alias("mad"),
            (deviation / mad).alias("score"),
        )
    )


def store_profit_mart(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build a monthly profit mart per store from ``store_sales``, including unknown stores.

    Amounts include only lines with both net paid and net profit, so nulls don't distort margins.
    """
    paid = col("ss_net_paid")
    profit = col("ss_net_profit")
    has_amounts = paid.isNotNull() & profit.isNotNull()
    month = trunc(from_julian_day(col("ss_sold_date_sk")), "month").alias("month_start")
    paid_cents, profit_cents = (
        F.sum(when(has_amounts, to_cents(amount))) for amount in (paid, profit)
    )
    measures = {
        "line_count": count("*"),
        "tickets": count_distinct("ss_ticket_number"),
        "customers": count_distinct("ss_customer_sk"),
        "net_paid": from_cents(paid_cents),
        "net_profit": from_cents(profit_cents),
        "margin": try_divide(profit_cents, paid_cents),
        "loss_lines": count_if(profit < 0),
    }
    stores = read_input(spark, input_dir, "stores").withColumnRenamed(
        "store_id", "ss_store_sk"
    )
    mart = (
        read_input(spark, input_dir, "store_sales")
        .groupBy("ss_store_sk", month)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(stores, "ss_store_sk", "left")
        .select("ss_store_sk", "month_start", "store_name", "region", *measures)
    )
    dataset = Dataset("gold/store_profit", PARQUET_ZSTD, mart.schema)
    return Lake(spark, lake_root).store(dataset, mart)
