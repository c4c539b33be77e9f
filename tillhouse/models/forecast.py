"""Daily revenue forecasts: a per-store level multiplied by chain-wide weekday seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    try_divide,
    weekday,
    zeroifnull,
)

from tillhouse.functions.money import from_cents
from tillhouse.marts.stores import fill_missing_days, aggregate_daily_store_revenue
from tillhouse.plans.clean_sales import read_clean_sales
from tillhouse.sources.workspace import materialize

MIN_TRAINING_DAYS = 28


def fit_weekday_model(series: DataFrame, half_life_days: float) -> DataFrame:
    """Fit a ``baseline`` and ``forecast`` per store and ``weekday`` from gap-filled daily series.

    The baseline is the store's mean for that weekday, so it uses only a seventh of its history. The
    forecast pools weekday seasonality across stores, so each store's level uses its full history,
    exponentially weighted toward recent days. Stores with fewer than ``MIN_TRAINING_DAYS`` days are
    excluded.
    """
    store_window = Window.partitionBy("store_id")
    revenue = from_cents("revenue_cents")
    age_days = datediff(F.max("sale_date").over(store_window), "sale_date")
    weekday_stats = (
        series.withColumn("weight", F.pow(0.5, age_days / half_life_days))
        .groupBy("store_id", weekday("sale_date").alias("weekday"))
        .agg(
            count("*").alias("days"),
            (from_cents(F.sum("revenue_cents")) / count("*")).alias("baseline"),
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * revenue).alias("weighted_revenue"),
        )
        .withColumn("store_days", F.sum("days").over(store_window))
        .filter(col("store_days") >= MIN_TRAINING_DAYS)
        .withColumn("pattern", F.sum("baseline").over(Window.partitionBy("weekday")))
    )
    seasonal_sum = F.sum(col("weight") * col("pattern")).over(store_window)
    level = zeroifnull(
        try_divide(F.sum("weighted_revenue").over(store_window), seasonal_sum)
    )
    forecast = (level * col("pattern")).alias("forecast")
    return weekday_stats.select("store_id", "weekday", "baseline", forecast)


def store_revenue_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    horizon_days: int = 28,
    half_life_days: float = 365.0
) -> DataFrame:
    """Backtest each store's revenue forecast against actuals for the last ``horizon_days`` days.

    Returns one row per store and holdout day, with the store's weekday mean as the ``baseline``.
    Stores with less than four weeks of training data are excluded.
    """
    daily_revenue = materialize(
        aggregate_daily_store_revenue(read_clean_sales(spark, input_dir))
    )
    max_date = lit(daily_revenue.select(F.max("sale_date")).first()[0]).cast("date")
    series = fill_missing_days(daily_revenue, through=max_date)
    is_holdout = datediff(max_date, "sale_date") < horizon_days
    model = fit_weekday_model(series.filter(~is_holdout), half_life_days)
    return (
        series.filter(is_holdout)
        .withColumns(
            {"weekday": weekday("sale_date"), "actual": from_cents("revenue_cents")}
        )
        .join(model, ["store_id", "weekday"])
        .select("store_id", "sale_date", "actual", "baseline", "forecast")
    )
