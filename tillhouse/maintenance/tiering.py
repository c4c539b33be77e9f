"""Tier sales by age, favouring read speed for recent data and compression for older data."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros

from tillhouse.errors import InvalidArgument
from tillhouse.functions.dates import DAY_MICROS, periods_since_epoch, to_utc_date
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_SNAPPY, Layout
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.schemas import RAW_SALES, STRING, columns

TIER_LAYOUTS = {
    "hot": PARQUET_SNAPPY,
    "warm": Layout("parquet", "zstd", 3),
    "cold": Layout("parquet", "gzip", 9),
}
TIERED_SALES = Dataset("tiered/sales", PARQUET_SNAPPY, columns(RAW_SALES, tier=STRING))


def _tier_conditions(
    as_of_day: int, warm_from_days: int, cold_from_days: int
) -> dict[str, Column]:
    """Return a range predicate on ``sale_ts`` for each tier, so that scans can skip files."""
    sale_ts = col("sale_ts")
    hot_start, warm_start = (
        timestamp_micros(lit((as_of_day - days + 1) * DAY_MICROS))
        for days in (warm_from_days, cold_from_days)
    )
    return {
        "hot": sale_ts >= hot_start,
        "warm": (sale_ts >= warm_start) & (sale_ts < hot_start),
        "cold": (sale_ts < warm_start) | sale_ts.isNull(),
    }


def storage_tiering(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    warm_from_days: int = 30,
    cold_from_days: int = 180,
) -> DataFrame:
    """Write the raw sales as a single dataset partitioned into hot, warm and cold tiers.

    Age is the number of UTC days from the sale to the latest ``received_ts``. Sales with a null
    ``sale_ts`` go to the cold tier.
    """
    if warm_from_days > cold_from_days:
        raise InvalidArgument("sales must turn warm before they turn cold")
    lake = Lake(spark, lake_root)
    raw = read_input(spark, input_dir, "raw_sales")
    as_of_day = (
        raw.select(periods_since_epoch(F.max("received_ts"), DAY_MICROS)).first()[0]
        or 0
    )
    conditions = _tier_conditions(as_of_day, warm_from_days, cold_from_days)

    def write_tier(tier: str) -> dict[str, Any]:
        dataset = Dataset(
            f"{TIERED_SALES.name}/tier={tier}", TIER_LAYOUTS[tier], RAW_SALES
        )
        lake.write(dataset, raw.filter(conditions[tier]))
        return {
            "tier": tier,
            "codec": dataset.layout.codec,
            **lake.footprint(dataset)._asdict(),
        }

    file_stats = create_report_df(
        spark,
        run_concurrently(spark, write_tier, TIER_LAYOUTS),
        "tier string, codec string, file_count bigint, size_bytes bigint",
    )
    row_stats = (
        lake.read(TIERED_SALES)
        .groupBy("tier")
        .agg(
            count("*").alias("row_count"),
            to_utc_date(F.min("sale_ts")).alias("first_day"),
            to_utc_date(F.max("sale_ts")).alias("last_day"),
        )
    )
    return row_stats.join(file_stats, "tier").select(
        "tier",
        "codec",
        "row_count",
        "first_day",
        "last_day",
        "file_count",
        "size_bytes",
    )
