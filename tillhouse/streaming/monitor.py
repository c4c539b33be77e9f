"""Streaming data quality monitoring of the invalid row rate in incoming sales."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from tillhouse.functions.dates import to_utc_date, year_label
from tillhouse.plans.silver import REJECTION_REASONS, has_violation, flag_violations
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable
from tillhouse.sources.schemas import BIGINT, BOOLEAN, TIMESTAMP, columns
from tillhouse.streaming.runner import run_foreach_batch, read_sales_and_stores

log = logging.getLogger(__name__)

LIVE_QUALITY = PartitionedDataset(
    "live/sales_quality",
    PARQUET_ZSTD,
    columns(
        window_start=TIMESTAMP,
        row_count=BIGINT,
        **dict.fromkeys(REJECTION_REASONS, BIGINT),
        bad_rows=BIGINT,
        alert=BOOLEAN,
    ),
    "window_year",
    lambda: year_label(to_utc_date("window_start")),
)


def compute_sliding_window_quality(
    raw_df: DataFrame, stores_df: DataFrame, alert_share: float
) -> DataFrame:
    """Count rows and violations in 24-hour sliding windows over ``received_ts``.

    Windows start every six hours, aligned to midnight UTC.
    """
    windows = flag_violations(raw_df, stores_df).groupBy(
        window("received_ts", "24 hours", "6 hours")
    )
    counts_df = windows.agg(
        count("*").alias("row_count"),
        *(count_if(reason).alias(reason) for reason in REJECTION_REASONS),
        count_if(has_violation()).alias("bad_rows"),
    )
    exceeds_threshold = col("bad_rows") > alert_share * col("row_count")
    flagged_df = counts_df.withColumns(
        {"window_start": col("window.start"), "alert": exceeds_threshold}
    )
    return flagged_df.select(LIVE_QUALITY.schema.names)


def stream_quality_monitor(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None,
    alert_share: float = 0.25,
) -> DataFrame:
    """Monitor the invalid row rate and log a warning when it exceeds ``alert_share``.

    Writes one row per 24-hour window over ``received_ts``, sliding every six hours. Duplicates are
    included, and a row is counted under every rule it violates.
    """
    lake = Lake(spark, lake_root)
    raw_df, stores_df = read_sales_and_stores(spark, input_dir)
    table = PartitionedTable(lake, LIVE_QUALITY)
    table.recover()

    def upsert_and_alert(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["window_start"])
        if alert_count := batch_df.filter("alert").count():
            log.warning("too much junk in %d windows; see %s", alert_count, table.path)

    run_foreach_batch(
        lake,
        LIVE_QUALITY,
        compute_sliding_window_quality(raw_df, stores_df, alert_share),
        every,
        upsert_and_alert,
    )
    return table.read()
