"""Sessionize sales into visits per customer and store, split by an inactivity gap.

Spark's session windows either need a watermark, which would drop late sales, or emit all sessions
in every micro-batch. Instead, visits are stored in a table and each micro-batch is merged into it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.dates import (
    MINUTE_MICROS,
    micros_between,
    periods_since_epoch,
    to_utc_date,
    week_label,
)
from tillhouse.operators.comparison import compute_net_changes
from tillhouse.plans.clean_sales import CleanSales
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable
from tillhouse.sources.schemas import BIGINT, STRING, TIMESTAMP, columns
from tillhouse.sources.workspace import materialize, create_work_folder
from tillhouse.streaming.runner import run_foreach_batch, read_sales_and_stores

SESSION_GAP_MICROS = 30 * MINUTE_MICROS
VISITOR_KEY_COLUMNS = ("customer_email", "store_id")

LIVE_VISITS = PartitionedDataset(
    "live/customer_visits",
    PARQUET_ZSTD,
    columns(
        customer_email=STRING,
        store_id=BIGINT,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        sale_count=BIGINT,
        units=BIGINT,
    ),
    "end_week",
    lambda: week_label(to_utc_date("last_ts")),
)


def aggregate_partial_visits(sales: DataFrame) -> DataFrame:
    """Pre-aggregate each visitor's sales into tumbling windows the length of the session gap.

    Sales in one window always belong to the same visit. Even the skewed walk-in email address is
    reduced to at most one row per window, so it can be sorted in a single task.
    """
    period = periods_since_epoch("sale_ts", SESSION_GAP_MICROS).alias("period")
    partial_visits = sales.groupBy(*VISITOR_KEY_COLUMNS, period).agg(
        F.min("sale_ts").alias("first_ts"),
        F.max("sale_ts").alias("last_ts"),
        count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
    )
    return partial_visits.drop("period")


def merge_partial_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge each visitor's partial or stored visits that overlap or are within the session gap."""
    visitor_window = Window.partitionBy(*VISITOR_KEY_COLUMNS).orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(previous_max_ts, "first_ts")
    return (
        partial_visits.withColumn("after_pause", gap_micros > SESSION_GAP_MICROS)
        .withColumn("visit", count_if("after_pause").over(visitor_window))
        .groupBy(*VISITOR_KEY_COLUMNS, "visit")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("units").alias("units"),
        )
        .drop("visit")
    )


def upsert_visits(visits: PartitionedTable, sales: DataFrame, change_id: str) -> None:
    """Merge new sales into the visits table, unless ``change_id`` has already been applied.

    Sorting is limited to the batch's visitors and to their visits within one session gap of the
    batch's time range. Only weekly partitions that contain a changed visit are rewritten.
    """
    if visits.has_applied(change_id):
        return
    sale_micros = unix_micros("sale_ts")
    lower_bound = F.min(sale_micros) - SESSION_GAP_MICROS
    upper_bound = F.max(sale_micros) + SESSION_GAP_MICROS
    first_week = week_label(to_utc_date(timestamp_micros(lower_bound)))
    bounds = sales.agg(
        lower_bound.alias("start"), upper_bound.alias("end"), first_week.alias("week")
    ).first()
    if bounds.start is None:
        return
    weeks = [week for week in visits.partitions() if week >= bounds.week]
    if not weeks:
        visits.append(
            merge_partial_visits(aggregate_partial_visits(sales)), change_id=change_id
        )
        return
    candidate_visits = (
        visits.read(weeks)
        .filter(col("last_ts") >= timestamp_micros(lit(bounds.start)))
        .filter(col("first_ts") <= timestamp_micros(lit(bounds.end)))
        .join(
            sales.select(*VISITOR_KEY_COLUMNS).distinct(),
            list(VISITOR_KEY_COLUMNS),
            "left_semi",
        )
    )
    merged_visits = merge_partial_visits(
        candidate_visits.unionByName(aggregate_partial_visits(sales))
    )
    with create_work_folder(visits.spark, "changes") as work_dir:
        changes = materialize(
            compute_net_changes(candidate_visits, merged_visits), work_dir
        )
        visits.apply_changes(
            changes, [*VISITOR_KEY_COLUMNS, "first_ts"], change_id=change_id
        )


def stream_customer_visits(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Sessionize streaming sales per customer and store. A late sale may merge two visits.

    Returns one row per visit, including open visits. A gap of over 30 minutes starts a new visit.
    """
    lake = Lake(spark, lake_root)
    clean_sales = CleanSales.from_raw(*read_sales_and_stores(spark, input_dir))
    sales = clean_sales.once(*VISITOR_KEY_COLUMNS, "sale_ts", "quantity", complete=True)
    visits = PartitionedTable(lake, LIVE_VISITS)
    visits.recover()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_visits(visits, batch_df, f"batch-{batch_id}")

    run_foreach_batch(
        lake, LIVE_VISITS, sales, every, upsert_batch, output_mode="append"
    )
    return visits.read()
