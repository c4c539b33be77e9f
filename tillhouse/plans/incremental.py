"""Incremental updates to the Silver and Gold tables.

Each job rewrites only the affected partitions and is idempotent, so rerunning it after an
interruption or by mistake does not change the result.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import (
    date_range_filter,
    in_month,
    month_label,
    to_utc_date,
)
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.operators.copies import deduplicate
from tillhouse.operators.keys import split_by_keys
from tillhouse.plans.bronze import BRONZE_SALES, ingest_delivery, ingest_stores
from tillhouse.plans.clean_sales import CleanSales
from tillhouse.plans.corrections import build_corrected_sales, get_merged_states
from tillhouse.plans.gold import DAILY_REVENUE_BY_YEAR, build_daily_revenue
from tillhouse.plans.silver import (
    SILVER_SALES,
    build_silver,
    enrich_sales,
    filter_valid_sales,
)
from tillhouse.sources.inputs import read_input, read_sales_and_stores
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.workspace import materialize, create_work_folder

log = logging.getLogger(__name__)


def _find_duplicate_ids(raw: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return the sale ids in ``raw`` that are duplicated or already in ``existing_ids``."""
    incoming_ids = raw.select("sale_id", lit(False).alias("known"))
    by_id = incoming_ids.union(existing_ids.select("sale_id", lit(True))).groupBy(
        "sale_id"
    )
    is_duplicate = (count("*") > 1) & ~bool_and("known")
    return by_id.agg(when(is_duplicate, bool_or("known")).alias("known")).dropna(
        subset="known"
    )


def append_new_sales(
    silver: PartitionedTable, raw: DataFrame, stores: DataFrame
) -> None:
    """Append, as new files, the valid sales that are not in Silver and have no merged correction.

    Duplicates share a month and id, so the lookup scans only the delivery's month partitions, and
    within them only the ORC stripes that overlap its id range. Duplicates are detected from the ids
    alone, so a non-duplicate sale is shuffled only to partition it by month.
    """
    merged_states = get_merged_states(silver)
    silver.recover()
    merged_states.recover()
    if not silver.partitions() and merged_states.is_empty():
        silver.append(build_silver(raw, stores))
        return
    month = month_label(to_utc_date("sale_ts"))
    sale_id = col("sale_id")
    months, min_id, max_id = raw.agg(
        collect_set(month), F.min(sale_id), F.max(sale_id)
    ).first()
    existing_ids = silver.read(months).select(sale_id).union(merged_states.sale_ids())
    with create_work_folder(silver.spark, "repeats") as folder:
        duplicate_ids = materialize(
            _find_duplicate_ids(
                raw, existing_ids.filter(sale_id.between(min_id, max_id))
            ),
            folder,
        )
        unique_sales, duplicate_sales = split_by_keys(
            filter_valid_sales(raw, stores), duplicate_ids.select(sale_id)
        )
        deduplicated = deduplicate(duplicate_sales, "sale_id").join(
            duplicate_ids.filter("known"), "sale_id", "left_anti"
        )
        silver.append(enrich_sales(unique_sales.unionByName(deduplicated), stores))


def load_deliveries(
    lake: Lake, silver: PartitionedTable, stores: DataFrame
) -> list[str]:
    """Load the completed Bronze deliveries not yet applied to Silver and return their ids."""
    bronze = PartitionedTable(lake, BRONZE_SALES)
    pending_ids = sorted(set(bronze.applied()).difference(silver.applied()))
    for delivery_id in pending_ids:
        append_new_sales(silver, bronze.appended(delivery_id), stores)
        silver.mark_applied(delivery_id)
        log.info("loaded delivery %s into %s", delivery_id, silver.path)
    return pending_ids


def backfill_month(
    silver: PartitionedTable, raw: DataFrame, stores: DataFrame, month: str
) -> DataFrame:
    """Rebuild one Silver partition (``YYYY-MM`` or ``unknown``), preserving applied corrections.

    Returns ``rows_before``, ``row_count`` and ``revenue`` for every month in the table.
    """
    month_filter = in_month("sale_ts", month)
    merged_states = get_merged_states(silver)
    silver.recover()
    merged_states.recover()
    before = materialize(
        silver.scan().groupBy("sale_month").agg(count("*").alias("rows_before"))
    )
    original_sales = build_silver(raw.filter(month_filter), stores)
    uncorrected = original_sales.join(merged_states.sale_ids(), "sale_id", "left_anti")
    corrected = build_corrected_sales(merged_states.read().filter(month_filter), stores)
    silver.replace([month], uncorrected.unionByName(corrected))

    revenue = from_cents(F.sum(to_cents("net_amount"))).alias("revenue")
    after = (
        silver.scan().groupBy("sale_month").agg(count("*").alias("row_count"), revenue)
    )
    return before.join(after, "sale_month", "right").fillna({"rows_before": 0})


def restate_days(
    mart: PartitionedTable, clean_sales: CleanSales, days: DataFrame
) -> DataFrame:
    """Recompute the given ``sale_date`` values and upsert them into the daily mart.

    Returns the full mart with each day's ``orders_before`` and a ``status`` of ``new``,
    ``restated`` or ``unchanged``.
    """
    mart.recover()
    before = materialize(mart.read().select(col("sale_date").alias("day"), "orders"))
    sales = clean_sales.rows.join(
        days, clean_sales.rows.sale_date.eqNullSafe(days.sale_date), "left_semi"
    )
    mart.upsert(
        materialize(build_daily_revenue(replace(clean_sales, rows=sales))),
        ["sale_date"],
    )

    after = mart.read()
    orders_before = zeroifnull(before.orders)
    status = (
        when(orders_before == 0, "new")
        .when(orders_before == after.orders, "unchanged")
        .otherwise("restated")
    )
    return after.join(before, after.sale_date.eqNullSafe(before.day), "left").select(
        after["*"], orders_before.alias("orders_before"), status.alias("status")
    )


def land_delivery(
    spark: SparkSession, input_dir: str, lake_root: str, *, name: str
) -> DataFrame:
    """Ingest the raw sales into Bronze as a named delivery and return the stored rows.

    Idempotent: the same rows under the same name are ingested only once.
    """
    bronze = PartitionedTable(Lake(spark, lake_root), BRONZE_SALES)
    return bronze.appended(
        ingest_delivery(bronze, read_input(spark, input_dir, "raw_sales"), name)
    )


def load_silver_deliveries(
    spark: SparkSession, input_dir: str, lake_root: str
) -> DataFrame:
    """Load pending Bronze deliveries into Silver and return the Silver table.

    Only sales missing from the table are appended, as new files, so duplicate deliveries are safe.
    The store dimension is read from ``input_dir``.
    """
    lake = Lake(spark, lake_root)
    silver = PartitionedTable(lake, SILVER_SALES)
    load_deliveries(
        lake, silver, ingest_stores(lake, read_input(spark, input_dir, "stores"))
    )
    return silver.read()


def backfill_silver_month(
    spark: SparkSession, input_dir: str, lake_root: str, *, month: str
) -> DataFrame:
    """Backfill one Silver month with its late-arriving sales, leaving other partitions unchanged.

    Returns the before and after row counts and the revenue for every month in the table.
    """
    silver = PartitionedTable(Lake(spark, lake_root), SILVER_SALES)
    return backfill_month(silver, *read_sales_and_stores(spark, input_dir), month)


def refresh_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    lake_root: str,
    *,
    received_after: datetime | None = None,
    through_silver: bool = False,
) -> DataFrame:
    """Refresh the daily mart, restating only the sale dates that have newly received sales.

    Without ``received_after``, all input sales are treated as new, which builds the full mart. Days
    are recomputed from the input, which must contain all their sales and is scanned only for those
    days. With ``through_silver``, new sales are appended to Silver and days are recomputed from its
    affected month partitions instead, so corrections are included.
    """
    lake = Lake(spark, lake_root)
    raw, stores = read_sales_and_stores(spark, input_dir)
    new_sales = (
        raw.filter(col("received_ts") > received_after) if received_after else raw
    )
    days = materialize(
        new_sales.select(to_utc_date("sale_ts").alias("sale_date")).distinct()
    )
    if through_silver:
        silver = PartitionedTable(lake, SILVER_SALES)
        append_new_sales(silver, new_sales, stores)
        clean_sales = CleanSales.from_silver(
            silver.read(silver.partitions_of(days)), stores
        )
    else:
        date_filter = date_range_filter(
            "sale_ts", [row.sale_date for row in days.collect()]
        )
        clean_sales = CleanSales.from_raw(raw.filter(date_filter), stores)
    return restate_days(
        PartitionedTable(lake, DAILY_REVENUE_BY_YEAR), clean_sales, days
    )
