"""Detect quick voids: sales that the back office deleted within a day.

Either side can arrive arbitrarily late, so a stream-stream join would have to keep every sale in
state indefinitely. Matches are at most a day apart in event time, so both sides are instead stored
in tables partitioned by event time. Each micro-batch reads only the partitions that could match,
and only the row groups that overlap its ID range. Partitions are compacted as files accumulate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, timestamp_micros, unix_micros

from tillhouse.functions.dates import (
    DAY_MICROS,
    SECOND_MICROS,
    micros_between,
    month_label,
    to_utc_date,
    week_label,
)
from tillhouse.functions.money import integer_divide
from tillhouse.operators.copies import deduplicate
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import PARQUET_SNAPPY, PARQUET_ZSTD
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable
from tillhouse.sources.schemas import BIGINT, TIMESTAMP, columns
from tillhouse.streaming.runner import run_foreach_batch, read_input_stream

SEEN_SALES = PartitionedDataset(
    "progress/seen_sales",
    PARQUET_SNAPPY,
    columns(sale_id=BIGINT, store_id=BIGINT, sale_ts=TIMESTAMP),
    "sale_week",
    lambda: week_label(to_utc_date("sale_ts")),
)
SEEN_DELETES = PartitionedDataset(
    "progress/seen_deletes",
    PARQUET_SNAPPY,
    columns(correction_id=BIGINT, sale_id=BIGINT, changed_ts=TIMESTAMP),
    "change_month",
    lambda: month_label(to_utc_date("changed_ts")),
)
LIVE_QUICK_VOIDS = PartitionedDataset(
    "live/quick_voids",
    PARQUET_ZSTD,
    columns(
        correction_id=BIGINT,
        sale_id=BIGINT,
        store_id=BIGINT,
        sale_ts=TIMESTAMP,
        changed_ts=TIMESTAMP,
        delay_s=BIGINT,
    ),
    SEEN_DELETES.partition_column,
    SEEN_DELETES.partition_of,
)


def find_quick_voids(sales: DataFrame, deletes: DataFrame) -> DataFrame:
    """Deduplicate both inputs and return the deletes made within a day after their sale."""
    deletes = deduplicate(deletes, "correction_id")
    # If the deletes are small enough to broadcast, Spark runs the semi join before shuffling sales.
    deleted_sales = deduplicate(sales, "sale_id").join(deletes, "sale_id", "left_semi")
    delay_micros = micros_between("sale_ts", "changed_ts")
    return (
        deletes.join(deleted_sales, "sale_id")
        .filter(delay_micros.between(0, DAY_MICROS))
        .withColumn("delay_s", integer_divide(delay_micros, SECOND_MICROS))
    )


def _explode_interval_bounds(
    df: DataFrame, timestamp_col: str, offset_micros: int, output_col: str
) -> DataFrame:
    """Emit two rows per input row in ``output_col``: its timestamp with and without the offset."""
    shifted_ts = timestamp_micros(unix_micros(timestamp_col) + offset_micros)
    return df.select(stack(lit(2), timestamp_col, shifted_ts).alias(output_col))


def _filter_by_sale_id_range(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to the ``sale_id`` range of ``new_df``, allowing predicate pushdown."""
    min_id, max_id = new_df.agg(F.min("sale_id"), F.max("sale_id")).first()
    return stored_df.filter(col("sale_id").between(min_id, max_id))


def _append_and_compact(table: PartitionedTable, df: DataFrame) -> None:
    table.repack(table.fragmented(table.append(df)))


def stream_quick_voids(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Report sales deleted within a day, whether the sale or the delete arrives first.

    Returns one row per delete made 0 to 24 hours after ``sale_ts``, including for invalid sales.
    """
    lake = Lake(spark, lake_root)
    seen_sales = PartitionedTable(lake, SEEN_SALES)
    seen_deletes = PartitionedTable(lake, SEEN_DELETES)
    voids = PartitionedTable(lake, LIVE_QUICK_VOIDS)
    for table in (seen_sales, seen_deletes, voids):
        table.recover()

    # A replay adds duplicates to the seen tables but does not change matches or duplicate voids.
    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_sales = batch_df.filter(col("correction_id").isNull()).to(SEEN_SALES.schema)
        new_deletes = batch_df.filter(col("correction_id").isNotNull()).to(
            SEEN_DELETES.schema
        )
        sale_ts_bounds = _explode_interval_bounds(
            new_deletes, "changed_ts", -DAY_MICROS, "sale_ts"
        )
        delete_ts_bounds = _explode_interval_bounds(
            new_sales, "sale_ts", DAY_MICROS, "changed_ts"
        )
        weeks = seen_sales.partitions_of(sale_ts_bounds)
        months = voids.partitions_of(
            delete_ts_bounds.union(new_deletes.select("changed_ts"))
        )
        stored_sales = _filter_by_sale_id_range(seen_sales.read(weeks), new_deletes)

        _append_and_compact(seen_deletes, new_deletes)
        stored_sale_voids = find_quick_voids(stored_sales, new_deletes)
        new_sale_voids = find_quick_voids(
            new_sales, _filter_by_sale_id_range(seen_deletes.read(months), new_sales)
        )
        batch_voids = deduplicate(
            stored_sale_voids.unionByName(new_sale_voids), "correction_id"
        )
        _append_and_compact(
            voids, batch_voids.join(voids.read(months), "correction_id", "left_anti")
        )
        _append_and_compact(seen_sales, new_sales)

    sales = read_input_stream(spark, input_dir, "raw_sales").filter(
        col("sale_ts").isNotNull()
    )
    corrections = read_input_stream(spark, input_dir, "sale_corrections")
    deletes = corrections.filter(col("change_type") == "delete").to(SEEN_DELETES.schema)
    sales_and_deletes = sales.to(SEEN_SALES.schema).unionByName(
        deletes, allowMissingColumns=True
    )
    run_foreach_batch(
        lake,
        LIVE_QUICK_VOIDS,
        sales_and_deletes,
        every,
        process_batch,
        output_mode="append",
    )
    return voids.read()
