"""Streaming ingestion of the back office's change feed, which arrives out of order."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.sale_states import SaleStateTable, corrections_to_states
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import run_foreach_batch, read_input_stream

LIVE_SALE_STATES = "live/corrected_sales"


def stream_corrections_upsert(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain a table with the latest state of each corrected sale.

    Incoming states are compared with stored ones, and deletes are kept as tombstones. Stale or
    duplicate changes therefore write nothing, and the stream itself is stateless. Superseded states
    remain in the files until compaction, so read the table through ``SaleStateTable``.
    """
    lake = Lake(spark, lake_root)
    table = SaleStateTable(lake, LIVE_SALE_STATES)
    table.recover()

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.record(table.newer(batch_df))

    states_df = corrections_to_states(
        read_input_stream(spark, input_dir, "sale_corrections")
    )
    run_foreach_batch(
        lake, table.dataset, states_df, every, upsert_batch, output_mode="append"
    )
    return table.read()
