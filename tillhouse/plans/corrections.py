"""Back-office corrections: updates, inserts and deletes of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, zeroifnull

from tillhouse.functions.money import from_cents
from tillhouse.operators.comparison import compute_net_changes
from tillhouse.operators.keys import fits_broadcast
from tillhouse.plans.bronze import ingest_stores
from tillhouse.plans.clean_sales import CleanSales
from tillhouse.plans.sale_states import (
    SaleStateTable,
    get_latest_states,
    corrections_to_states,
)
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

MERGED_STATES_PATH = "_corrections/states"


def get_merged_states(silver: PartitionedTable) -> SaleStateTable:
    """Return the table of sale states already merged into Silver.

    It is stored in a hidden directory under Silver, so rebuilding Silver deletes it.
    """
    return SaleStateTable(Lake(silver.spark, silver.path), MERGED_STATES_PATH)


def build_corrected_sales(states: DataFrame, stores: DataFrame) -> DataFrame:
    """Build Silver rows from non-deleted sale states, applying the standard validation rules."""
    return enrich_sales(
        filter_valid_sales(states.filter(~col("deleted")), stores), stores
    )


def merge_corrections(
    silver: PartitionedTable, corrections: DataFrame, stores: DataFrame
) -> None:
    """Merge into Silver the corrections that are newer than any already applied to their sale.

    Only stripes overlapping the corrected ID range are scanned, and only months with changed rows
    are rewritten. States are recorded last, so an interrupted merge is safe to retry.
    """
    spark = silver.spark
    state_table = get_merged_states(silver)
    silver.recover()
    state_table.recover()
    with create_work_folder(spark, "states") as states_dir, create_work_folder(
        spark, "changes"
    ) as changes_dir:
        states = materialize(
            state_table.newer(corrections_to_states(corrections)), states_dir
        )
        min_id, max_id = states.agg(F.min("sale_id"), F.max("sale_id")).first()
        if min_id is None:
            return
        candidates = silver.read().filter(col("sale_id").between(min_id, max_id))
        ids = states.select("sale_id")
        existing_df = candidates.join(
            broadcast(ids) if fits_broadcast(ids) else ids, "sale_id", "semi"
        )
        changes = materialize(
            compute_net_changes(existing_df, build_corrected_sales(states, stores)),
            changes_dir,
        )
        silver.apply_changes(changes, ["sale_id"])
        state_table.record(states)


def silver_merge_corrections(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    rebuild: bool = True
) -> DataFrame:
    """Merge back-office corrections into Silver and return the table.

    If ``rebuild`` is true, Silver is first rebuilt from the raw sales. Merged states are tracked,
    so corrections may arrive out of order and only need to be supplied once.
    """
    lake = Lake(spark, lake_root)
    corrections = read_input(spark, input_dir, "sale_corrections")
    stores = ingest_stores(lake, read_input(spark, input_dir, "stores"))
    silver = PartitionedTable(lake, SILVER_SALES)
    if rebuild:
        silver.overwrite(
            build_silver(read_input(spark, input_dir, "raw_sales"), stores)
        )
    merge_corrections(silver, corrections, stores)
    return silver.read()


def correction_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview how the corrections would restate daily sales and revenue, without writing.

    A corrected sale is subtracted from its original date and added to its new date, counting each
    version only if it is valid. Unaffected dates are omitted.
    """
    raw_sales, stores = read_sales_and_stores(spark, input_dir)
    changes = corrections_to_states(read_input(spark, input_dir, "sale_corrections"))

    def build_signed_sales(sales: DataFrame, sign: int) -> DataFrame:
        clean_df = CleanSales.from_raw(sales, stores).once(
            "sale_id", "sale_date", "net_cents"
        )
        return clean_df.withColumn("sign", lit(sign))

    removed_df = build_signed_sales(raw_sales, -1).join(
        changes.select("sale_id").distinct(), "sale_id", "left_semi"
    )
    added_df = build_signed_sales(get_latest_states(changes).filter(~col("deleted")), 1)
    sign = col("sign")
    by_date = removed_df.unionByName(added_df).groupBy("sale_date")
    return by_date.agg(
        count_if(sign < 0).alias("sales_leaving"),
        count_if(sign > 0).alias("sales_entering"),
        from_cents(zeroifnull(F.sum(sign * col("net_cents")))).alias("revenue_change"),
    )
