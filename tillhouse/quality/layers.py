"""Row count and revenue reconciliation across the Bronze, Silver and Gold layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tillhouse.errors import VerificationFailed
from tillhouse.functions.money import to_cents, ratio_half_up
from tillhouse.plans.bronze import BRONZE_SALES, BRONZE_STORES
from tillhouse.plans.corrections import build_corrected_sales, get_merged_states
from tillhouse.plans.gold import DAILY_REVENUE, SALES_BY_STORE
from tillhouse.plans.medallion import build_layers
from tillhouse.plans.silver import (
    REJECTION_REASONS,
    SILVER_SALES,
    flag_violations,
    filter_valid_sales,
)
from tillhouse.sources.inputs import read_sales_and_stores
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.reports import create_report_df

# Check name -> (expected metric, actual metric). The two must be equal.
_RECONCILIATION_CHECKS = {
    "silver_rows": ("clean_sales", "silver_rows"),
    "silver_distinct_ids": ("clean_sales", "silver_ids"),
    "store_mart_sales": ("silver_rows", "store_sales"),
    "store_mart_quantity": ("silver_quantity", "store_quantity"),
    "store_mart_revenue": ("silver_cents", "store_cents"),
    "daily_mart_orders": ("silver_rows", "daily_orders"),
    "daily_mart_revenue": ("silver_cents", "daily_cents"),
}


def summarize_row_losses(raw_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return a one-row breakdown of Bronze into duplicates, rejected sales and Silver rows.

    Rejected sales are counted under the first rule they violate.
    """
    outcomes = (*REJECTION_REASONS, "silver_rows")
    reason_codes = [
        when(col(reason), index) for index, reason in enumerate(REJECTION_REASONS)
    ]
    outcome = coalesce(*reason_codes, lit(len(REJECTION_REASONS))).alias("outcome")
    sales_df = flag_violations(raw_df, stores_df).groupBy("sale_id", outcome).count()
    bronze_rows = zeroifnull(F.sum("count"))
    counts_df = sales_df.agg(
        bronze_rows.alias("bronze_rows"),
        (bronze_rows - count("*")).alias("duplicate_rows"),
        *(
            count_if(col("outcome") == index).alias(name)
            for index, name in enumerate(outcomes)
        ),
    )
    dropped = col("bronze_rows") - col("silver_rows")
    return counts_df.withColumn(
        "dropped_pct", ratio_half_up(100 * dropped, col("bronze_rows"), 1)
    )


def _compute_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    totals_df = df.agg(
        *(zeroifnull(expr).alias(name) for name, expr in aggregates.items())
    )
    return totals_df.unpivot([], list(aggregates), "figure", "value")


def reconcile(lake: Lake) -> DataFrame:
    """Reconcile Silver with Bronze and both marts with Silver, reading each from storage.

    Takes merged corrections into account. Raises ``VerificationFailed`` listing all failed checks.
    """
    table = PartitionedTable(lake, SILVER_SALES)
    silver_df = table.read()
    stores_df = lake.read(BRONZE_STORES)
    states = get_merged_states(table)
    original_ids = (
        filter_valid_sales(lake.read(BRONZE_SALES), stores_df)
        .select("sale_id")
        .distinct()
    )
    corrected_ids = build_corrected_sales(states.read(), stores_df).select("sale_id")
    valid_ids = original_ids.join(states.sale_ids(), "sale_id", "left_anti").union(
        corrected_ids
    )
    metric_dfs = [
        _compute_metrics(valid_ids, clean_sales=count("*")),
        _compute_metrics(silver_df, silver_ids=count_distinct("sale_id")),
        _compute_metrics(
            silver_df,
            silver_rows=count("*"),
            silver_quantity=F.sum("quantity"),
            silver_cents=F.sum(to_cents("net_amount")),
        ),
        _compute_metrics(
            lake.read(SALES_BY_STORE),
            store_sales=F.sum("sales_count"),
            store_quantity=F.sum("total_quantity"),
            store_cents=F.sum(to_cents("total_revenue")),
        ),
        _compute_metrics(
            lake.read(DAILY_REVENUE),
            daily_orders=F.sum("orders"),
            daily_cents=F.sum(to_cents("revenue")),
        ),
    ]
    metrics = dict(reduce(DataFrame.unionByName, metric_dfs).collect())
    checks = [
        {"check_name": name, "expected": metrics[expected], "actual": metrics[actual]}
        for name, (expected, actual) in _RECONCILIATION_CHECKS.items()
    ]
    if failed := [check for check in checks if check["expected"] != check["actual"]]:
        raise VerificationFailed(f"the layers under {lake.root} disagree: {failed}")
    report_df = create_report_df(
        lake.spark, checks, "check_name string, expected bigint, actual bigint"
    )
    return report_df.withColumn("passed", col("expected") == col("actual"))


def layer_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of rows dropped between Bronze and Silver by each rule.

    A sale is counted under the first rule it violates, so the counts sum to the Bronze row count.
    """
    return summarize_row_losses(*read_sales_and_stores(spark, input_dir))


def layer_reconciliation(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Reconcile the stored layers, rebuilding them first unless ``rebuild`` is false."""
    lake = Lake(spark, lake_root)
    if rebuild:
        build_layers(lake, *read_sales_and_stores(spark, input_dir))
    return reconcile(lake)
