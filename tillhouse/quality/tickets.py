"""Pre-load checks for the wide ticket fact table: amount validation and column profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType

from tillhouse.functions.money import to_cents
from tillhouse.sources.inputs import read_input
from tillhouse.sources.reports import create_report_df

TOLERANCE_CENTS = 1


def _expected_cents() -> dict[str, Column]:
    """Map each amount column to its expected value in cents, derived from the other columns."""
    quantity = col("ss_quantity")
    return {
        "ss_ext_sales_price": quantity * to_cents("ss_sales_price"),
        "ss_ext_list_price": quantity * to_cents("ss_list_price"),
        "ss_ext_wholesale_cost": quantity * to_cents("ss_wholesale_cost"),
        "ss_ext_discount_amt": to_cents("ss_ext_list_price")
        - to_cents("ss_ext_sales_price"),
        "ss_net_paid": to_cents("ss_ext_sales_price") - to_cents("ss_coupon_amt"),
        "ss_net_paid_inc_tax": to_cents("ss_net_paid") + to_cents("ss_ext_tax"),
        "ss_net_profit": to_cents("ss_net_paid") - to_cents("ss_ext_wholesale_cost"),
    }


def audit_amounts(df: DataFrame) -> DataFrame:
    """Count checked, skipped (null) and failed rows for each amount column in a single scan."""
    expected = _expected_cents()
    diffs_df = df.select(
        *(F.abs(to_cents(name) - expr).alias(name) for name, expr in expected.items())
    )
    column_stats = [
        struct(
            lit(name).alias("checked_column"),
            count(name).alias("checked_rows"),
            (count("*") - count(name)).alias("skipped_rows"),
            count_if(col(name) > TOLERANCE_CENTS).alias("failed_rows"),
            F.max(name).alias("max_gap_cents"),
        )
        for name in expected
    ]
    return diffs_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null count, exact cardinality, range and mode per numeric column in a single scan."""
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    # Unpivot integers into a separate column, since large IDs would lose precision as doubles.
    stack_args = []
    for index, field in enumerate(fields):
        integral_col = lit(None)
        fractional_col = col(field.name)
        if isinstance(field.dataType, IntegralType):
            integral_col, fractional_col = fractional_col, integral_col
        stack_args += [
            lit(index),
            integral_col.cast("bigint"),
            fractional_col.cast("double"),
        ]
    stacked_df = df.select(
        stack(lit(len(fields)), *stack_args).alias("index", "whole", "real")
    )
    counts_df = stacked_df.groupBy("index", "whole", "real").agg(
        count("*").alias("frequency")
    )

    # Pre-aggregate by frequency so the mode is selected from a small number of rows.
    value = coalesce(col("whole").cast("double"), "real")
    frequency_stats_df = counts_df.groupBy("index", "frequency").agg(
        count(value).alias("values"),
        count_if(value.isNull()).alias("nulls"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    non_null_frequency = when(col("values") > 0, col("frequency"))
    name_rows = (
        {"index": index, "column_name": field.name}
        for index, field in enumerate(fields)
    )
    return (
        create_report_df(df.sparkSession, name_rows, "index int, column_name string")
        .join(frequency_stats_df, "index", "left")
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(col("nulls") * col("frequency"))).alias("null_count"),
            zeroifnull(F.sum("values")).alias("distinct_count"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            max_by("low", non_null_frequency).alias("top_value"),
            zeroifnull(F.max(non_null_frequency)).alias("top_count"),
        )
    )


def ticket_amount_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the derived amounts in the ticket fact table.

    Returns one row per amount column. A line item fails if its amount differs from the expected
    value by more than one cent, and is skipped if any value involved is null.
    """
    return audit_amounts(read_input(spark, input_dir, "store_sales"))


def column_profile(
    spark: SparkSession, input_dir: str, *, table: str = "store_sales"
) -> DataFrame:
    """Profile a table's numeric columns using statistics that affect compression.

    Returns one row per column with its null count, exact distinct count, range and mode. Ties for
    the mode resolve to the smallest value.
    """
    return profile_columns(read_input(spark, input_dir, table))
