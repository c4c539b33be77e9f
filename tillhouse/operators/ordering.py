"""Rankings and running totals that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.sources.workspace import materialize


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``, applying the limit per task first."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, n: int, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark applies the limit per task before the shuffle, so no task receives an entire large group.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    **weights: Column
) -> DataFrame:
    """Add a column per named weight with its sum over the preceding rows in the group.

    Rows are range-partitioned about evenly, so a large group spans many tasks. Each partition is
    summed independently and offset by the total of the preceding partitions. ``order_by`` must be
    unique within a group. If ``group_by`` is empty, all rows form one group.
    """
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    offset_window = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(*frame)
    local_window = Window.partitionBy("_slice").orderBy(*order_by).rowsBetween(*frame)
    slice_key = struct(*group_by, "_range").alias("_slice")

    offsets_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            slice_key,
            *(F.sum(name).over(offset_window).alias(name) for name in weights)
        )
    )
    prefix_sums = [
        (zeroifnull(name) + zeroifnull(F.sum(weight).over(local_window))).alias(name)
        for name, weight in weights.items()
    ]
    return (
        partitioned_df.select("*", slice_key)
        .join(offsets_df, "_slice")
        .select(*df.columns, *prefix_sums)
    )
