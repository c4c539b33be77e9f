"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. This module instead
uses a histogram to locate the bucket containing each target rank, then repeats within that bucket
until few enough values remain to sort. Histograms are partially aggregated per task, so these
passes shuffle very little data, and small groups need none.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import integer_divide
from tillhouse.sources.workspace import IterationCheckpoint

Position = Callable[[Column], Column]

SORT_LIMIT = 1_000_000
BUCKETS = 4096


def nearest_rank(numerator: int, denominator: int) -> Position:
    """Return a quantile's rank function, ``ceil(count * numerator / denominator)``."""
    return lambda count: integer_divide(
        count * numerator + (denominator - 1), denominator
    )


def select_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    positions: Mapping[str, Position],
    *,
    sort_limit: int = SORT_LIMIT,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return one row per group, with a column for the value at each named position.

    Positions are 1-based ascending ranks, computed from the group's value count. Values must be
    finite numbers. Nulls are ignored, and groups with no values are omitted. ``df`` is scanned
    once per pass, so it should be materialized.
    """
    values = df.filter(col(value_column).isNotNull()).select(
        struct(*group_by).alias("group"), col(value_column).alias("value")
    )
    targets = [
        struct(lit(name).alias("name"), position(col("size")).alias("position"))
        for name, position in positions.items()
    ]
    checkpoint = IterationCheckpoint()
    search_ranges = checkpoint.advance(
        _compute_value_ranges(values, "group").select("*", inline(array(*targets)))
    )

    low, high = col("low"), col("high")
    bucket = floor(try_divide(col("value") - low, high - low) * buckets)
    while not search_ranges.filter((col("size") > sort_limit) & (low < high)).isEmpty():
        search_ranges = checkpoint.advance(
            _narrow_search_ranges(search_ranges, values, bucket)
        )

    resolved_df = _narrow_search_ranges(search_ranges, values, col("value"))
    pivot_exprs = [
        F.max(when(col("name") == name, low)).alias(name) for name in positions
    ]
    return resolved_df.groupBy("group").agg(*pivot_exprs).select("group.*", *positions)


def compute_medians(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts."""
    positions = {
        "lower": nearest_rank(1, 2),
        "upper": lambda count: integer_divide(count, 2) + 1,
    }
    stats_df = select_order_statistics(df, group_by, value_column, positions)
    return stats_df.select(
        *group_by, ((col("lower") + col("upper")) / 2).alias("median")
    )


def _compute_value_ranges(values: DataFrame, *keys: Column | str) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _narrow_search_ranges(
    search_ranges: DataFrame, values: DataFrame, bucket: Column
) -> DataFrame:
    """Narrow each range to the bucket containing its position, rebasing the position onto it."""
    in_range = col("value").between(col("low"), col("high"))
    candidates = values.join(search_ranges, "group").filter(in_range)
    histogram = _compute_value_ranges(
        candidates, "group", "name", "position", bucket.alias("bucket")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("group", "name").orderBy("bucket")
    )
    return (
        histogram.withColumn(
            "position", col("position") - (running_count - col("size"))
        )
        .filter(col("position").between(1, col("size")))
        .drop("bucket")
    )
