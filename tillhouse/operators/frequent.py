"""Heavy-hitter detection in bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

COUNTERS_PER_FREQUENT_VALUE = 100


def find_frequent_values(df: DataFrame, one_in: int) -> DataFrame:
    """Find each column's non-null values with a frequency above ``1 / one_in``, in one scan.

    Returns ``column``, ``value`` as a string, its estimated ``count`` and the ``total`` row count.
    Each task emits a fixed-size frequent-items sketch per column (Anderson et al., 2017). The
    sketch overestimates by at most 1/30 of the threshold, so no frequent value is missed.
    """

    def approx_top_k(name: str) -> Column:
        sketch_args = lit(2 * one_in), lit(COUNTERS_PER_FREQUENT_VALUE * one_in)
        top_values = call_function("approx_top_k", col(name), *sketch_args)
        return top_values.cast("array<struct<value: string, count: bigint>>").alias(
            name
        )

    return (
        df.agg(count("*").alias("total"), *map(approx_top_k, df.columns))
        .unpivot("total", df.columns, "column", "commonest")
        .select("column", inline("commonest"), "total")
        .filter(col("value").isNotNull() & (col("count") * one_in > col("total")))
    )
