"""The grand total row that standard SQL's rollup returns for empty input but Spark's omits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit


def ensure_total_row(
    rollup: DataFrame, level_column: str, total_label: str, count_columns: Sequence[str]
) -> DataFrame:
    """Add a ``total_label`` row, with zero counts and nulls elsewhere, if the rollup lacks one."""
    placeholder_df = rollup.sparkSession.range(1, numPartitions=1).select(
        lit(total_label).alias(level_column),
        lit(True).alias("_stand_in"),
        *(lit(0).alias(name) for name in count_columns),
    )
    return (
        rollup.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("_alone", count("*").over(Window.partitionBy(level_column)) == 1)
        .filter(col("_stand_in").isNull() | col("_alone"))
        .select(rollup.columns)
    )
