"""Row-level DataFrame comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)


def compare_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two DataFrames with the same columns as multisets, using null-safe equality.

    Returns one row with ``source_rows``, ``target_rows``, ``distinct_rows`` (in the target),
    ``missing_rows`` (source only) and ``extra_rows`` (target only). Compares full rows rather than
    hashes, with a single shuffle for both directions.
    """
    tagged = source.withColumn("_from_source", lit(True)).unionByName(
        target.withColumn("_from_source", lit(False))
    )
    counts = tagged.groupBy(source.columns).agg(
        count_if("_from_source").alias("in_source"),
        count_if(~col("_from_source")).alias("in_target"),
    )
    count_diff = col("in_target") - col("in_source")
    metrics = {
        "source_rows": col("in_source"),
        "target_rows": col("in_target"),
        "distinct_rows": least("in_target", lit(1)),
        "missing_rows": greatest(-count_diff, lit(0)),
        "extra_rows": greatest(count_diff, lit(0)),
    }
    return counts.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def compute_net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of two row sets, with ``entering`` true for added rows."""
    old_rows = before.withColumn("entering", lit(False))
    grouped = old_rows.unionByName(after.withColumn("entering", lit(True))).groupBy(
        before.columns
    )
    is_added = when(count("*") == 1, F.max("entering")).alias("entering")
    return grouped.agg(is_added).dropna(subset="entering")
