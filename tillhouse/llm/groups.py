"""Salted joins and aggregations for skewed keys.

Rows are salted and joined to their group's value on key and salt, which spreads a hot key across
tasks. The value is replicated only for salts that occur, so small groups incur no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.columns import unique_column_name
from tillhouse.session import get_shuffle_partitions


def _add_salt(df: DataFrame, salt_by: str) -> tuple[DataFrame, str]:
    salt = unique_column_name(df, "salt")
    num_salts = lit(get_shuffle_partitions(df.sparkSession))
    return df.withColumn(salt, pmod(xxhash64(salt_by), num_salts)), salt


def with_group_minimum(
    df: DataFrame, key: str, salt_by: str, *, gather: bool = False, **values: Column
) -> DataFrame:
    """Add the minimum of each named expression per ``key``. The key must not be null.

    ``salt_by`` names a column that varies within a group. The input is scanned twice. With
    ``gather``, rows with the same ``key`` and ``salt_by`` are co-located in one partition,
    regardless of the size of either side of the join.
    """
    salted_df, salt = _add_salt(df, salt_by)
    partial_df = salted_df.groupBy(key, salt).agg(
        *(F.min(v).alias(name) for name, v in values.items())
    )
    key_window = Window.partitionBy(key)
    minima_df = partial_df.withColumns(
        {name: F.min(name).over(key_window) for name in values}
    )
    # Spark may skip or split a join's shuffle, but always honors an explicit repartition.
    partitioned_df = salted_df.repartition(key, salt) if gather else salted_df
    return partitioned_df.join(minima_df, [key, salt]).drop(salt)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting the join to handle skew.

    ``salt_by`` names a column that varies among rows with the same key. ``df`` is scanned twice.
    """
    salted_df, salt = _add_salt(df, salt_by)
    salted_lookup_df = salted_df.select(key, salt).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, salt], "left").drop(salt)
