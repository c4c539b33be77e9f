"""Filtering rows by a set of keys without shuffling the rows.

Spark estimates the size of the keys from their source files, and shuffles both sides of a join
before it knows the actual size. Here the keys are measured first, so materialize or cache them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.units import MIB

BROADCAST_BYTES = 64 * MIB
_BYTES_PER_VALUE = 32


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether the keys are small enough to broadcast (about two million numeric values)."""
    string_bytes = (
        zeroifnull(octet_length(name))
        for name, dtype in keys.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, lit(_BYTES_PER_VALUE * len(keys.columns)))
    return keys.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by key hash into definite non-matches and possible matches (null-safe).

    If the keys are too large to broadcast, all rows are returned as possible matches.
    """
    if not fits_broadcast(keys):
        return rows.limit(0), rows
    key_hash = xxhash64(*keys.columns)
    hashes_df = broadcast(keys.select(key_hash.alias("_listed")))
    condition = key_hash == col("_listed")
    return rows.join(hashes_df, condition, "left_anti"), rows.join(
        hashes_df, condition, "left_semi"
    )
