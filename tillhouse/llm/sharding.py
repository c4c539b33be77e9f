"""Deterministic shuffling into shards whose sizes differ by at most one row.

Rows are numbered by a sort key. A seeded Feistel permutation maps each row number to a position,
and positions are assigned to shards round-robin. Slot assignments are therefore independent of the
input layout, and the row number for a slot can be computed without reading any data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64
from tillhouse.llm.columns import unique_column_name
from tillhouse.session import get_shuffle_partitions, temporary_settings
from tillhouse.sources import filesystem
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.workspace import materialize

_FEISTEL_ROUNDS = 8
# monotonically_increasing_id() stores a row counter in these low bits and the partition id above.
_COUNTER_BITS = 33
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``.

    The Feistel network permutes all integers of an even bit width. It is reapplied to out-of-range
    results (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers. A slot's position is ``slot * shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed + GOLDEN_GAMMA * np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(numbers, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise InvalidArgument(
                f"only numbers from 0 to {self.size - 1} are permuted"
            )
        half_bits = np.uint64(max(1, math.ceil((self.size - 1).bit_length() / 2)))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``row_number`` sorted by ``order_by``; also return the row count.

    Nulls sort first, and ties are broken by a hash of the whole row. Duplicate rows get distinct
    numbers, and large groups of duplicates are spread across tasks. The sorted rows are materialised
    so that the numbering survives executor loss and can be reused with different seeds.
    """
    spark = df.sparkSession
    partition_col = unique_column_name(df, "origin")
    row_id_col = unique_column_name(df, "place")
    quoted_columns = (col(f"`{name.replace('`', '``')}`") for name in df.columns)
    sort_keys = [
        *order_by,
        xxhash64(*(column.cast("string") for column in quoted_columns)),
    ]
    n_partitions = get_shuffle_partitions(spark)
    sorted_df = (
        df.withColumn(partition_col, spark_partition_id())
        .repartitionByRange(n_partitions, *sort_keys, partition_col)
        .sortWithinPartitions(*sort_keys)
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        materialized_df = materialize(
            sorted_df.drop(partition_col), layout=PARQUET_ZSTD
        )
    partition_id = shiftright(row_id_col, _COUNTER_BITS).cast("int")
    sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    row_number = get(lit(offsets), partition_id) + col(row_id_col) % 2**_COUNTER_BITS
    return (
        materialized_df.withColumn("row_number", row_number).drop(row_id_col),
        offsets[-1],
    )


def assign_shards(
    numbered_df: DataFrame, n_rows: int, n_shards: int, *, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` to the output of ``number_rows``."""
    if n_shards < 1:
        raise InvalidArgument("there must be at least one shard")
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = permute("row_number")
    slot = call_function("div", position, lit(n_shards))
    return numbered_df.withColumns(
        {"shard": (position % n_shards).cast("int"), "slot": slot}
    )


def write_shards(
    df: DataFrame,
    folder: str,
    n_shards: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Shuffle the rows, write them to ``shard=N`` Parquet partitions and return the written data.

    Reading a shard's files in name order returns its rows in slot order. Adds ``row_number``,
    ``shard`` and ``slot``, overwriting existing columns with those names. Every row gets a slot
    regardless of content, including duplicates. If there are fewer rows than shards, the trailing
    shards are not written. The folder must be new or empty.
    """
    spark = df.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise InvalidArgument(
            f"{folder} is not empty; name a new folder for the shards"
        )
    numbered_df, n_rows = number_rows(df, order_by)
    sharded_df = assign_shards(numbered_df, n_rows, n_shards, seed=seed)
    # Slots are contiguous, so balanced range partitions can be computed without sampling.
    n_partitions = get_shuffle_partitions(spark)
    slots_per_shard = n_rows // n_shards + 1
    global_slot = col("shard").cast("long") * slots_per_shard + col("slot")
    partition_id = call_function(
        "div", global_slot * n_partitions, lit(n_shards * slots_per_shard)
    ).cast("int")
    output_df = sharded_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shard", "slot")
    PARQUET_ZSTD.write(output_df, folder, "append", partition_by=["shard"])
    return spark.read.schema(sharded_df.schema).parquet(folder)
