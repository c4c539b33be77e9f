"""Deduplication of identical rows.

Each task deduplicates locally before the shuffle, so a heavily duplicated row does not cause
skew.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, first


def _get_dedup_columns(df: DataFrame, key: str) -> list[str]:
    """Return the key column and all string columns.

    Duplicates match in every column, so extra grouping columns do not change the result.
    Aggregating the strings instead would force a sort aggregate, at twice the cost of hashing.
    """
    return [
        key,
        *(name for name, dtype in df.dtypes if dtype == "string" and name != key),
    ]


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, batch or streaming, assuming rows sharing a key are identical."""
    if df.isStreaming:
        return deduplicate_stream(df, [key])
    return df.dropDuplicates(_get_dedup_columns(df, key))


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, assuming rows sharing a key are identical.

    State holds only the keys and never expires, so duplicates may arrive arbitrarily late.
    Spark does no partial aggregation before this shuffle, so each Arrow batch is deduplicated
    first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_columns)
    )


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Like ``deduplicate``, but add a ``copies`` column with the input row count per key."""
    group_by = _get_dedup_columns(df, key)
    first_values = [
        first(name).alias(name) for name in df.columns if name not in group_by
    ]
    counts_df = df.groupBy(group_by).agg(count("*").alias("copies"), *first_values)
    return counts_df.select(*df.columns, "copies")
