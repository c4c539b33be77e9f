"""Deterministic Bernoulli sampling that needs no shuffle and is independent of cluster size."""

from pyspark.sql import DataFrame

from tillhouse.functions.draws import uniform
from tillhouse.functions.money import integer_divide

BLOCK_ROWS = 256


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each key with probability ``fraction``, keeping all rows of the sampled keys."""
    return df.filter(uniform(seed, key) < fraction)


def sample_stored_rows(parquet_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``.

    Duplicates are distinguished by file name and row index, so they are sampled independently.
    Column values are hashed too, because file names repeat across a dataset's partitions.
    """
    metadata = parquet_df.metadataColumn("_metadata")
    random_value = uniform(
        seed, metadata["file_name"], metadata["row_index"], *parquet_df.columns
    )
    return parquet_df.filter(random_value < fraction)


def sample_stored_blocks(
    parquet_df: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample blocks of ``BLOCK_ROWS`` consecutive Parquet rows with probability ``fraction``.

    Compression codecs exploit similarity between adjacent rows, so a row-level sample would
    compress worse than the source table.
    """
    if fraction >= 1:
        return parquet_df.select("*")
    metadata = parquet_df.metadataColumn("_metadata")
    block_index = integer_divide(metadata["row_index"], BLOCK_ROWS)
    random_value = uniform(
        seed, metadata["file_name"], metadata["file_size"], block_index
    )
    return parquet_df.filter(random_value < fraction)
