"""Audit Parquet datasets using only their footer metadata."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tillhouse.session import run_concurrently
from tillhouse.sources.footers import read_parquet_column_metadata
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import Layout


def audit_codecs(
    spark: SparkSession, folder: str, *, whole_files: bool = False
) -> DataFrame:
    """Report the compression codecs a Parquet dataset uses, regardless of its file names.

    A file's codec is taken from the first column of its first row group. Empty files are ignored.
    """
    column_metadata = read_parquet_column_metadata(
        spark, folder, whole_files=whole_files
    )
    files = column_metadata.filter(col("column_index") == 0)
    return (
        files.filter(col("file_rows") > 0)
        .groupBy("codec")
        .agg(
            F.sum("file_rows").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("row_groups").alias("row_groups"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def column_sizes(
    spark: SparkSession, folder: str, *, whole_files: bool = False
) -> DataFrame:
    """Report each Parquet column's value and null counts, size, compression ratio and size share."""
    metrics = ("value_count", "null_count", "compressed_bytes", "uncompressed_bytes")
    totals = (
        read_parquet_column_metadata(spark, folder, whole_files=whole_files)
        .groupBy("column_name")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    total_compressed_bytes = F.sum("compressed_bytes").over(Window.partitionBy())
    return totals.withColumns(
        {
            "ratio": try_divide("uncompressed_bytes", "compressed_bytes"),
            "size_share": try_divide("compressed_bytes", total_compressed_bytes),
        }
    )


def column_storage_profile(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    codecs: Sequence[str] = ("snappy", "zstd", "gzip"),
) -> DataFrame:
    """Profile per-column size and compression of the ``store_sales`` fact table for each codec.

    Writes a full copy per codec and returns one row per codec and column, based on the footers.
    """
    lake = Lake(spark, lake_root)
    sales = read_input(spark, input_dir, "store_sales")

    def profile_codec(codec: str) -> DataFrame:
        dataset = Dataset(
            f"benchmarks/columns/{codec}", Layout("parquet", codec), sales.schema
        )
        lake.write(dataset, sales)
        return column_sizes(spark, lake.path(dataset.name)).select(
            lit(codec).alias("codec"), "*"
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, profile_codec, codecs))
