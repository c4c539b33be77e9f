"""Read Parquet and ORC footer metadata on the executors without decoding any rows."""

import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, conv, lower, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.listing import list_data_files
from tillhouse.sources.task_files import to_client_path, task_client

_COLUMN_SCHEMA = """
    file_path string, size_bytes bigint, file_rows bigint, row_groups bigint,
    column_index int, column_name string, codec string, value_count bigint, null_count bigint,
    compressed_bytes bigint, uncompressed_bytes bigint
"""


def _footer_bytes(content_col: str) -> Column:
    """Extract a Parquet file's footer, including its little-endian length and 4 magic bytes."""
    length_bytes = concat(*(substring(content_col, pos, 1) for pos in (-5, -6, -7, -8)))
    length = conv(F.hex(length_bytes), 16, 10).cast("int") + 8
    return substring(content_col, -length, length)


def read_parquet_column_metadata(
    spark: SparkSession, folder: str, *, whole_files: bool = False
) -> DataFrame:
    """Return one row per column of each Parquet file under a folder, aggregated over row groups.

    ``codec`` is the first row group's codec in lowercase, or null for a file with no rows.
    ``null_count`` is null if any row group lacks statistics. Arrow reads only the end of each
    file. File systems accessible only through Hadoop are rejected unless ``whole_files`` is set,
    in which case Spark reads each file in full (limited to 2 GB per file).
    """
    client, location = (None, "") if whole_files else task_client(spark, folder)
    source = (
        _footer_bytes("content")
        if whole_files
        else to_client_path(spark, folder, location)
    )
    schema = StructType.fromDDL(_COLUMN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def get_null_count(chunk):
        statistics = chunk.statistics
        return (
            statistics.null_count if statistics and statistics.has_null_count else None
        )

    def read_column_metadata(file):
        input_file = (
            pa.BufferReader(file["source"]) if client is None else file["source"]
        )
        footer = parquet.read_metadata(input_file, filesystem=client)
        row_groups = [footer.row_group(index) for index in range(footer.num_row_groups)]
        for index in range(footer.num_columns):
            chunks = [row_group.column(index) for row_group in row_groups]
            null_counts = [get_null_count(chunk) for chunk in chunks]
            yield {
                **file,
                "file_rows": footer.num_rows,
                "row_groups": len(row_groups),
                "column_index": index,
                "column_name": footer.schema.column(index).path,
                "codec": chunks[0].compression.lower() if footer.num_rows else None,
                "value_count": sum(chunk.num_values for chunk in chunks),
                "null_count": None if None in null_counts else sum(null_counts),
                "compressed_bytes": sum(
                    chunk.total_compressed_size for chunk in chunks
                ),
                "uncompressed_bytes": sum(
                    chunk.total_uncompressed_size for chunk in chunks
                ),
            }

    def read_footers(batches):
        for batch in batches:
            rows = [
                row for file in batch.to_pylist() for row in read_column_metadata(file)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = list_data_files(spark, folder, with_content=True)
    sources_df = files_df.select("file_path", "size_bytes", source.alias("source"))
    return sources_df.mapInArrow(read_footers, schema)


def with_file_codecs(files_df: DataFrame, folder: str) -> DataFrame:
    """Add ``file_rows`` and ``codec`` from the footers to a folder's Parquet or ORC file listing.

    The codec is lowercase, or null for a file with no rows.
    """
    spark = files_df.sparkSession
    client, location = task_client(spark, folder)
    metadata_type = pa.struct([("file_rows", pa.int64()), ("codec", pa.string())])

    def read_file_metadata(path):
        with client.open_input_file(path) as file:
            if path.endswith(".orc"):
                orc_file = orc.ORCFile(file)
                return orc_file.nrows, orc_file.compression if orc_file.nrows else None
            footer = parquet.read_metadata(file)
        codec = footer.row_group(0).column(0).compression if footer.num_rows else None
        return footer.num_rows, codec

    @arrow_udf("file_rows bigint, codec string")
    def footer_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_file_metadata, paths.to_pylist()), metadata_type)

    footer_df = files_df.withColumn(
        "recorded", footer_udf(to_client_path(spark, folder, location))
    )
    codec = lower("recorded.codec").alias("codec")
    return footer_df.select(*files_df.columns, "recorded.file_rows", codec)
