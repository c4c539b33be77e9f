"""Helpers for managing schemas and tables in the session catalog."""

import re
from time import perf_counter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.errors import InvalidArgument, UnsupportedLayout
from tillhouse.session import temporary_settings
from tillhouse.sources import filesystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import WRITER_CODECS, Layout, require_codecs_available

LAKE_SCHEMA = "lakehouse"
TABLE_CODECS = ("none", "snappy", "lz4", "zstd", "gzip")
INITIAL_TABLE_CODEC = "zstd"

_CODEC_SETTING = "_settings/table_codec"


def _validate_table_codec(codec: str) -> str:
    if codec.lower() not in TABLE_CODECS:
        raise UnsupportedLayout(
            f"{codec!r} is none of the codecs {', '.join(TABLE_CODECS)}"
        )
    return codec.lower()


def get_default_codec(lake: Lake) -> str:
    """Return the codec used when neither the insert nor the table specifies one."""
    setting_path = lake.path(_CODEC_SETTING)
    if not filesystem.exists(lake.spark, setting_path):
        return INITIAL_TABLE_CODEC
    return _validate_table_codec(filesystem.read_text(lake.spark, setting_path))


def set_default_codec(lake: Lake, codec: str) -> None:
    """Persist the lake's default codec for inserts from any session. No data is rewritten."""
    filesystem.write_text(
        lake.spark, lake.path(_CODEC_SETTING), _validate_table_codec(codec)
    )


def _new_schema_folder(lake: Lake, schema_name: str) -> str:
    """Return a unique schema location to avoid conflicts with files orphaned by a catalog."""
    return filesystem.qualify_path(
        lake.spark, lake.path("tables", f"{schema_name}-{uuid4().hex}")
    )


def ensure_schema(lake: Lake, schema_name: str) -> None:
    """Create a schema under the lake root if it does not already exist in the catalog."""
    lake.spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": schema_name, "folder": _new_schema_folder(lake, schema_name)},
    )


def _ensure_schema_location(lake: Lake, schema_name: str) -> None:
    """Ensure that new tables in the schema are created under the lake root.

    If this library created the schema under another root, its location is updated without moving
    existing tables. Any other schema located outside the root raises ``InvalidArgument``.
    """
    spark = lake.spark
    sql_args = {"name": schema_name}
    ensure_schema(lake, schema_name)
    location = dict(spark.sql("DESCRIBE SCHEMA IDENTIFIER(:name)", sql_args).collect())[
        "Location"
    ]
    root = filesystem.qualify_path(spark, lake.root)
    if f"{filesystem.qualify_path(spark, location)}/".startswith(
        f"{root.rstrip('/')}/"
    ):
        return
    if not re.search(rf"/tables/{re.escape(schema_name)}-[0-9a-f]{{32}}$", location):
        raise InvalidArgument(
            f"schema {schema_name} lies at {location}, outside {lake.root}"
        )
    location_args = {"folder": _new_schema_folder(lake, schema_name)}
    spark.sql(
        "ALTER SCHEMA IDENTIFIER(:name) SET LOCATION :folder", sql_args | location_args
    )


def recreate_table(
    lake: Lake, table: str, schema: StructType, stored_as: Layout | str = "parquet"
) -> None:
    """Drop ``[catalog.]schema.table`` if it exists and create it empty under the lake root.

    A ``Layout`` fixes the table's codec. With only a format name, the codec is chosen per
    insert.
    """
    file_format, options = stored_as, {}
    if isinstance(stored_as, Layout):
        require_codecs_available(lake.spark, stored_as)
        file_format = stored_as.file_format
        options = stored_as.writer_options()
    _ensure_schema_location(lake, table.rpartition(".")[0])
    drop_table(lake.spark, table)
    lake.spark.catalog.createTable(table, source=file_format, schema=schema, **options)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists. Dropping a managed table also deletes its data."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})


def insert_rows(
    lake: Lake, table: str, df: DataFrame, codec: str | None = None
) -> float:
    """Append rows by column position and return the elapsed time in seconds.

    The table's own codec takes precedence, followed by ``codec``, then the lake default.
    """
    resolved_codec = _validate_table_codec(codec) if codec else get_default_codec(lake)
    settings = {
        f"spark.sql.{file_format}.compression.codec": codec_names[resolved_codec]
        for file_format, codec_names in WRITER_CODECS.items()
    }
    with temporary_settings(df.sparkSession, settings):
        start_time = perf_counter()
        df.write.insertInto(table)
        return perf_counter() - start_time


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table})
    return details_df.filter(col("col_name") == "Location").tail(1)[0].data_type


def register_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Register Parquet files as an external table, or update the existing table's location."""
    location = filesystem.qualify_path(spark, path)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, location, "parquet", schema)
        return
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
        {"name": table, "path": location},
    )
    spark.catalog.refreshTable(table)


def list_schemas(spark: SparkSession, prefix: str = "") -> list[str]:
    """List the catalog schemas whose names start with ``prefix``."""
    schemas_df = (
        spark.sql("SHOW SCHEMAS").toDF("name").filter(col("name").startswith(prefix))
    )
    return [row.name for row in schemas_df.collect()]


def list_tables(spark: SparkSession, schema_name: str) -> list[str]:
    """List the tables in a schema, excluding temporary views."""
    tables_df = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": schema_name})
    return [row.tableName for row in tables_df.filter(~col("isTemporary")).collect()]
