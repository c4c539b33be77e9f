"""Catalog jobs: register datasets for SQL access and exercise the table lifecycle."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, max_by, zeroifnull

from tillhouse.errors import VerificationFailed
from tillhouse.maintenance.footers import audit_codecs
from tillhouse.sources import catalog, filesystem
from tillhouse.sources.footers import with_file_codecs
from tillhouse.sources.inputs import has_input, input_path, read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.listing import list_data_files
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.schemas import INPUTS, STORE_ORDERS

INVENTORY_PREFIX = "inventory_"
INVENTORY_TABLES = {
    "inventory_bronze": ("raw_sales", "stores"),
    "inventory_facts": ("store_sales", "store_orders"),
    "inventory_gold": (),
}


def describe_catalog(spark: SparkSession, *, prefix: str = "") -> DataFrame:
    """List the tables of the schemas that start with ``prefix``, with row and column counts.

    An empty schema yields one row with null table fields. All tables are counted in a single query.
    """
    schemas = catalog.list_schemas(spark, prefix)
    tables = {
        schema_name: catalog.list_tables(spark, schema_name) for schema_name in schemas
    }

    def get_table_stats(schema_name: str, table_name: str) -> DataFrame:
        table = spark.table(f"{schema_name}.{table_name}")
        return table.agg(
            lit(schema_name).alias("schema_name"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )

    empty_schemas = create_report_df(
        spark,
        (
            {"schema_name": schema_name}
            for schema_name, names in tables.items()
            if not names
        ),
        "schema_name string, table_name string, row_count bigint, column_count int",
    )
    stats = (
        get_table_stats(schema_name, name)
        for schema_name, names in tables.items()
        for name in names
    )
    return reduce(DataFrame.unionByName, stats, empty_schemas)


def catalog_inventory(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Register the input datasets as external tables and describe the inventory schemas."""
    lake = Lake(spark, lake_root)
    for schema_name, tables in INVENTORY_TABLES.items():
        catalog.ensure_schema(lake, schema_name)
        for table in tables:
            path = input_path(input_dir, table)
            catalog.register_external_table(
                spark, f"{schema_name}.{table}", path, INPUTS[table]
            )
    return describe_catalog(spark, prefix=INVENTORY_PREFIX)


def query_inputs(spark: SparkSession, input_dir: str, *, sql: str) -> DataFrame:
    """Register each available input table as a temp view of the same name, then run ``sql``."""
    for table in INPUTS:
        if has_input(spark, input_dir, table):
            read_input(spark, input_dir, table).createOrReplaceTempView(table)
    return spark.sql(sql)


def set_table_codec(spark: SparkSession, lake_root: str, *, codec: str) -> DataFrame:
    """Set the lake's default codec, used when neither an insert nor its table specifies one."""
    lake = Lake(spark, lake_root)
    catalog.set_default_codec(lake, codec)
    return create_report_df(
        spark, [{"codec": catalog.get_default_codec(lake)}], "codec string"
    )


def orders_table_lifecycle(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    schema_name: str = catalog.LAKE_SCHEMA,
) -> DataFrame:
    """Create, load, inspect and drop an orders table to check which codec tables use by default.

    The codec is read from the file footers. Any existing ``orders`` table in the schema is dropped
    first.
    """
    lake = Lake(spark, lake_root)
    table = f"{schema_name}.orders"
    orders = read_input(spark, input_dir, "store_orders")
    catalog.recreate_table(lake, table, STORE_ORDERS)
    location = catalog.get_table_location(spark, table)
    try:
        report = {"table_name": table, "rows_before": spark.table(table).count()}
        catalog.insert_rows(lake, table, orders)
        report["row_count"] = spark.table(table).count()
        report["file_count"] = list_data_files(spark, location, ".parquet").count()
        most_common_codec = audit_codecs(spark, location).select(
            max_by("codec", "file_count")
        )
        report["footer_codec"] = most_common_codec.first()[0]
    finally:
        catalog.drop_table(spark, table)
    report["exists_after_drop"] = spark.catalog.tableExists(table)
    report["files_left"] = filesystem.footprint(spark, location).file_count
    return create_report_df(
        spark,
        [report],
        "table_name string, rows_before bigint, row_count bigint, file_count bigint,"
        " footer_codec string, exists_after_drop boolean, files_left bigint",
    )


def _insert_and_audit(lake: Lake, table: str, df: DataFrame, codec: str | None) -> dict:
    """Insert rows, then summarise the newly written files from their footers."""
    spark = lake.spark
    location = catalog.get_table_location(spark, table)
    # Spark lists files when the DataFrame is created, so this remains a pre-insert snapshot.
    existing_files = list_data_files(spark, location)
    catalog.insert_rows(lake, table, df, codec)
    new_files = list_data_files(spark, location).join(
        existing_files, "file_path", "left_anti"
    )
    stats_df = with_file_codecs(new_files, location).agg(
        collect_set("codec").alias("codecs"),
        zeroifnull(F.sum("file_rows")).alias("row_count"),
        count("*").alias("file_count"),
        zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
    )
    stats = stats_df.first().asDict()
    if len(stats["codecs"]) > 1:
        raise VerificationFailed(f"one insert into {table} wrote {stats['codecs']}")
    footer_codec = next(iter(stats["codecs"]), None)
    return stats | {
        "footer_codec": footer_codec,
        "table_rows": spark.table(table).count(),
    }


def lake_default_codec(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    schema_name: str = "codec_trial",
) -> DataFrame:
    """Show from file footers that inserts use the default codec unless they override it.

    The orders are loaded four times into both a Parquet and an ORC table. After the first load the
    default changes from zstd to gzip, and the third load overrides it with snappy. The job uses a
    separate default under ``benchmarks``, so the lake's default is unaffected.
    """
    lake = Lake(spark, Lake(spark, lake_root).path("benchmarks", "default_codec"))
    orders = read_input(spark, input_dir, "store_orders")
    tables = {name: f"{schema_name}.orders_{name}" for name in ("parquet", "orc")}
    for file_format, table in tables.items():
        catalog.recreate_table(lake, table, STORE_ORDERS, file_format)

    def load_tables(load_number: int, codec: str | None = None) -> list[dict]:
        return [
            {"file_format": file_format, "load_number": load_number}
            | _insert_and_audit(lake, table, orders, codec)
            for file_format, table in tables.items()
        ]

    catalog.set_default_codec(lake, catalog.INITIAL_TABLE_CODEC)
    load_stats = load_tables(1)
    catalog.set_default_codec(lake, "GZIP")
    load_stats += load_tables(2) + load_tables(3, "snappy") + load_tables(4)
    return create_report_df(
        spark,
        load_stats,
        "file_format string, load_number int, footer_codec string, row_count bigint,"
        " table_rows bigint, file_count bigint, size_bytes bigint",
    )
