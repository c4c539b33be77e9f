"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import SchemaMismatch
from tillhouse.sources import filesystem
from tillhouse.sources.schemas import INPUTS

FACT_TABLES = ("raw_sales", "store_sales", "store_orders")


def input_path(input_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return filesystem.join(input_dir, f"{table}.parquet")


def has_input(spark: SparkSession, input_dir: str, table: str) -> bool:
    """Return whether the table exists in ``input_dir``."""
    return filesystem.exists(spark, input_path(input_dir, table))


def read_input(
    spark: SparkSession, input_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read an input table's declared columns in schema order, or only the given ``columns``.

    Spark fills declared columns that are missing from the files with nulls, which would silently
    invalidate every sale, so the file schema is validated first.
    """
    path = input_path(input_dir, table)
    expected = (
        StructType([INPUTS[table][name] for name in columns])
        if columns
        else INPUTS[table]
    )
    df = spark.read.parquet(path)
    validate_schema(path, df.schema, expected)
    return df.to(expected)


def read_sales_and_stores(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``raw_sales`` and ``stores``, the inputs to most jobs."""
    return read_input(spark, input_dir, "raw_sales"), read_input(
        spark, input_dir, "stores"
    )


def validate_schema(path: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatch`` listing all missing or mistyped columns. Extras are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
