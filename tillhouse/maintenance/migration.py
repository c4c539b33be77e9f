"""Migrate datasets to another storage layout and verify that the data is unchanged."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import VerificationFailed
from tillhouse.operators.comparison import compare_rows
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.inputs import FACT_TABLES, input_path, read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import ORC_ZSTD, Layout
from tillhouse.sources.reports import create_report_df


def verify_copy(name: str, source: DataFrame, target: DataFrame) -> dict[str, Any]:
    """Compare schemas and all rows; raise ``VerificationFailed`` on any difference."""
    if target.dtypes != source.dtypes:
        raise VerificationFailed(
            f"{name} has the columns {target.dtypes}, not {source.dtypes}"
        )
    comparison = compare_rows(source, target).first().asDict()
    if comparison["missing_rows"] or comparison["extra_rows"]:
        raise VerificationFailed(f"{name} differs from its source: {comparison}")
    return comparison | {"same_schema": True}


def format_migration(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    layout: Layout = ORC_ZSTD,
) -> DataFrame:
    """Copy the fact tables to another storage layout and verify each copy against its source.

    Schemas and full rows are compared in both directions. Any difference fails the job. The source
    tables are not modified.
    """
    lake = Lake(spark, lake_root)

    def migrate_table(table: str) -> dict[str, Any]:
        source_df = read_input(spark, input_dir, table)
        target = Dataset(f"migrated/{table}", layout, source_df.schema)
        lake.write(target, source_df)
        # Infer the schema on read, so that verification checks the schema stored in the files.
        target_df = spark.read.load(lake.path(target.name), layout.file_format)
        return verify_copy(target.name, source_df, target_df) | {
            "dataset": table,
            "source_bytes": filesystem.footprint(
                spark, input_path(input_dir, table)
            ).size_bytes,
            "target_bytes": lake.footprint(target).size_bytes,
        }

    return create_report_df(
        spark,
        run_concurrently(spark, migrate_table, FACT_TABLES),
        "dataset string, source_rows bigint, target_rows bigint, distinct_rows bigint,"
        " missing_rows bigint, extra_rows bigint, same_schema boolean,"
        " source_bytes bigint, target_bytes bigint",
    )
