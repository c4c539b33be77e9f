"""Lake storage usage reports, built from the bucket listing and the catalog's table file list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import HOUR_MICROS, micros_between
from tillhouse.functions.money import ratio_half_up
from tillhouse.functions.text import parent_folder
from tillhouse.functions.units import GB, MB, MIB
from tillhouse.sources.inputs import read_input

SMALL_FILE_BYTES = 32 * MIB
TABLES_PREFIX = "tables/"

_SCHEME_AND_BUCKET = r"\A[^:/]+://[^/]*/"


def deduplicate_files(table_files: DataFrame) -> DataFrame:
    """Return one row per table and file path, with the maximum listed size and record count."""
    return table_files.groupBy("table_name", "file_path").agg(
        F.max("file_size_in_bytes").alias("size_bytes"),
        F.max("record_count").alias("record_count"),
    )


def folder_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute recursive sizes and file counts for every folder in the bucket.

    Objects are pre-aggregated by folder, so only folder rows are exploded to their ancestors.
    """
    key = col("object_key")
    size = col("size_bytes")
    folder = col("folder")
    is_parquet = key.endswith(".parquet")
    is_orc = key.endswith(".orc")
    folder_aggs = {
        "object_count": count("*"),
        "size_bytes": F.sum(size),
        "parquet_files": count_if(is_parquet),
        "orc_files": count_if(is_orc),
    }
    direct_usage = (
        read_input(spark, input_dir, "lake_objects")
        .groupBy(parent_folder(key).alias("folder"))
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in folder_aggs.items()),
            F.sum(when(is_parquet | is_orc, size).otherwise(0)).alias("data_bytes"),
            F.max("modified_ts").alias("last_modified"),
        )
    )
    depths = sequence(lit(0), regexp_count(folder, lit("/")))
    path_prefix = call_function("substring_index", folder, lit("/"), col("depth"))
    ancestor = when(col("depth") > 0, concat(path_prefix, lit("/"))).otherwise("")
    return (
        direct_usage.withColumn("depth", explode(depths))
        .groupBy(ancestor.alias("folder"), "depth")
        .agg(
            *(F.sum(name).alias(name) for name in folder_aggs),
            (F.sum("data_bytes") / MB).alias("data_mb"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def table_file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the file count, record count, size and small-file count of each lake table.

    Files are deduplicated per table, so a file shared by two tables counts toward both.
    """
    files = deduplicate_files(read_input(spark, input_dir, "table_files"))
    return files.groupBy("table_name").agg(
        count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("size_bytes").alias("size_bytes"),
        ratio_half_up(F.sum("size_bytes"), GB, 4).alias("size_gb"),
        F.max("size_bytes").alias("largest_file_bytes"),
        count_if(col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
    )


def orphan_file_audit(
    spark: SparkSession, input_dir: str, *, grace_hours: int = 72
) -> DataFrame:
    """Reconcile the bucket with the catalog to find orphans, missing files and size mismatches.

    Files within the grace period are not reported as orphans, because a running job may be about
    to commit them. Nothing is deleted.
    """
    objects = read_input(spark, input_dir, "lake_objects")
    catalog_files = (
        read_input(spark, input_dir, "table_files")
        .groupBy(
            regexp_replace("file_path", _SCHEME_AND_BUCKET, "").alias("object_key")
        )
        .agg(
            F.min("file_size_in_bytes").alias("least_bytes"),
            F.max("file_size_in_bytes").alias("catalog_bytes"),
            count_distinct("table_name").alias("table_count"),
        )
    )
    key = col("object_key")
    size = col("size_bytes")
    catalog_bytes = col("catalog_bytes")
    is_data = key.endswith(".parquet") | key.endswith(".orc")
    is_table_data = key.startswith(TABLES_PREFIX) & is_data
    age = micros_between("modified_ts", objects.select(F.max("modified_ts")).scalar())
    finding = (
        when(size.isNull(), "missing")
        .when((size != catalog_bytes) | (size != col("least_bytes")), "size_mismatch")
        .when(
            catalog_bytes.isNull() & is_table_data & (age > grace_hours * HOUR_MICROS),
            "orphan",
        )
    )
    findings = objects.join(catalog_files, "object_key", "full").select(
        key,
        finding.alias("finding"),
        size.alias("listed_bytes"),
        catalog_bytes,
        zeroifnull("table_count").alias("table_count"),
    )
    return findings.filter(col("finding").isNotNull())
