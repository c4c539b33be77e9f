"""Publish, list and withdraw datasets under a lake prefix.

A publication is a folder with a marker file, which lets any session identify it. It is written to
a staging folder and committed with a single rename. A replaced or withdrawn named publication is
soft-deleted by moving it to ``_withdrawn``, since the library only deletes data created by the
current run.
"""

import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from tillhouse.errors import InvalidArgument
from tillhouse.functions.units import MB, MIB
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.filesystem import OwnedFolder
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import PARQUET_SNAPPY, PARQUET_ZSTD
from tillhouse.sources.listing import (
    data_bytes,
    list_data_files,
    list_folder_entries,
    compute_listing_footprint,
)
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.schemas import STORE_ORDERS
from tillhouse.sources.task_files import to_client_path, task_client
from tillhouse.sources.workspace import materialize

PUBLISHED_ORDERS = (
    Dataset("orders_zstd", PARQUET_ZSTD, STORE_ORDERS),
    Dataset("orders_snappy", PARQUET_SNAPPY, STORE_ORDERS),
)
WITHDRAWN_FOLDER = "_withdrawn"

_PUBLICATION_MARKER = "_publication"
# A single path segment that readers will not treat as hidden or as a glob pattern.
_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")
_SPARK_NAME_PATTERN = r"\A[\p{L}\p{N}][\p{L}\p{N}_ .-]*\z"


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise InvalidArgument(f"{name!r} cannot name a folder of a publication")
    return name


def _is_published(lake: Lake, prefix: str) -> bool:
    """Return whether the prefix is a publication; raise if it exists without a marker file."""
    has_marker = filesystem.exists(
        lake.spark, lake.path(_validate_name(prefix), _PUBLICATION_MARKER)
    )
    if not has_marker and filesystem.exists(lake.spark, lake.path(prefix)):
        raise InvalidArgument(f"{lake.path(prefix)} is no publication")
    return has_marker


def unpublish(lake: Lake, prefix: str) -> None:
    """Move a publication to ``_withdrawn``. Do nothing if the prefix does not exist."""
    if _is_published(lake, prefix):
        withdrawn_path = lake.path(WITHDRAWN_FOLDER, f"{prefix}-{uuid4().hex}")
        filesystem.write_text(lake.spark, filesystem.join(withdrawn_path, "_since"))
        filesystem.move(
            lake.spark, lake.path(prefix), filesystem.join(withdrawn_path, prefix)
        )


def _stage_and_publish(
    lake: Lake, prefix: str, write_fn: Callable[[Lake], Any]
) -> None:
    _is_published(lake, prefix)
    with OwnedFolder(lake.spark, lake.root, "_publishing") as staging:
        write_fn(Lake(lake.spark, staging.path))
        filesystem.write_text(
            lake.spark, filesystem.join(staging.path, _PUBLICATION_MARKER)
        )
        unpublish(lake, prefix)
        filesystem.move(lake.spark, staging.path, lake.path(prefix))


def publish_rows(
    lake: Lake, prefix: str, datasets: Mapping[Dataset, DataFrame]
) -> None:
    """Write datasets as a publication, replacing any existing publication under the prefix."""
    for dataset in datasets:
        _validate_name(dataset.name)

    def write_datasets(staging_lake: Lake) -> None:
        run_concurrently(
            lake.spark, lambda entry: staging_lake.write(*entry), datasets.items()
        )

    _stage_and_publish(lake, prefix, write_datasets)


def publish_files(lake: Lake, prefix: str, folders: Mapping[str, str]) -> None:
    """Publish a byte-for-byte copy of each folder's data files under its dataset name."""
    for name in folders:
        _validate_name(name)

    def copy_folders(staging_lake: Lake) -> None:
        for name, folder in folders.items():
            _copy_data_files(lake.spark, folder, staging_lake.path(name))

    _stage_and_publish(lake, prefix, copy_folders)


def _copy_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Copy data files by streaming them on the executors. Task retries are idempotent."""
    if not filesystem.exists(spark, source):
        raise InvalidArgument(f"there is nothing to publish at {source}")
    filesystem.make_folder(spark, target)
    (src_fs, src_root), (dst_fs, dst_root) = task_client(spark, source), task_client(
        spark, target
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def copy_partition(batches):
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            dst_fs.create_dir((dst_root + name).rpartition("/")[0])
            with (
                src_fs.open_input_stream(src_root + name, None) as input_stream,
                dst_fs.open_output_stream(dst_root + name, None) as output_stream,
            ):
                while chunk := input_stream.read(8 * MIB):
                    output_stream.write(chunk)
            yield pa.record_batch({"name": [name]})

    names = list_data_files(spark, source).select(
        to_client_path(spark, source, "").alias("name")
    )
    names.mapInArrow(copy_partition, names.schema).write.save(
        format="noop", mode="overwrite"
    )


def publication_objects(
    spark: SparkSession, lake_root: str, *, prefix: str
) -> DataFrame:
    """List the data files that are published under a prefix, with their sizes."""
    lake = Lake(spark, lake_root)
    _is_published(lake, prefix)
    return list_data_files(spark, lake.path(prefix))


def list_publications(spark: SparkSession, lake_root: str) -> DataFrame:
    """List the datasets of every publication in the lake, with file counts and sizes."""
    lake = Lake(spark, lake_root)
    prefixes = list(
        filter(_NAME_PATTERN.fullmatch, filesystem.list_child_names(spark, lake.root))
    )
    size = data_bytes(level=1)
    return materialize(
        list_folder_entries(spark, lake.root, prefixes, marker=_PUBLICATION_MARKER)
        .groupBy(col("folder").alias("prefix"), col("names")[0].alias("dataset"))
        .agg(
            count(size).alias("file_count"), zeroifnull(F.sum(size)).alias("size_bytes")
        )
        .filter(col("dataset").rlike(_SPARK_NAME_PATTERN))
    )


def publish_orders(
    spark: SparkSession, input_dir: str, lake_root: str, *, prefix: str
) -> DataFrame:
    """Publish the orders in two codecs under a prefix, and list the published files."""
    orders = read_input(spark, input_dir, "store_orders")
    publish_rows(
        Lake(spark, lake_root), prefix, dict.fromkeys(PUBLISHED_ORDERS, orders)
    )
    return publication_objects(spark, lake_root, prefix=prefix)


def publish_folder(
    spark: SparkSession, folder: str, lake_root: str, *, prefix: str, name: str
) -> DataFrame:
    """Publish a folder's data files unchanged as a named dataset, and list the published files."""
    publish_files(Lake(spark, lake_root), prefix, {name: folder})
    return publication_objects(spark, lake_root, prefix=prefix)


def withdraw_publication(
    spark: SparkSession, lake_root: str, *, prefix: str
) -> DataFrame:
    """Withdraw the publication under a prefix, and list the remaining publications.

    Its files stay hidden under ``_withdrawn``, where ``vacuum_plan`` finds them.
    """
    unpublish(Lake(spark, lake_root), prefix)
    return list_publications(spark, lake_root)


def _write_and_inspect(
    publication: Lake, orders: DataFrame, dataset: Dataset
) -> dict[str, Any]:
    """Write the orders, then collect stats by listing and reading them as a consumer would."""
    publication.write(dataset, orders)
    folder = publication.path(dataset.name)
    footprint = compute_listing_footprint(
        list_data_files(publication.spark, folder, ".parquet")
    )
    row_count, id_count = (
        publication.read(dataset).agg(count("*"), count_distinct("order_id")).first()
    )
    return {
        "dataset": dataset.name,
        "codec": dataset.layout.codec,
        "row_count": row_count,
        "order_ids": id_count,
        "file_count": footprint.file_count,
        "size_mb": footprint.size_bytes / MB,
    }


def publish_to_lake(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Smoke-test the lake: publish the orders in two codecs, read them back and delete them.

    Each run uses a unique prefix, so cleanup cannot remove pre-existing data.
    """
    orders = read_input(spark, input_dir, "store_orders")
    with OwnedFolder(spark, Lake(spark, lake_root).root, "publication") as prefix:
        publication = Lake(spark, prefix.path)
        report = run_concurrently(
            spark, partial(_write_and_inspect, publication, orders), PUBLISHED_ORDERS
        )
    for row, dataset in zip(report, PUBLISHED_ORDERS):
        row["files_left"] = publication.footprint(dataset).file_count
    return create_report_df(
        spark,
        report,
        "dataset string, codec string, row_count bigint, order_ids bigint, file_count bigint,"
        " size_mb double, files_left bigint",
    )
