"""File listings as DataFrames."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.errors import UnsupportedStore
from tillhouse.sources import filesystem
from tillhouse.sources.filesystem import StorageFootprint
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.task_files import task_client

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, length bigint, modificationTime timestamp, content binary"
_ENTRY_SCHEMA = (
    "folder string, names array<string>, size_bytes bigint, modified_millis bigint"
)


def list_data_files(
    spark: SparkSession, folder: str, suffix: str = "", *, with_content: bool = False
) -> DataFrame:
    """Recursively list a folder's files as ``file_path``, ``size_bytes`` and ``modified_ts``.

    Files are opened only if ``content`` is used. Marker files, checksums, hidden folders and empty
    files are skipped. A missing folder returns an empty DataFrame.
    """
    if filesystem.exists(spark, folder):
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        files = reader.load(folder, "binaryFile")
    else:
        files = create_report_df(spark, [], _FILE_SCHEMA)
    return files.select(
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_ts"),
        *(["content"] if with_content else []),
    )


def compute_listing_footprint(files: DataFrame) -> StorageFootprint:
    """Return the file count and total size of a listing."""
    return StorageFootprint(
        *files.agg(count("*"), zeroifnull(F.sum("size_bytes"))).first()
    )


def list_folder_entries(
    spark: SparkSession,
    parent: str,
    folders: Sequence[str],
    *,
    marker: str | None = None,
) -> DataFrame:
    """Recursively list the given subfolders of ``parent`` on executors, including hidden entries.

    Each row has the ``folder``, the entry's relative path components in ``names``,
    ``modified_millis`` and, for files, ``size_bytes``. If ``marker`` is set, only folders that
    contain it are listed.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    if not folders:
        return create_report_df(spark, [], schema)
    try:
        client, parent_path = task_client(spark, parent)
    except UnsupportedStore:
        log.warning(
            "tasks cannot open %s, so its folders are listed one after another", parent
        )
        entries = (
            dict(zip(schema.names, (folder, *entry)))
            for folder in folders
            if not marker
            or filesystem.exists(spark, filesystem.join(parent, folder, marker))
            for entry in filesystem.walk(spark, filesystem.join(parent, folder))
        )
        return create_report_df(spark, entries, schema)
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def walk(folder):
        root = f"{parent_path.rstrip('/')}/{folder}"
        if client.get_file_info(root).type != arrow_fs.FileType.Directory:
            return
        if (
            marker
            and client.get_file_info(f"{root}/{marker}").type
            == arrow_fs.FileType.NotFound
        ):
            return
        selector = arrow_fs.FileSelector(root, allow_not_found=True, recursive=True)
        for entry in client.get_file_info(selector):
            # Skip local checksum files to match Hadoop, which omits them from listings.
            if not (
                entry.base_name.startswith(".") and entry.base_name.endswith(".crc")
            ):
                millis = entry.mtime_ns and entry.mtime_ns // 1_000_000
                yield folder, entry.path.removeprefix(f"{root}/").split(
                    "/"
                ), entry.size, millis

    def list_folders(batches):
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            rows = [dict(zip(arrow_schema.names, entry)) for entry in walk(folder)]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    folders_df = create_report_df(
        spark, ({"folder": folder} for folder in folders), "folder string"
    )
    num_tasks = min(len(folders), spark.sparkContext.defaultParallelism)
    return folders_df.repartition(num_tasks).mapInArrow(list_folders, schema)


def data_bytes(level: int = 0) -> Column:
    """Return a ``list_folder_entries`` row's size, or null if ``names[level]`` is a hidden name."""
    is_hidden = coalesce(get("names", level).rlike("^[_.]"), lit(False))
    return when(~is_hidden, col("size_bytes"))
