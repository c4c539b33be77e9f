"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSetting
from tillhouse.session import is_local
from tillhouse.sources import filesystem
from tillhouse.sources.filesystem import OwnedFolder
from tillhouse.sources.layouts import PARQUET_SNAPPY, Layout

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_intermediate_folders: list[OwnedFolder] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise MissingSetting(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder under the shared checkpoint directory."""
    return OwnedFolder(spark, get_checkpoint_dir(spark), purpose)


def _create_intermediate_folder(spark: SparkSession) -> OwnedFolder:
    folder = create_work_folder(spark, "step")
    _intermediate_folders.append(folder)
    return folder


def cleanup_intermediate_tables() -> None:
    """Delete the intermediate tables written by this process.

    A job's result may still read from them, so call this only after saving or displaying it.
    """
    while _intermediate_folders:
        _intermediate_folders.pop().remove()


def materialize(
    df: DataFrame, folder: OwnedFolder | None = None, *, layout: Layout = PARQUET_SNAPPY
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint()``. A Parquet table also supports column pruning, and
    its accurate size lets Spark decide whether it is safe to broadcast.
    """
    spark = df.sparkSession
    path = filesystem.join((folder or _create_intermediate_folder(spark)).path, "rows")
    layout.write(df, path)
    return spark.read.schema(df.schema).format(layout.file_format).load(path)


class IterationCheckpoint:
    """Checkpoints an iterative job's state to shared storage, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, _create_intermediate_folder(
            df.sparkSession
        )
        materialized_df = materialize(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return materialized_df
