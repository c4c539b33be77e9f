"""Helpers for reading input file streams and running streaming queries that write to the lake."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.units import MIB
from tillhouse.session import get_shuffle_partitions, temporary_settings
from tillhouse.sources import filesystem
from tillhouse.sources.inputs import input_path, read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import FILE_SETTINGS
from tillhouse.sources.schemas import INPUTS

log = logging.getLogger(__name__)

BATCH_BYTES_PER_TASK = 256 * MIB

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    If files already exist, the schema is validated as in a batch job. A backlog is split into
    micro-batches sized for the cluster, so a failure only reprocesses one micro-batch.
    """
    if filesystem.footprint(spark, input_path(input_dir, table)).file_count:
        read_input(spark, input_dir, table)
    reader = spark.readStream.schema(INPUTS[table]).options(
        maxBytesPerTrigger=BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark),
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )
    # The braces make the path a glob, so the file source accepts a single file or a directory.
    return reader.parquet(input_path(input_dir, f"{{{table}}}"))


def read_sales_and_stores(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw sales stream and a static snapshot of the store dimension."""
    return read_input_stream(spark, input_dir, "raw_sales"), read_input(
        spark, input_dir, "stores"
    )


def append_stream(
    lake: Lake, dataset: Dataset, rows: DataFrame, every: str | None, *partition_by: str
) -> DataFrame:
    """Append a stream to a dataset and return the dataset's contents.

    Spark's file sink records committed files in a metadata log, so readers never see files from
    a failed micro-batch.
    """
    writer = rows.to(dataset.schema).writeStream.format(dataset.layout.file_format)
    writer = writer.options(
        path=lake.path(dataset.name), **dataset.layout.writer_options()
    )
    _run_query(lake, dataset, writer.partitionBy(*partition_by), every)
    return lake.read(dataset)


def run_foreach_batch(
    lake: Lake,
    dataset: Dataset,
    rows: DataFrame,
    every: str | None,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Cache each micro-batch and pass it to ``process_batch``. A restart may replay a batch."""
    aqe_conf = {_AQE_ENABLED_KEY: lake.spark.conf.get(_AQE_ENABLED_KEY)}

    def cache_and_process(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # count() fully evaluates every partition once, which commits its state.
            batch_df.persist().count()
            # Restore the AQE setting: stateful queries disable it, and with it output coalescing.
            with temporary_settings(batch_df.sparkSession, aqe_conf):
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    _run_query(
        lake,
        dataset,
        rows.writeStream.outputMode(output_mode).foreachBatch(cache_and_process),
        every,
    )


def _run_query(
    lake: Lake, dataset: Dataset, writer: DataStreamWriter, every: str | None
) -> None:
    """Process all available data and stop, or keep running if ``every`` sets a trigger interval.

    The checkpoint is stored in the same lake as the output, so a restart on that lake resumes.
    """
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = lake.path("progress", dataset.name)
    writer = writer.trigger(**trigger_options).option(
        "checkpointLocation", checkpoint_path
    )
    log.info(
        "streaming into %s, with progress in %s",
        lake.path(dataset.name),
        checkpoint_path,
    )
    with temporary_settings(lake.spark, _get_stream_conf(lake.spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config a query copies at startup. Session state store settings take precedence."""
    state_store_conf = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    return (
        state_store_conf
        | FILE_SETTINGS
        | {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
    )
