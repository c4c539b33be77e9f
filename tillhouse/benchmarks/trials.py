"""Benchmark timing helpers. Trials run sequentially so that they do not compete for cores."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from statistics import fmean, median
from time import perf_counter
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.errors import InvalidArgument
from tillhouse.functions.money import to_cents, from_cents, integer_divide
from tillhouse.session import temporary_settings
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import Layout

AGGREGATION_RUNS = 3
SAMPLE_BLOCK_ROWS = 4_096
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_BLOCKS_PER_SPLIT = 2**33 // SAMPLE_BLOCK_ROWS

Measurements = dict[str, Any]


def count_splits_and_rows(scan: DataFrame) -> tuple[int, int]:
    """Return the number of non-empty partitions in a scan and its total row count."""
    partition_counts = scan.groupBy(spark_partition_id()).count()
    return partition_counts.agg(count("*"), zeroifnull(F.sum("count"))).first()


@contextmanager
def whole_waves(scan: DataFrame) -> Iterator[None]:
    """Enlarge splits just enough that new scans of these files avoid a partial last task wave.

    Spark tends to pack files into a few more splits than there are cores. Since trials cannot
    overlap, most cores would then sit idle during the last tasks of every write and read.
    """
    spark = scan.sparkSession
    num_splits = scan.select("*").rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    target_splits = num_splits - num_splits % num_cores
    # Spark treats this setting as a suggestion, and may exceed it.
    for max_partitions in range(target_splits, 0, -max(1, target_splits // 50)):
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionNum": str(max_partitions)}
        ):
            if scan.select("*").rdd.getNumPartitions() <= target_splits:
                yield
                return
    yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows to memory and local disk until exit; lost partitions are recomputed."""
    try:
        rows.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield rows
    finally:
        rows.unpersist()


def cached_write_input(
    scan: DataFrame, num_writers: int | None = None
) -> AbstractContextManager[DataFrame]:
    """Cache the input of timed writes so that their timings exclude reading it.

    By default each input split becomes one file. If ``num_writers`` is set, rows are repartitioned
    round-robin in contiguous blocks, because adjacent rows are similar and compress well together.
    Writing more, smaller files still adds some storage overhead.
    """
    if num_writers is None:
        return cached(scan)
    if num_writers < 1:
        raise InvalidArgument("there must be at least one writer")
    block_id = integer_divide(monotonically_increasing_id(), SAMPLE_BLOCK_ROWS)
    target_partition = (
        block_id % _BLOCKS_PER_SPLIT + spark_partition_id()
    ) % num_writers
    return cached(scan.repartitionById(num_writers, target_partition.cast("int")))


def describe_layout(layout: Layout) -> Measurements:
    """Return the report columns that identify a trial's layout."""
    return {
        "file_format": layout.file_format,
        "codec": layout.codec,
        "codec_level": layout.level,
    }


def write_copy(
    lake: Lake, folder: str, rows: DataFrame, layout: Layout
) -> tuple[DataFrame, Measurements]:
    """Write rows to a per-layout subfolder and return the copy with its size and write time."""
    dataset = Dataset(f"{folder}/{layout.name}", layout, rows.schema)
    write_s = lake.write(dataset, rows)
    metrics = {
        **describe_layout(layout),
        **lake.footprint(dataset)._asdict(),
        "write_s": write_s,
    }
    return lake.read(dataset), metrics


def _time_full_scan(rows: DataFrame) -> float:
    """Return the seconds taken to evaluate all rows and columns using the noop sink."""
    start_time = perf_counter()
    rows.write.save(format="noop", mode="overwrite")
    return perf_counter() - start_time


def _time_query(rows: DataFrame, **aggregates: Column) -> tuple[float, Measurements]:
    """Time a query with a small result and observe aggregates of that result in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _time_full_scan(observed), observation.get


def measure_read_time(df: DataFrame, runs: int = 1) -> float:
    """Return the median duration of ``runs`` full scans, timing only the scan itself."""
    return median(_time_full_scan(df) for _ in range(runs))


def benchmark_reads(
    copies: Sequence[DataFrame], **aggregates: Column
) -> list[Measurements]:
    """Return each copy's ``read_s``, plus its ``row_count`` and aggregates from one untimed query."""
    read_times = [measure_read_time(df) for df in copies]
    tagged_dfs = (df.withColumn("_copy", lit(index)) for index, df in enumerate(copies))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    by_copy = reduce(DataFrame.union, tagged_dfs).groupBy("_copy")
    rows = by_copy.agg(count("*").alias("row_count"), *agg_exprs).collect()
    metrics = {row["_copy"]: row.asDict() for row in rows}
    return [
        metrics.get(i, {"row_count": 0}) | {"read_s": read_s}
        for i, read_s in enumerate(read_times)
    ]


def time_aggregation(spark: SparkSession, query: str, source: str) -> Measurements:
    """Time several runs of a SQL query against a table or view, replanning it for each run.

    Returns the first run's time (``agg_first_s``), the mean of the later runs (``agg_next_s``), and
    the result's group count (``groups``), summed counts (``row_count``) and summed amounts
    (``total``).
    """
    aggregates = {
        "groups": count("*"),
        "row_count": zeroifnull(F.sum("n")),
        "total": from_cents(F.sum(to_cents("s"))),
    }
    result_dfs = (spark.sql(query, {"source": source}) for _ in range(AGGREGATION_RUNS))
    (first_s, metrics), *warm_runs = [
        _time_query(df, **aggregates) for df in result_dfs
    ]
    return {
        **metrics,
        "agg_first_s": first_s,
        "agg_next_s": fmean(seconds for seconds, _ in warm_runs),
    }
