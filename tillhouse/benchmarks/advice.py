"""Recommend storage layouts for a dataset and estimate its size before writing it."""

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tillhouse.benchmarks.files import AGGREGATION_LAYOUTS
from tillhouse.benchmarks.trials import (
    Measurements,
    cached,
    cached_write_input,
    measure_read_time,
    count_splits_and_rows,
    whole_waves,
    write_copy,
)
from tillhouse.errors import InvalidArgument, VerificationFailed
from tillhouse.functions.money import integer_divide
from tillhouse.operators.sampling import BLOCK_ROWS, sample_stored_blocks
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.filesystem import OwnedFolder
from tillhouse.sources.inputs import FACT_TABLES, read_input
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.layouts import Layout, parse_layouts, require_codecs_available
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.workspace import create_work_folder

CANDIDATE_LAYOUTS = parse_layouts(
    "parquet:snappy parquet:zstd:3 parquet:zstd:9 parquet:gzip orc:snappy orc:zstd:3 orc:zstd:9"
)

# Metric weights per workload. Each metric is normalised by its minimum across all trials.
COST_WEIGHTS = {
    "hot": {"read_s": 0.7, "write_s": 0.3},
    "balanced": {"size_bytes": 0.6, "read_s": 0.2, "write_s": 0.2},
    "archive": {"size_bytes": 1.0},
}

READ_RUNS = 3
# Below this row count, footer and dictionary overhead dominates the file size.
MIN_RELIABLE_SAMPLE_ROWS = 5_000


def recommend_layout(
    trials: Mapping[Layout, Measurements], weights: Mapping[str, float]
) -> Layout:
    """Return the layout with the lowest weighted cost, choosing the first on a tie."""
    baselines = {
        metric: min(trial[metric] for trial in trials.values()) or 1
        for metric in weights
    }

    def weighted_cost(layout: Layout) -> float:
        return sum(
            weight * trials[layout][metric] / baselines[metric]
            for metric, weight in weights.items()
        )

    return min(trials, key=weighted_cost)


def _best_layout_per_workload(
    trials: Mapping[Layout, Measurements],
) -> dict[str, Layout]:
    return {
        workload: recommend_layout(trials, weights)
        for workload, weights in COST_WEIGHTS.items()
    }


def _run_trial(
    folder: OwnedFolder, df: DataFrame, layout: Layout, *, read: bool
) -> Measurements:
    copy_df, write_metrics = write_copy(
        Lake(df.sparkSession, folder.path), "copy", df, layout
    )
    return (
        write_metrics | {"read_s": measure_read_time(copy_df, READ_RUNS)}
        if read
        else write_metrics
    )


def _run_temporary_trial(df: DataFrame, layout: Layout, *, read: bool) -> Measurements:
    """Benchmark a temporary copy and delete it immediately so that copies do not accumulate."""
    with create_work_folder(df.sparkSession, "trial") as folder:
        return _run_trial(folder, df, layout, read=read)


def _run_trials_keeping_best(
    df: DataFrame, tried: Sequence[Layout], target_dir: str
) -> tuple[dict[Layout, Measurements], set[Layout]]:
    """Benchmark full copies; return the metrics and the best layouts moved into ``target_dir``.

    A copy is deleted as soon as it is not the best for any workload. Existing output under
    ``target_dir`` is not overwritten.
    """
    spark = df.sparkSession
    trials = {}
    trial_folders = {}
    with ExitStack() as stack:
        for layout in tried:
            trial_folders[layout] = stack.enter_context(
                OwnedFolder(spark, target_dir, "trial")
            )
            trials[layout] = _run_trial(trial_folders[layout], df, layout, read=True)
            for discarded_layout in set(trial_folders).difference(
                _best_layout_per_workload(trials).values()
            ):
                trial_folders.pop(discarded_layout).remove()
        existing_names = filesystem.list_child_names(spark, target_dir)
        promoted_layouts = {
            layout for layout in trial_folders if layout.name not in existing_names
        }
        for layout in promoted_layouts:
            copy_path = filesystem.join(trial_folders[layout].path, "copy", layout.name)
            filesystem.move(spark, copy_path, filesystem.join(target_dir, layout.name))
    return trials, promoted_layouts


def write_recommended_layouts(
    lake: Lake,
    name: str,
    df: DataFrame,
    tried: Sequence[Layout],
    trial_fraction: float = 1.0,
    writers: int | None = None,
) -> list[Measurements]:
    """Benchmark layouts on a Parquet scan and write all rows in the best layout per workload.

    Read times are medians of several runs, so warm-up does not penalise any layout.
    A layout selected for several workloads is written once, under ``advised/<name>/<layout>``.
    When trials write the table unchanged, the selected trial output is reused to avoid a rewrite.
    """
    require_codecs_available(lake.spark, *tried)
    output_dir, promoted_layouts = f"advised/{name}", set()
    with whole_waves(df), cached_write_input(
        sample_stored_blocks(df, trial_fraction), writers
    ) as sample_df:
        if trial_fraction >= 1 and writers is None:
            trials, promoted_layouts = _run_trials_keeping_best(
                sample_df, tried, lake.path(output_dir)
            )
        else:
            trials = {
                layout: _run_temporary_trial(sample_df, layout, read=True)
                for layout in tried
            }
    best_layouts = _best_layout_per_workload(trials)
    source_count = df.count()

    def write_and_verify(layout: Layout) -> tuple[Layout, Measurements]:
        dataset = Dataset(f"{output_dir}/{layout.name}", layout, df.schema)
        copy_df = (
            lake.read(dataset)
            if layout in promoted_layouts
            else write_copy(lake, output_dir, df, layout)[0]
        )
        if (stored_count := copy_df.count()) != source_count:
            raise VerificationFailed(
                f"{name} as {layout} has {stored_count} of {source_count} rows"
            )
        return layout, {
            **trials[layout],
            "stored_rows": stored_count,
            "stored_bytes": lake.footprint(dataset).size_bytes,
            "stored_at": lake.path(output_dir, layout.name),
        }

    results = dict(
        run_concurrently(lake.spark, write_and_verify, set(best_layouts.values()))
    )
    return [
        {"dataset": name, "use": workload, **results[layout]}
        for workload, layout in best_layouts.items()
    ]


def codec_advisor(
    spark: SparkSession,
    input_dir: str,
    lake_root: str | None = None,
    *,
    tried: Sequence[Layout] = CANDIDATE_LAYOUTS,
    trial_fraction: float = 1.0,
    writers: int | None = None,
) -> DataFrame:
    """Recommend and write each fact table's best layout for hot, balanced and archive workloads.

    Trials use full tables by default. Set ``trial_fraction`` to sample a fraction of their blocks.
    """
    lake = Lake(spark, lake_root)
    recommendations = []
    for table in FACT_TABLES:
        df = read_input(spark, input_dir, table)
        recommendations += write_recommended_layouts(
            lake, table, df, tried, trial_fraction, writers
        )
    return create_report_df(
        spark,
        recommendations,
        "dataset string, use string, file_format string, codec string, codec_level int,"
        " write_s double, read_s double, stored_rows bigint, stored_bytes bigint, stored_at string",
    )


def _growth_exponent(large: tuple[int, int], small: tuple[int, int]) -> float:
    """Fit the exponent ``k`` in ``bytes ~ rows**k`` to two ``(rows, bytes)`` points, capped at 1."""
    (large_rows, large_bytes), (small_rows, small_bytes) = large, small
    if not 0 < small_rows < large_rows:
        return 1.0
    return min(1.0, math.log(large_bytes / small_bytes, large_rows / small_rows))


def estimate_sizes(
    df: DataFrame, tried: Sequence[Layout], fraction: float
) -> DataFrame:
    """Estimate the output size of a Parquet scan in each layout from a block sample.

    Dictionary and footer overhead makes small files use more bytes per row, so the sample is
    repartitioned to match the file size of a full copy. If it cannot fill one file, the size is
    extrapolated from the growth between half the sample and the full sample.
    """
    if not 0 < fraction <= 1:
        raise InvalidArgument("the fraction must be above 0 and at most 1")
    require_codecs_available(df.sparkSession, *tried)
    full_file_count, total_rows = count_splits_and_rows(df)
    sample_file_count = max(1, round(full_file_count * fraction))
    blocks_df = sample_stored_blocks(df, fraction)

    with cached(
        blocks_df.repartitionById(
            sample_file_count, spark_partition_id() % sample_file_count
        )
    ) as sample_df:
        half_df = sample_df.filter(
            integer_divide(monotonically_increasing_id(), BLOCK_ROWS) % 2 == 0
        )
        sample_rows = sample_df.count()
        half_rows = half_df.count()
        fill_ratio = (
            sample_rows * full_file_count / (total_rows * sample_file_count)
            if sample_rows
            else 1
        )

        def estimate_layout_size(layout: Layout) -> Measurements:
            sample_metrics, half_metrics = (
                _run_temporary_trial(trial_df, layout, read=False)
                for trial_df in (sample_df, half_df)
            )
            sample_bytes = sample_metrics["size_bytes"]
            exponent = _growth_exponent(
                (sample_rows, sample_bytes), (half_rows, half_metrics["size_bytes"])
            )
            estimated_bytes = round(
                sample_bytes
                / fill_ratio**exponent
                * full_file_count
                / sample_file_count
            )
            return sample_metrics | {
                "total_rows": total_rows,
                "sample_rows": sample_rows,
                "sample_bytes": sample_bytes,
                "estimated_bytes": (
                    estimated_bytes if sample_rows or not total_rows else None
                ),
                "reliable": sample_rows >= min(MIN_RELIABLE_SAMPLE_ROWS, total_rows),
            }

        estimates = run_concurrently(df.sparkSession, estimate_layout_size, tried)
    return create_report_df(
        df.sparkSession,
        estimates,
        "file_format string, codec string, codec_level int, total_rows bigint, sample_rows bigint,"
        " sample_bytes bigint, estimated_bytes bigint, reliable boolean",
    )


def sampled_size_estimate(
    spark: SparkSession,
    input_dir: str,
    *,
    tried: Sequence[Layout] = AGGREGATION_LAYOUTS,
    fraction: float = 0.1,
) -> DataFrame:
    """Estimate the storage size of the raw sales in each layout by writing only a sample.

    Returns one row per layout. The sampling ``fraction`` is never adjusted. With at least a few
    thousand sampled rows, ``reliable`` is true and the estimate is within about 10% of the actual
    size. The estimate is null if a non-empty table yields an empty sample.
    """
    return estimate_sizes(read_input(spark, input_dir, "raw_sales"), tried, fraction)
