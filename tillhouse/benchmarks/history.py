"""Analysis of the storage trial log: codec validation, rankings, medians and a write-time model."""

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    exp,
    get,
    lit,
    log,
    map_from_arrays,
    rank,
    sqrt,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from tillhouse.functions.money import ratio_half_up
from tillhouse.functions.text import normalise_text, normalise_label
from tillhouse.functions.units import GB
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.quantiles import compute_medians
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import WRITER_CODECS

FORMAT_CODEC_KEYS = ("file_format", "codec")
MIN_TRIALS_PER_MODEL = 5

# Treat two predictors as collinear, up to rounding, if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _normalise_trials(trials: DataFrame) -> DataFrame:
    """Normalise format and codec names, dropping trials that are missing either."""
    codec = normalise_label("codec")
    canonical_codec = _lookup(codec, {"uncompressed": "none", "zlib": "gzip"})
    normalised_cols = {
        "file_format": normalise_label("file_format"),
        "codec": coalesce(canonical_codec, codec),
    }
    return trials.withColumns(normalised_cols).dropna(subset=FORMAT_CODEC_KEYS)


def _filter_measured_trials(trials: DataFrame) -> DataFrame:
    conditions = [col(name) > 0 for name in ("row_count", "size_bytes", "write_s")]
    return reduce(DataFrame.where, conditions, _normalise_trials(trials))


def _aggregation_time_columns() -> list[Column]:
    return [get("agg_s", run) for run in range(3)]


def summarise_trials(trials: DataFrame) -> DataFrame:
    """Return one summary row per trial, rounding metrics half-up on their decimal representation."""
    first, second, third = _aggregation_time_columns()
    exact_sum = second.cast("decimal(35,20)") + third.cast("decimal(35,20)")
    is_complete = col("size_bytes").isNotNull() & col("write_s").isNotNull()
    return trials.select(
        "trial_id",
        "codec",
        "file_format",
        ratio_half_up("size_bytes", GB, 4).alias("size_gb"),
        "file_count",
        F.round("write_s", 2).alias("write_s"),
        F.round(first, 3).alias("agg_first_s"),
        F.round(exact_sum * Decimal("0.5"), 3).cast("double").alias("agg_next_s"),
        when(is_complete, "OK").otherwise("FAILED").alias("status"),
    )


def benchmark_report_csv(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export a summary of the trial log as CSV and return the rows read back from the export.

    Returns one row per trial. ``agg_next_s`` is the mean of the second and third runs. Trials
    without a size or a write time are marked as failed.
    """
    summary = summarise_trials(read_input(spark, input_dir, "bench_trials"))
    report_path = Lake(spark, lake_root).path("reports", "trials")
    write_csv(summary, report_path)
    return read_csv(spark, report_path, summary.schema)


def codec_name_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each requested format and codec to its writer name, flagging unsupported ones.

    Returns one row per pair as spelled in the trial log, with a ``status`` of ``ok``,
    ``unknown_format`` or ``unsupported_codec``.
    """
    requested = (
        read_input(spark, input_dir, "bench_trials").groupBy(*FORMAT_CODEC_KEYS).count()
    )
    file_format = normalise_text("file_format")
    writer_format = when(file_format.isin(*WRITER_CODECS), file_format)
    writer_codec = coalesce(
        *(
            when(file_format == name, _lookup(normalise_text("codec"), codecs))
            for name, codecs in WRITER_CODECS.items()
        )
    )
    status = (
        when(col("writer_format").isNull(), "unknown_format")
        .when(col("writer_codec").isNull(), "unsupported_codec")
        .otherwise("ok")
    )
    resolved = requested.withColumns(
        {"writer_format": writer_format, "writer_codec": writer_codec}
    )
    return resolved.withColumnRenamed("count", "trials").withColumn("status", status)


def codec_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each codec's compression ratio and its size and write-time ranks within each run.

    Retries are deduplicated first, so each ranking window has one row per format and codec
    regardless of the number of trials in the run.
    """
    size = col("size_bytes")
    trials = _normalise_trials(read_input(spark, input_dir, "bench_trials"))
    completed = trials.filter((size > 0) & col("write_s").isNotNull())
    latest = top_n_per_group(
        completed, 1, ["run_id", *FORMAT_CODEC_KEYS], [desc("trial_id")]
    )
    format_window = Window.partitionBy("run_id", "file_format")
    uncompressed_size = F.max(when(col("codec") == "none", size)).over(format_window)
    run_window = Window.partitionBy("run_id")
    return latest.withColumn("uncompressed", uncompressed_size).select(
        "run_id",
        *FORMAT_CODEC_KEYS,
        size,
        "write_s",
        ratio_half_up("uncompressed", size, 2).alias("ratio"),
        rank().over(run_window.orderBy(size)).alias("size_rank"),
        rank().over(run_window.orderBy("write_s")).alias("write_rank"),
    )


def codec_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute median bytes per row, write throughput and warm speedup per format and codec.

    Warm speedup is the first aggregation time divided by the mean of the next two. Medians are
    exact, and failed trials are excluded.
    """
    trials = _filter_measured_trials(read_input(spark, input_dir, "bench_trials"))
    first, second, third = _aggregation_time_columns()
    has_all_timings = (first > 0) & (second > 0) & (third > 0)
    metrics = {
        "bytes_per_row": try_divide("size_bytes", "row_count"),
        "rows_per_second": try_divide("row_count", "write_s"),
        "warm_speedup": when(has_all_timings, try_divide(first, (second + third) / 2)),
    }
    unpivoted = trials.withColumns(metrics).unpivot(
        list(FORMAT_CODEC_KEYS), list(metrics), "figure", "value"
    )
    pivot_cols = (F.max(when(col("figure") == name, col("median"))) for name in metrics)
    medians = (
        compute_medians(unpivoted, [*FORMAT_CODEC_KEYS, "figure"], "value")
        .groupBy(*FORMAT_CODEC_KEYS)
        .agg(*pivot_cols)
    )
    medians = medians.toDF(*FORMAT_CODEC_KEYS, *metrics)
    return (
        trials.groupBy(*FORMAT_CODEC_KEYS)
        .agg(count("*").alias("trials"))
        .join(medians, list(FORMAT_CODEC_KEYS))
    )


def write_time_model(
    spark: SparkSession,
    input_dir: str,
    *,
    planned_rows: int = 100_000_000,
    planned_bytes: int = 2 * GB,
) -> DataFrame:
    """Fit a write-time model per format and codec and predict the duration of a planned load.

    The model is a log-log least-squares regression on row count and size. It has a closed-form
    solution in the means and covariances, so a single aggregation fits all pairs.
    """
    trials = _filter_measured_trials(read_input(spark, input_dir, "bench_trials"))
    log_rows = log("row_count")
    log_size = log("size_bytes")
    log_time = log("write_s")
    moments = trials.groupBy(*FORMAT_CODEC_KEYS).agg(
        count("*").alias("trials"),
        (
            (F.min(log_rows) < F.max(log_rows)) & (F.min(log_size) < F.max(log_size))
        ).alias("both_vary"),
        array(avg(log_rows), avg(log_size), avg(log_time)).alias("means"),
        array(var_pop(log_rows), var_pop(log_size), var_pop(log_time)).alias(
            "variances"
        ),
        covar_pop(log_rows, log_size).alias("rows_size"),
        covar_pop(log_rows, log_time).alias("rows_time"),
        covar_pop(log_size, log_time).alias("size_time"),
    )
    mean_rows, mean_size, mean_time = (col("means")[index] for index in range(3))
    var_rows, var_size, var_time = (col("variances")[index] for index in range(3))
    cov_rows_size, cov_rows_time, cov_size_time = map(
        col, ("rows_size", "rows_time", "size_time")
    )

    determinant = var_rows * var_size - cov_rows_size**2
    is_solvable = col("both_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * var_rows * var_size
    )
    divisor = when(is_solvable, determinant)
    rows_coef = (var_size * cov_rows_time - cov_rows_size * cov_size_time) / divisor
    size_coef = (var_rows * cov_size_time - cov_rows_size * cov_rows_time) / divisor
    intercept = mean_time - rows_coef * mean_rows - size_coef * mean_size
    residual_var = var_time - rows_coef * cov_rows_time - size_coef * cov_size_time
    log_prediction = (
        intercept
        + rows_coef * math.log(planned_rows)
        + size_coef * math.log(planned_bytes)
    )
    return moments.filter(col("trials") >= MIN_TRIALS_PER_MODEL).select(
        *FORMAT_CODEC_KEYS,
        "trials",
        intercept.alias("intercept"),
        rows_coef.alias("rows_exponent"),
        size_coef.alias("bytes_exponent"),
        sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
        exp(log_prediction).alias("predicted_s"),
    )
