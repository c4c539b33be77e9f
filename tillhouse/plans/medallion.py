"""Resumable pipeline that builds the Bronze, Silver and Gold layers in one run."""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import to_cents, from_cents
from tillhouse.plans import gold
from tillhouse.plans.bronze import BRONZE_SALES, BRONZE_STORES
from tillhouse.plans.clean_sales import CleanSales
from tillhouse.plans.silver import SILVER_SALES, build_silver
from tillhouse.sources.inputs import read_sales_and_stores
from tillhouse.sources.lake import Dataset, Lake

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class _PipelineStep(NamedTuple):
    dataset: Dataset
    rows: Callable[[], DataFrame]
    sources: tuple[Dataset, ...] = ()
    revenue_column: str | None = None


def _steps(
    lake: Lake, raw: DataFrame, stores: DataFrame, bronze_sales: Dataset
) -> list[_PipelineStep]:
    """Return the five steps in dependency order. Each layer reads the previous layer's files."""

    def build_silver_sales() -> DataFrame:
        return build_silver(lake.read(bronze_sales), lake.read(BRONZE_STORES))

    def load_clean_sales() -> CleanSales:
        return CleanSales.from_silver(lake.read(SILVER_SALES), lake.read(BRONZE_STORES))

    def build_store_mart() -> DataFrame:
        return gold.build_sales_by_store(load_clean_sales()).orderBy(
            gold.store_sort_order()
        )

    def build_daily_mart() -> DataFrame:
        return gold.build_daily_revenue(load_clean_sales()).orderBy(
            gold.day_sort_order()
        )

    return [
        _PipelineStep(bronze_sales, lambda: raw),
        # A stores dataset written before the sales is stale output from an earlier run.
        _PipelineStep(BRONZE_STORES, lambda: stores, (bronze_sales,)),
        _PipelineStep(
            SILVER_SALES,
            build_silver_sales,
            (bronze_sales, BRONZE_STORES),
            "net_amount",
        ),
        _PipelineStep(
            gold.SALES_BY_STORE, build_store_mart, (SILVER_SALES,), "total_revenue"
        ),
        _PipelineStep(gold.DAILY_REVENUE, build_daily_mart, (SILVER_SALES,), "revenue"),
    ]


def _is_up_to_date(lake: Lake, step: _PipelineStep) -> bool:
    """Return whether the step's dataset is committed and no older than any of its sources."""
    finished_at = lake.finished_at(step.dataset)
    return finished_at is not None and all(
        lake.finished_at(s) <= finished_at for s in step.sources
    )


def _summarize_dataset(
    lake: Lake, step: _PipelineStep, write_s: float | None
) -> DataFrame:
    dataset = step.dataset
    file_count, size_bytes = lake.footprint(dataset)
    revenue = F.sum(to_cents(step.revenue_column)) if step.revenue_column else lit(None)
    return lake.read(dataset).agg(
        lit(dataset.name).alias("dataset"),
        lit(dataset.layout.file_format).alias("file_format"),
        lit(dataset.layout.codec).alias("codec"),
        count("*").alias("row_count"),
        from_cents(revenue).alias("revenue"),
        lit(file_count).cast("bigint").alias("file_count"),
        lit(size_bytes).cast("bigint").alias("size_bytes"),
        lit(write_s).cast("double").alias("write_s"),
    )


def build_layers(
    lake: Lake,
    raw: DataFrame,
    stores: DataFrame,
    *,
    resume: bool = False,
    bronze_sales: Dataset = BRONZE_SALES,
) -> DataFrame:
    """Write the five datasets, read them back and return one summary row for each.

    With ``resume``, datasets completed by an interrupted run are skipped; their ``write_s`` is null.
    """
    reports = []
    for step in _steps(lake, raw, stores, bronze_sales):
        skip_write = resume and _is_up_to_date(lake, step)
        log.info(
            "%s %s",
            "keeping" if skip_write else "writing",
            lake.path(step.dataset.name),
        )
        write_s = None if skip_write else lake.write(step.dataset, step.rows())
        reports.append(_summarize_dataset(lake, step, write_s))
    return reduce(DataFrame.unionByName, reports)


def show_marts(lake: Lake) -> None:
    """Print the top stores and the earliest days from the stored marts."""
    lake.read(gold.SALES_BY_STORE).orderBy(gold.store_sort_order()).show(
        PREVIEW_ROWS, truncate=False
    )
    lake.read(gold.DAILY_REVENUE).orderBy(gold.day_sort_order()).show(
        PREVIEW_ROWS, truncate=False
    )


def medallion_elt(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build Bronze, Silver and Gold from raw sales and stores, and report on each dataset.

    Each layer reads the previous layer's files and overwrites existing output. The top stores and
    earliest days are printed as a sanity check. Silver and both marts report the same revenue.
    """
    lake = Lake(spark, lake_root)
    report = build_layers(lake, *read_sales_and_stores(spark, input_dir))
    show_marts(lake)
    return report


def resume_elt(
    spark: SparkSession, input_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Resume an interrupted medallion run and report which datasets were ``rebuilt``.

    A dataset is skipped if it was committed after its sources. All others are rewritten.
    """
    raw, stores = read_sales_and_stores(spark, input_dir)
    report = build_layers(Lake(spark, lake_root), raw, stores, resume=True)
    rebuilt = col("write_s").isNotNull().alias("rebuilt")
    return report.select("dataset", "row_count", "revenue", rebuilt)
