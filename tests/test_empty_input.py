"""Tests that every job handles empty input and returns no rows, except for fixed-size reports."""

import inspect

import pytest

from tests.support import create_input_df
from tillhouse.jobs import JOBS
from tillhouse.plans.bronze import BRONZE_SALES
from tillhouse.sources.layouts import ORC_ZSTD

EMPTY_INPUT_ROW_COUNTS = {
    "medallion_elt": 5,
    "resume_elt": 5,
    "update_lake": 2,
    "synthetic_medallion_elt": 5,
    "layer_quality_report": 1,
    "layer_reconciliation": 7,
    "ticket_amount_audit": 7,
    "column_profile": 23,
    "format_codec_benchmark": 1,
    "parquet_compression_study": 5,
    "format_read_write_benchmark": 1,
    "codec_level_sweep": 1,
    "sort_order_study": 4,
    "lake_table_load": 1,
    "lake_table_codec_matrix": 1,
    "codec_advisor": 9,
    "sampled_size_estimate": 1,
    "catalog_inventory": 5,
    "orders_table_lifecycle": 1,
    "set_table_codec": 1,
    "lake_default_codec": 8,
    "publish_to_lake": 2,
    "publish_orders": 2,
    "column_storage_profile": 69,
    "format_migration": 3,
    "revenue_geo_rollup": 1,
    "sampled_revenue_estimate": 3,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, lake, name):
    arguments = {
        "input_dir": empty_dir,
        "lake_root": lake.root,
        "folder": lake.root,
        "name": "monday",
        "month": "2024-12",
        "prefix": "no_such_schema",
        "sql": "SELECT * FROM raw_sales",
        "tried": [ORC_ZSTD],
        "iterations": 2,
        "codec": "lz4",
        "dataset": BRONZE_SALES.name,
    }
    if name in ("compact_bronze", "compact_dataset", "publish_folder"):
        lake.write(BRONZE_SALES, create_input_df(spark, "raw_sales", []))
    parameters = inspect.signature(JOBS[name]).parameters
    result_df = JOBS[name](
        spark, **{key: arguments[key] for key in arguments.keys() & parameters}
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
