"""Tests that deliveries, backfills, refreshes and corrections are incremental and idempotent."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, timestamp_micros

from tests.support import (
    STORES,
    Stopped,
    all_data_files,
    assert_same_rows,
    column,
    make_correction,
    create_input_df,
    get_physical_plan,
    run_sql,
    make_sale,
    fail_on_call,
    read_file_codecs,
    visible_data_files,
    utc,
)
from tillhouse.functions.dates import DAY_MICROS, date_range_filter
from tillhouse.plans import duckdb_sql, incremental
from tillhouse.plans.bronze import BRONZE_SALES, ingest_delivery
from tillhouse.plans.corrections import silver_merge_corrections
from tillhouse.plans.silver import SILVER_SALES, build_silver
from tillhouse.sources import filesystem
from tillhouse.sources.partitioned import PartitionedTable

APRIL = utc("2024-04-01")


@pytest.fixture
def silver(lake) -> PartitionedTable:
    return PartitionedTable(lake, SILVER_SALES)


@pytest.fixture
def stores(spark):
    return create_input_df(spark, "stores", STORES)


def ingest_sales_batch(lake, name: str, *sales: dict) -> str:
    sales_df = create_input_df(lake.spark, "raw_sales", list(sales))
    return ingest_delivery(PartitionedTable(lake, BRONZE_SALES), sales_df, name)


def test_deliveries_are_loaded_once_and_append_only_new_sales(lake, silver, stores):
    undated_sale = make_sale(2, sale_ts=None)
    monday = ingest_sales_batch(lake, "monday", make_sale(1), undated_sale)
    assert incremental.load_deliveries(lake, silver, stores) == [monday]
    files_before = visible_data_files(silver.path)

    tuesday = ingest_sales_batch(
        lake,
        "tuesday",
        make_sale(1),
        undated_sale,
        make_sale(3),
        make_sale(4, sale_ts=APRIL),
    )
    wednesday = ingest_sales_batch(lake, "wednesday")
    assert incremental.load_deliveries(lake, silver, stores) == [tuesday, wednesday]
    assert incremental.load_deliveries(lake, silver, stores) == []
    assert column(silver.read(), "sale_id") == [1, 2, 3, 4]
    assert visible_data_files(silver.path).items() > files_before.items()


def test_uncommitted_delivery_is_skipped(lake, silver, stores):
    with fail_on_call(filesystem, "move"), pytest.raises(Stopped):
        ingest_sales_batch(lake, "monday", make_sale(1))
    assert incremental.load_deliveries(lake, silver, stores) == []


def test_failure_before_delivery_is_marked_applied_creates_no_duplicates(
    lake, silver, stores
):
    monday = ingest_sales_batch(lake, "monday", make_sale(1), make_sale(2))
    with fail_on_call(PartitionedTable, "mark_applied"), pytest.raises(Stopped):
        incremental.load_deliveries(lake, silver, stores)
    assert incremental.load_deliveries(lake, silver, stores) == [monday]
    assert column(silver.read(), "sale_id") == [1, 2]


def test_load_ignores_uncommitted_output_from_killed_run(lake, silver, stores):
    ingest_sales_batch(lake, "monday", make_sale(1))
    task_output_path = (
        f"{silver.path}/_temporary/0/task_1_0001_m_000000/sale_month=2024-03"
    )
    build_silver(lake.read(BRONZE_SALES), stores).write.orc(task_output_path)
    incremental.load_deliveries(lake, silver, stores)
    assert column(silver.read(), "sale_id") == [1]


def test_delivery_reingested_with_same_name_is_reloaded(lake, silver, stores):
    for sales in ([make_sale(1)], [make_sale(1), make_sale(2)]):
        ingest_sales_batch(lake, "monday", *sales)
        incremental.load_deliveries(lake, silver, stores)
    assert column(silver.read(), "sale_id") == [1, 2]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_unsafe_delivery_name_is_rejected(lake, name):
    with pytest.raises(ValueError, match="cannot name"):
        ingest_sales_batch(lake, name)


def test_duplicate_delivery_matches_full_rebuild(spark, awkward_dir, lake):
    for name in ("first", "again"):
        incremental.land_delivery(spark, awkward_dir, lake.root, name=name)
    loaded_df = incremental.load_silver_deliveries(spark, awkward_dir, lake.root)
    assert_same_rows(loaded_df, run_sql(awkward_dir, duckdb_sql.SILVER_SALES))


def test_backfill_overwrites_only_target_partition(spark, inputs, lake, silver, stores):
    on_time_sales = [make_sale(1), make_sale(2, sale_ts=APRIL)]
    incremental.append_new_sales(
        silver, create_input_df(spark, "raw_sales", on_time_sales), stores
    )
    april_files = visible_data_files(f"{silver.path}/sale_month=2024-04")
    inputs.add(raw_sales=[*on_time_sales, make_sale(3), make_sale(4, sale_ts=APRIL)])

    def backfill() -> list:
        report_df = incremental.backfill_silver_month(
            spark, inputs.path, lake.root, month="2024-03"
        )
        return sorted(report_df.collect())

    assert backfill() == [("2024-03", 1, 2, 20.0), ("2024-04", 1, 1, 10.0)]
    assert backfill() == [("2024-03", 2, 2, 20.0), ("2024-04", 1, 1, 10.0)]
    assert visible_data_files(f"{silver.path}/sale_month=2024-04") == april_files
    assert read_file_codecs(silver.path) == {"zstd"}


@pytest.mark.parametrize("through_silver", [False, True])
def test_refresh_restates_only_days_with_new_sales(spark, inputs, lake, through_silver):
    def refresh(watermark=None) -> dict:
        rows = incremental.refresh_daily_revenue(
            spark,
            inputs.path,
            lake.root,
            received_after=watermark,
            through_silver=through_silver,
        ).collect()
        return {
            row.sale_date: (row.orders_before, row.orders, row.status) for row in rows
        }

    inputs.add(raw_sales=[make_sale(1), make_sale(2, sale_ts=utc("2023-12-31 23:59"))])
    assert {status for *_, status in refresh().values()} == {"new"}
    prior_year_path = lake.path("gold/daily_revenue_by_year/sale_year=2023")
    files_before = visible_data_files(prior_year_path)

    inputs.add(
        raw_sales=[
            make_sale(3, received_ts=APRIL),
            make_sale(4, sale_ts=None, received_ts=APRIL),
        ]
    )
    assert refresh(utc("2024-03-31")) == {
        date(2023, 12, 31): (1, 1, "unchanged"),
        date(2024, 3, 10): (1, 2, "restated"),
        None: (0, 1, "new"),
    }
    assert {status for *_, status in refresh(utc("2024-03-31")).values()} == {
        "unchanged"
    }
    assert files_before and visible_data_files(prior_year_path) == files_before


def test_corrections_move_repair_invalidate_delete_and_insert_sales(
    spark, inputs, lake, silver
):
    may = utc("2024-05-01")
    inputs.add(
        raw_sales=[
            make_sale(1),
            make_sale(2, quantity=0),
            make_sale(3),
            make_sale(4),
            make_sale(5, sale_ts=may),
        ]
    )
    silver_merge_corrections(spark, inputs.path, lake.root)
    may_files = visible_data_files(f"{silver.path}/sale_month=2024-05")
    inputs.add(
        sale_corrections=[
            make_correction(1, 1, sale_ts=APRIL, changed_ts=may),
            make_correction(2, 1, "delete"),
            make_correction(3, 2),
            make_correction(4, 3, customer_email=None),
            make_correction(5, 4),
            make_correction(6, 4, "delete"),
            make_correction(7, 5, "DELETE"),
            make_correction(8, 6),
        ]
    )

    def merge() -> list:
        merged_df = silver_merge_corrections(
            spark, inputs.path, lake.root, rebuild=False
        )
        return sorted((row.sale_id, row.sale_date.month) for row in merged_df.collect())

    with fail_on_call(filesystem, "move", 5), pytest.raises(Stopped):
        merge()
    silver.recover()
    assert column(silver.read(), "sale_id") == [1, 3, 4, 5]
    assert merge() == [(1, 4), (2, 3), (5, 5), (6, 3)]
    files_before = all_data_files(lake.root)
    assert merge() == [(1, 4), (2, 3), (5, 5), (6, 3)]
    assert all_data_files(lake.root) == files_before
    assert visible_data_files(f"{silver.path}/sale_month=2024-05") == may_files


def test_backfill_preserves_applied_corrections(spark, inputs, lake, silver):
    corrections = [
        make_correction(1, 1, "delete"),
        make_correction(2, 2, sale_ts=APRIL),
        make_correction(3, 3),
    ]
    inputs.add(
        raw_sales=[make_sale(1), make_sale(2), make_sale(3, sale_ts=APRIL)],
        sale_corrections=corrections,
    )
    silver_merge_corrections(spark, inputs.path, lake.root)
    input_dir_with_late_sale = inputs.add(raw_sales=[make_sale(4)])
    incremental.backfill_silver_month(
        spark, input_dir_with_late_sale, lake.root, month="2024-03"
    )
    sale_months = sorted(
        (row.sale_id, row.sale_date.month) for row in silver.read().collect()
    )
    assert sale_months == [(2, 4), (3, 3), (4, 3)]


def test_backfill_report_shows_unexpected_changes_to_other_partitions(
    spark, silver, stores, monkeypatch
):
    def create_april_sale_df(sale_id: int):
        return create_input_df(spark, "raw_sales", [make_sale(sale_id, sale_ts=APRIL)])

    incremental.append_new_sales(silver, create_april_sale_df(1), stores)
    unexpected_df = build_silver(create_april_sale_df(2), stores)
    monkeypatch.setattr(silver, "replace", lambda *_: silver.append(unexpected_df))
    report_df = incremental.backfill_month(
        silver, create_april_sale_df(1), stores, "2024-03"
    )
    assert report_df.collect() == [("2024-04", 1, 2, 20.0)]


def test_refresh_pushes_down_filter_for_affected_days(spark, inputs, lake, monkeypatch):
    monkeypatch.setattr(
        incremental, "restate_days", lambda mart, clean, days: clean.rows
    )
    late_sales = [
        make_sale(2, received_ts=APRIL),
        make_sale(3, sale_ts=None, received_ts=APRIL),
    ]
    inputs.add(raw_sales=[make_sale(1, sale_ts=utc("2024-03-11")), *late_sales])
    scanned_df = incremental.refresh_daily_revenue(
        spark, inputs.path, lake.root, received_after=utc("2024-03-31")
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", get_physical_plan(scanned_df))[1]
    assert "Or(IsNull(sale_ts),And(GreaterThanOrEqual(sale_ts," in pushed_filters
    assert column(scanned_df, "sale_id") == [2, 3]


def test_date_range_filter_includes_sparse_days_and_excludes_large_gaps(spark):
    epoch_days = [*range(0, 200, 2), 1000]
    days = [date(1970, 1, 1) + timedelta(days=epoch_day) for epoch_day in epoch_days]
    end_of_day = timestamp_micros((col("id") + 1) * DAY_MICROS - 1).alias("sale_ts")
    filtered_df = (
        spark.range(-5, 1005)
        .select("id", end_of_day)
        .filter(date_range_filter("sale_ts", days))
    )
    assert set(epoch_days) <= set(column(filtered_df, "id")) <= {*range(199), 1000}
