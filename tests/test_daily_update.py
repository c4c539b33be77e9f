"""Tests that daily updates match a full rebuild with late, duplicate or out-of-order data."""

import pytest

from tests.support import (
    InputFolder,
    Stopped,
    all_data_files,
    assert_same_rows,
    make_correction,
    run_sql,
    make_sale,
    fail_on_call,
    visible_data_files,
    utc,
)
from tillhouse.errors import InvalidArgument, IncompleteTransaction
from tillhouse.plans import daily_update, duckdb_sql
from tillhouse.plans.bronze import BRONZE_CORRECTIONS, BRONZE_SALES
from tillhouse.plans.daily_update import update_lake
from tillhouse.plans.gold import SALES_BY_STORE, gold_top_stores
from tillhouse.plans.medallion import medallion_elt
from tillhouse.plans.silver import SILVER_SALES
from tillhouse.quality.layers import reconcile
from tillhouse.sources import filesystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitioned import PartitionedTable

JANUARY = utc("2024-01-05")
FEBRUARY = utc("2024-02-05")
APRIL = utc("2024-04-05")
INITIAL_BATCH = {
    "raw_sales": [
        make_sale(1),
        make_sale(2),
        make_sale(3),
        make_sale(4, sale_ts=JANUARY),
        make_sale(5, sale_ts=FEBRUARY),
    ]
}
# Corrections: a delete, a move to another month, a quantity update, a delete that empties a
# partition, and an update that arrives before its sale.
MONDAY_BATCH = {
    "raw_sales": [make_sale(6, unit_price=100.0, store_id=3)],
    "sale_corrections": [
        make_correction(1, 1, "delete"),
        make_correction(2, 2, sale_ts=APRIL),
        make_correction(3, 3, quantity=7),
        make_correction(4, 5, "delete"),
        make_correction(5, 7, quantity=2),
    ],
}
# Late duplicates of corrected sales, the sale whose correction came first, and a stale correction.
TUESDAY_BATCH = {
    "raw_sales": [make_sale(1), make_sale(2), make_sale(7), make_sale(8, sale_ts=None)],
    "sale_corrections": [make_correction(6, 3, quantity=9, changed_ts=JANUARY)],
}


def assert_matches_full_rebuild(lake, summary_df, full_input_dir: str) -> None:
    assert_same_rows(
        summary_df, run_sql(full_input_dir, duckdb_sql.CORRECTED_LAKE_SUMMARY)
    )
    assert_same_rows(
        lake.read(SILVER_SALES), run_sql(full_input_dir, duckdb_sql.CORRECTED_SILVER)
    )
    assert_same_rows(lake.read(BRONZE_SALES), run_sql(full_input_dir, "FROM raw_sales"))
    assert_same_rows(
        lake.read(BRONZE_CORRECTIONS), run_sql(full_input_dir, "FROM sale_corrections")
    )


def test_full_run_plus_daily_updates_matches_rebuild(spark, inputs, lake, tmp_path):
    medallion_elt(spark, inputs.add(**INITIAL_BATCH), lake.root)
    january_path = lake.path(SILVER_SALES.name, "sale_month=2024-01")
    january_files = visible_data_files(january_path)
    delivery_dirs = {}
    for name, batch in (("monday", MONDAY_BATCH), ("tuesday", TUESDAY_BATCH)):
        delivery_dirs[name] = InputFolder(tmp_path / name).add(**batch)
        summary_df = update_lake(spark, delivery_dirs[name], lake.root, name=name)
        assert_matches_full_rebuild(lake, summary_df, inputs.add(**batch))
    assert january_files and visible_data_files(january_path) == january_files
    assert_same_rows(
        gold_top_stores(spark, lake.root).drop("position"), lake.read(SALES_BY_STORE)
    )
    reconcile(lake)

    files_before = all_data_files(lake.root)
    for name, delivery_dir in delivery_dirs.items():
        update_lake(spark, delivery_dir, lake.root, name=name)
    assert all_data_files(lake.root) == files_before


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (filesystem, "move"),
        (PartitionedTable, "apply_changes"),
        (daily_update, "merge_corrections"),
        (Lake, "write"),
    ],
)
def test_rerun_completes_interrupted_update(spark, inputs, lake, tmp_path, owner, step):
    update_lake(spark, inputs.add(**INITIAL_BATCH), lake.root, name="history")
    monday_dir = InputFolder(tmp_path / "monday").add(**MONDAY_BATCH)
    with fail_on_call(owner, step, after=True), pytest.raises(Stopped):
        update_lake(spark, monday_dir, lake.root, name="monday")
    summary_df = update_lake(spark, monday_dir, lake.root, name="monday")
    assert_matches_full_rebuild(lake, summary_df, inputs.add(**MONDAY_BATCH))


def test_update_rejects_missing_delivery_and_incomplete_full_run(spark, inputs, lake):
    with pytest.raises(InvalidArgument, match="no delivery"):
        update_lake(spark, f"{inputs.path}/absent", lake.root, name="monday")
    with fail_on_call(Lake, "write", 3), pytest.raises(Stopped):
        medallion_elt(spark, inputs.add(**INITIAL_BATCH), lake.root)
    with pytest.raises(IncompleteTransaction, match="resume"):
        update_lake(spark, inputs.path, lake.root, name="monday")
