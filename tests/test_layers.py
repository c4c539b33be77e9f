"""Tests for the Bronze, Silver and Gold layers: transformations, storage, reruns and recovery."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyarrow import parquet

from tests.support import (
    Stopped,
    assert_same_rows,
    column,
    rows_by_key,
    make_order,
    records,
    run_sql,
    make_sale,
    fail_on_call,
    read_file_codecs,
    visible_data_files,
    utc,
)
from tillhouse.errors import SchemaMismatch, VerificationFailed
from tillhouse.plans import duckdb_sql
from tillhouse.plans.bronze import bronze_landing
from tillhouse.plans.gold import DAILY_REVENUE, SALES_BY_STORE, gold_sales_by_store
from tillhouse.plans.medallion import medallion_elt, resume_elt
from tillhouse.plans.orders import silver_orders
from tillhouse.plans.silver import SILVER_SALES, silver_rejects, silver_sales
from tillhouse.quality.layers import layer_quality_report, reconcile
from tillhouse.sources.lake import Lake


def test_silver_row_matches_expected_values(spark, inputs):
    sale_ts = utc("2024-03-10 00:30")
    raw_sale = make_sale(
        1,
        unit_price=1.45,
        discount_pct=0.1,
        sale_ts=sale_ts,
        customer_email=" ЯНА@Shop\t ",
    )
    assert records(silver_sales(spark, inputs.add(raw_sales=[raw_sale, raw_sale]))) == [
        {
            "sale_id": 1,
            "store_id": 1,
            "store_name": "Лавка",
            "city": "Ильва",
            "region": "Север",
            "item_id": 10,
            "quantity": 1,
            "unit_price": 1.45,
            "discount_pct": 0.1,
            "gross_amount": 1.45,
            "discount_amount": 0.15,
            "net_amount": 1.3,
            "sale_ts": sale_ts,
            "sale_date": date(2024, 3, 10),
            "customer_email": "яна@shop\t",
        }
    ]


def test_discount_is_exact_for_max_quantity(spark, inputs):
    max_quantity_sale = make_sale(
        1, quantity=2**31 - 1, unit_price=199_999.99, discount_pct=0.3
    )
    (row,) = silver_sales(spark, inputs.add(raw_sales=[max_quantity_sale])).collect()
    assert row.discount_amount == float(((2**31 - 1) * 19_999_999 * 3 + 5) // 10) / 100


def test_bronze_landing_reports_write_metrics(spark, inputs, lake, capsys):
    bronze_landing(spark, inputs.add(raw_sales=[make_sale(1)] * 3), lake.root)
    bronze_path = lake.path("bronze/sales")
    sizes = [
        Path(bronze_path, name).stat().st_size
        for name in visible_data_files(bronze_path)
    ]
    metrics_pattern = rf"3 rows, {sum(sizes)} bytes, {len(sizes)} files, [\d.]+ s, struct<sale_id:bigint,"
    assert re.search(
        f"bronze/sales as parquet:snappy: {metrics_pattern}", capsys.readouterr().out
    )


def test_silver_and_quarantine_account_for_every_sale(spark, inputs):
    invalid_sale = make_sale(
        3, quantity=None, unit_price=0.0, customer_email=None, store_id=None
    )
    valid_sales = [
        make_sale(1, customer_email=" "),
        make_sale(2, discount_pct=None, sale_ts=None, item_id=None),
    ]
    input_dir = inputs.add(
        raw_sales=[
            *valid_sales,
            invalid_sale,
            invalid_sale,
            make_sale(4, store_id=99),
            valid_sales[0],
        ]
    )
    assert column(silver_sales(spark, input_dir), "sale_id") == [1, 2]
    rejects_df = silver_rejects(spark, input_dir).select("sale_id", "reasons", "copies")
    assert sorted(rejects_df.collect()) == [
        (3, "bad_quantity,bad_price,missing_email,unknown_store", 2),
        (4, "unknown_store", 1),
    ]
    assert layer_quality_report(spark, input_dir).collect() == [
        (6, 2, 1, 0, 0, 1, 2, 66.7)
    ]


def test_stores_with_same_labels_are_aggregated_together(spark, inputs):
    sales = [
        make_sale(1, unit_price=0.01),
        make_sale(2, unit_price=0.02, store_id=2, customer_email="ANN@shop.example "),
        make_sale(3, quantity=5, discount_pct=None, customer_email=""),
    ]
    mart_df = gold_sales_by_store(spark, inputs.add(raw_sales=sales))
    assert mart_df.collect() == [("Север", "Ильва", "Лавка", 3, 7, 0.03, 0.02, 2)]


def test_cancelled_order_does_not_fall_back_to_older_version(spark, inputs):
    orders = [make_order(1), make_order(1, order_date="2024-03-11", qty=0)]
    orders += [
        make_order(2, price=0.1, qty=3),
        make_order(2, order_date="2024-02-30", qty=9),
    ]
    cleaned_df = silver_orders(spark, inputs.add(store_orders=orders))
    assert cleaned_df.select("order_id", "category", "amount").collect() == [
        (2, "посуда", 0.3)
    ]


def test_bronze_landing_validates_both_schemas_before_overwriting(
    spark, inputs, lake, tmp_path
):
    bronze_landing(spark, inputs.add(raw_sales=[make_sale(1)]), lake.root)
    files_before = visible_data_files(lake.root)
    sales = parquet.read_table(f"{inputs.path}/raw_sales.parquet")
    for table in ("raw_sales", "stores"):
        parquet.write_table(sales, tmp_path / f"{table}.parquet")
    with pytest.raises(SchemaMismatch, match="store_name"):
        bronze_landing(spark, str(tmp_path), lake.root)
    assert visible_data_files(lake.root) == files_before


def test_full_run_overwrites_previous_run(spark, small_dir, awkward_dir, lake, capsys):
    medallion_elt(spark, awkward_dir, lake.root)
    report_df = medallion_elt(spark, small_dir, lake.root)
    expected_totals = run_sql(small_dir, duckdb_sql.LAYER_TOTALS)
    assert_same_rows(report_df.select(expected_totals.column_names), expected_totals)
    for name, row in rows_by_key(report_df, "dataset").items():
        files = [
            Path(lake.path(name), file) for file in visible_data_files(lake.path(name))
        ]
        assert {file.suffix for file in files} == {f".{row['file_format']}"}
        assert read_file_codecs(lake.path(name)) == {row["codec"]}
        assert row["file_count"] == len(files)
        assert row["size_bytes"] == sum(file.stat().st_size for file in files)

    assert_same_rows(
        lake.read(SILVER_SALES), run_sql(small_dir, duckdb_sql.SILVER_SALES)
    )
    assert_same_rows(
        lake.read(SALES_BY_STORE), run_sql(small_dir, duckdb_sql.SALES_BY_STORE)
    )
    assert_same_rows(
        lake.read(DAILY_REVENUE), run_sql(small_dir, duckdb_sql.DAILY_REVENUE)
    )
    revenues = parquet.read_table(lake.path(SALES_BY_STORE.name))[
        "total_revenue"
    ].drop_null()
    assert revenues.to_pylist() == sorted(revenues.to_pylist(), reverse=True)
    sale_dates = parquet.read_table(lake.path(DAILY_REVENUE.name))[
        "sale_date"
    ].drop_null()
    assert sale_dates.to_pylist() == sorted(sale_dates.to_pylist())
    assert str(revenues[0].as_py()) in capsys.readouterr().out


@pytest.mark.parametrize("finished", [1, 2, 4])
def test_resume_skips_completed_datasets_and_rebuilds_stale_ones(
    spark, inputs, lake, finished
):
    medallion_elt(spark, inputs.add(raw_sales=[make_sale(1)]), lake.root)
    with fail_on_call(Lake, "write", finished + 1), pytest.raises(Stopped):
        medallion_elt(spark, inputs.add(raw_sales=[make_sale(2)]), lake.root)
    bronze_files = visible_data_files(lake.path("bronze/sales"))
    report_rows = resume_elt(spark, inputs.path, lake.root).collect()
    assert [row.rebuilt for row in report_rows] == [False] * finished + [True] * (
        5 - finished
    )
    assert [row.revenue for row in report_rows] == [None, None, 20.0, 20.0, 20.0]
    assert visible_data_files(lake.path("bronze/sales")) == bronze_files


def test_reconciliation_detects_duplicate_sale(spark, inputs, lake):
    medallion_elt(spark, inputs.add(raw_sales=[make_sale(1), make_sale(2)]), lake.root)
    SILVER_SALES.write(
        lake.read(SILVER_SALES).limit(1), lake.path(SILVER_SALES.name), "append"
    )
    with pytest.raises(
        VerificationFailed, match="silver_rows.*daily_mart_revenue"
    ) as exc_info:
        reconcile(lake)
    assert "silver_distinct_ids" not in str(exc_info.value)
