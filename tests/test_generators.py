"""Tests that synthetic data follows its rules and distributions regardless of partitioning."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, rows_by_key, run_sql, utc
from tillhouse.errors import MissingSetting
from tillhouse.plans import synthetic
from tillhouse.plans.gold import SALES_BY_STORE
from tillhouse.sources import generators
from tillhouse.sources.lake import Lake

NUM_ROWS = 60_000


def assert_mean(values, expected: float, stddev: float) -> None:
    """Assert that the sample mean is within four standard errors of ``expected``."""
    assert abs(np.mean(values) - expected) <= 4 * stddev / math.sqrt(len(values))


def assert_proportion(flags, expected: float) -> None:
    assert_mean(flags, expected, math.sqrt(expected * (1 - expected)))


def assert_uniform(values, upper_bound: float, decimals: int = 2) -> None:
    assert values.between(0, upper_bound).all()
    assert values.equals(values.round(decimals))
    assert_mean(values, upper_bound / 2, upper_bound / math.sqrt(12))


def test_dirty_sales_match_expected_distributions(spark, lake):
    bronze_df = synthetic.bronze_synthetic_sales(
        spark, lake_root=lake.root, rows=NUM_ROWS
    )
    sales = bronze_df.toArrow().sort_by("sale_id").to_pandas()
    row_ids = np.arange(NUM_ROWS)
    assert (sales.sale_id == row_ids).all()
    assert (sales.store_id == row_ids % 12 + 1).all()
    assert (sales.item_id == row_ids % 18_000 + 1).all()
    assert (sales.quantity == row_ids % 20 - 2).all()
    assert sales.sale_ts[10] == utc("2024-01-01") + timedelta(seconds=150)
    assert all(
        email == f"user{n}@example.com"
        for n, email in sales.customer_email.dropna().items()
    )
    assert_uniform(sales.unit_price, 150)
    assert_uniform(sales.discount_pct, 0.3, decimals=3)
    assert_proportion(sales.customer_email.isna(), 0.05)
    assert set(sales.copies) == {1, 2}
    assert_proportion(sales.copies == 2, 0.01)


def test_benchmark_sales_random_columns_are_independent(spark):
    sales = synthetic.synthetic_store_sales(spark, rows=NUM_ROWS).toArrow().to_pandas()
    assert (sales.ss_store_sk == np.arange(NUM_ROWS) % 12).all()
    random_columns = sales.select_dtypes("float")
    for name, upper_bound in zip(
        random_columns, (100, 200, 150, 15_000, 10_000, 5_000), strict=True
    ):
        assert_uniform(random_columns[name], upper_bound)
    assert np.abs(random_columns.corr().to_numpy() - np.eye(6)).max() < 4 / math.sqrt(
        NUM_ROWS
    )


def test_random_orders_are_evenly_spaced_across_dst_transition(spark):
    orders_df = synthetic.synthetic_orders_random(
        spark, rows=NUM_ROWS, seconds_apart=150
    )
    orders = orders_df.toArrow().to_pandas()
    timestamps = (
        utc("2024-01-01") + timedelta(seconds=150 * n) for n in range(NUM_ROWS)
    )
    assert list(orders.order_date) == [f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps]
    assert set(orders.store_id) == set(range(1, 200))
    choices = {
        "region": generators.REGIONS,
        "category": generators.CATEGORIES,
        "qty": range(1, 10),
        "is_promo": (True, False),
    }
    for name, values in choices.items():
        for value in values:
            assert_proportion(orders[name] == value, 1 / len(values))
    assert_mean(np.log(orders.price), 4, 1)
    assert_mean((np.log(orders.price) - 4) ** 2, 1, math.sqrt(2))


@pytest.mark.parametrize(
    "generate",
    [generators.dirty_sales, generators.benchmark_sales, generators.random_orders],
)
def test_generated_rows_are_independent_of_partition_count(
    spark, monkeypatch, generate
):
    single_partition_df = generate(spark, 3000)
    monkeypatch.setattr(generators, "_MAX_ROWS_PER_TASK", 450)
    multi_partition_df = generate(spark, 3000)
    assert (
        multi_partition_df.rdd.getNumPartitions()
        > single_partition_df.rdd.getNumPartitions()
    )
    assert_same_rows(multi_partition_df, single_partition_df)


def test_row_count_defaults_to_input_size(spark, small_dir):
    input_row_count = run_sql(small_dir, "FROM store_sales").num_rows
    assert synthetic.synthetic_store_sales(spark, small_dir).count() == input_row_count
    with pytest.raises(MissingSetting):
        synthetic.synthetic_store_sales(spark)


def test_stores_without_invalid_quantities_have_most_sales_in_load_test(spark, lake):
    """Store IDs and quantities are cyclic, so every fourth store gets only valid quantities."""
    report_df = synthetic.synthetic_medallion_elt(
        spark, lake_root=lake.root, rows=NUM_ROWS
    )
    silver_stats = rows_by_key(report_df, "dataset")["silver/sales"]
    assert silver_stats["row_count"] == pytest.approx(NUM_ROWS * 0.85 * 0.95, rel=0.005)
    mart_rows = Lake(spark, lake.path("load_test")).read(SALES_BY_STORE).collect()
    top_stores = sorted(mart_rows, key=lambda store: store.sales_count)[-3:]
    assert {store.store_name for store in top_stores} == {
        f"Лавка {n}" for n in (4, 8, 12)
    }
    assert all(store.unique_customers == store.sales_count for store in mart_rows)
    assert sum(store.total_revenue for store in mart_rows) == pytest.approx(
        silver_stats["revenue"], abs=0.001
    )
