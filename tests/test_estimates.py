"""Tests that sketch and sample estimates stay within their stated error bounds."""

import bisect
import math
from collections import Counter

import pytest

from tests.support import assert_same_rows, rows_by_key, records, run_sql, make_sale
from tillhouse.marts import duckdb_sql, estimates
from tillhouse.plans.extracts import sales_sample
from tillhouse.quality.arrivals import approx_hot_keys
from tillhouse.quality.duckdb_sql import HOT_KEYS, KEY_COUNTS


@pytest.fixture(params=["large_dir", "awkward_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def close_to(expected: int):
    return pytest.approx(expected, rel=0.03, abs=1)


def test_distinct_customers_and_items_per_store(spark, input_dir):
    key_cols = ("region", "city", "store_name")
    estimated = rows_by_key(
        estimates.approx_store_customers(spark, input_dir), *key_cols
    )
    exact = rows_by_key(run_sql(input_dir, duckdb_sql.DISTINCT_PER_STORE), *key_cols)
    assert estimated.keys() == exact.keys()
    for store, row in estimated.items():
        assert row["approx_customers"] == close_to(exact[store]["customers"])
        assert row["approx_items"] == close_to(exact[store]["items"])


def test_merged_sketches_count_each_customer_once(spark, input_dir, lake):
    key_cols = ("scope", "region", "month_start")
    estimated = rows_by_key(
        estimates.approx_customer_rollup(spark, input_dir, lake.root), *key_cols
    )
    exact = rows_by_key(run_sql(input_dir, duckdb_sql.CUSTOMER_CUBE), *key_cols)
    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        assert row["store_days"] == exact[group_key]["store_days"]
        assert row["approx_customers"] == close_to(exact[group_key]["customers"])
    sketches_df = lake.read(estimates.CUSTOMER_SKETCHES)
    assert sketches_df.count() == exact["total", None, None]["store_days"]


def test_sketches_count_blank_email_as_customer(spark, inputs):
    input_path = inputs.add(raw_sales=[make_sale(1, customer_email=" ", item_id=None)])
    (store,) = estimates.approx_store_customers(spark, input_path).collect()
    assert (store.approx_customers, store.approx_items) == (1, 0)


def test_quantiles_are_order_values_within_rank_tolerance(spark, input_dir):
    estimated = rows_by_key(
        estimates.approx_order_value_quantiles(spark, input_dir), "store_id"
    )
    exact = rows_by_key(run_sql(input_dir, duckdb_sql.SORTED_ORDER_VALUES), "store_id")
    assert estimated.keys() == exact.keys()
    for store, row in estimated.items():
        values = exact[store]["nets"]
        assert row["sale_count"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = values.index(row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 1 + len(values) / 1000
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_size(spark, large_dir):
    estimated = rows_by_key(approx_hot_keys(spark, large_dir), "key_name", "key_value")
    exact = rows_by_key(run_sql(large_dir, KEY_COUNTS), "key_name", "key_value")
    assert (
        estimated.keys()
        >= rows_by_key(run_sql(large_dir, HOT_KEYS), "key_name", "key_value").keys()
    )
    for key, row in estimated.items():
        assert (
            0
            <= row["approx_rows"] - exact[key]["approx_rows"]
            <= row["total_rows"] / 3000
        )


def test_sampled_revenue_is_within_four_standard_errors(spark, large_dir):
    estimated = rows_by_key(
        estimates.sampled_revenue_estimate(spark, large_dir), "region"
    )
    exact = rows_by_key(run_sql(large_dir, duckdb_sql.REGION_REVENUE), "region")
    assert estimated.keys() == exact.keys()
    for region, row in estimated.items():
        assert (
            abs(row["revenue_estimate"] - exact[region]["revenue"])
            <= 4 * row["standard_error"]
        )


def test_full_sample_gives_exact_revenue(spark, awkward_dir):
    estimated_df = estimates.sampled_revenue_estimate(spark, awkward_dir, fraction=1.0)
    exact = records(run_sql(awkward_dir, duckdb_sql.REGION_REVENUE))
    assert set(estimated_df.collect()) == {(*region.values(), 0.0) for region in exact}


def test_sample_is_input_subset_independent_of_file_splits(spark, large_dir):
    sample = sales_sample(spark, large_dir).toArrow()
    source = run_sql(large_dir, "FROM raw_sales")
    assert abs(len(sample) - len(source) / 100) < 0.4 * math.sqrt(len(source))
    assert Counter(sample["sale_id"].to_pylist()) <= Counter(
        source["sale_id"].to_pylist()
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert_same_rows(sales_sample(small_split_session, large_dir), sample)


def test_duplicate_sales_are_sampled_independently(spark, inputs):
    sample_df = sales_sample(spark, inputs.add(raw_sales=[make_sale(1)] * 10_000))
    assert 60 < sample_df.count() < 140
