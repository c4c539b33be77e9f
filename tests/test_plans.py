"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from tests.test_against_sql import EXPECTED_SQL_BY_JOB
from tillhouse.benchmarks.questions import store_paid_totals
from tillhouse.jobs import JOBS
from tillhouse.maintenance.footers import audit_codecs
from tillhouse.marts.estimates import approx_store_customers
from tillhouse.plans import duckdb_sql
from tillhouse.plans.extracts import sales_sample
from tillhouse.plans.gold import gold_first_days, gold_top_stores
from tillhouse.plans.medallion import medallion_elt
from tillhouse.plans.silver import build_silver
from tillhouse.session import get_shuffle_partitions, temporary_settings
from tillhouse.sources.inputs import read_input, read_sales_and_stores
from tillhouse.streaming.voids import SEEN_DELETES, SEEN_SALES, find_quick_voids


def shuffle_keys(plan: str) -> list[set[str]]:
    """Return the partitioning columns of each hash shuffle in the plan."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", plan)
    return [set(re.findall(r"(\w+)#", arguments)) for arguments in shuffles]


def test_silver_pushes_down_filters_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(build_silver(*read_sales_and_stores(spark, small_dir)))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert "GreaterThan(quantity,0), GreaterThan(unit_price,0.0)" in pushed_filters
    assert "IsNotNull(customer_email)" in pushed_filters
    assert ["sale_id" in keys for keys in shuffle_keys(plan)] == [True]
    assert "SortAggregate" not in plan
    assert "received_ts" not in plan


def test_dimension_above_broadcast_threshold_uses_shuffle_join(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    silver_df = build_silver(*read_sales_and_stores(session, small_dir))
    assert "Broadcast" not in get_physical_plan(silver_df)
    assert_same_rows(silver_df, run_sql(small_dir, duckdb_sql.SILVER_SALES))


def test_store_mart_preaggregates_by_store_and_customer(spark, small_dir):
    keys = shuffle_keys(get_physical_plan(gold_top_stores(spark, small_dir)))
    assert keys.index({"outlet_id", "customer_email"}) < keys.index({"outlet_id"})


def test_daily_mart_does_not_shuffle_string_columns(spark, small_dir):
    plan = get_physical_plan(gold_first_days(spark, small_dir))
    assert shuffle_keys(plan) == [{"sale_id"}, {"sale_date"}]
    assert not re.search(r"\) Exchange\nInput.*customer_email", plan)


def test_lake_marts_read_silver_without_shuffling_by_sale_id(spark, awkward_dir, lake):
    medallion_elt(spark, awkward_dir, lake.root)
    for job_name in (
        "gold_top_stores",
        "top_items_per_store",
        "cohort_retention",
        "discount_response",
    ):
        mart_df = JOBS[job_name](spark, lake.root)
        assert "sale_id" not in get_physical_plan(mart_df)
        assert_same_rows(mart_df, run_sql(awkward_dir, EXPECTED_SQL_BY_JOB[job_name]))


@pytest.mark.parametrize(
    ("threshold", "join_comes_first"), [("10m", True), ("1", False)]
)
def test_deduplication_precedes_shuffle_join(
    spark, small_dir, threshold, join_comes_first
):
    sales_df = read_input(spark, small_dir, "raw_sales").to(SEEN_SALES.schema)
    deletes_df = read_input(spark, small_dir, "sale_corrections").to(
        SEEN_DELETES.schema
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan_details = get_physical_plan(
            find_quick_voids(sales_df, deletes_df)
        ).partition("\n(1) ")[2]
    assert (
        plan_details.index("LeftSemi") < plan_details.index("partial_first(store_id")
    ) == join_comes_first


def test_hll_sketches_avoid_shuffling_sales(spark, small_dir):
    plan = get_physical_plan(approx_store_customers(spark, small_dir))
    assert "sale_id" not in plan
    assert "partial_hll_sketch_agg" in plan


def test_benchmark_query_prunes_scan_to_two_columns(spark, small_dir):
    plan = get_physical_plan(store_paid_totals(spark, small_dir))
    assert "ReadSchema: struct<ss_store_sk:bigint,ss_net_paid:double>" in plan


def test_codec_audit_scans_only_file_metadata(spark, small_dir):
    plan = get_physical_plan(audit_codecs(spark, small_dir))
    assert "ReadSchema: struct<path:string,length:bigint>" in plan


@pytest.mark.parametrize("operator", ["Exchange", "Sort"])
def test_sampling_does_not_shuffle_or_sort(spark, small_dir, operator):
    assert operator not in get_physical_plan(sales_sample(spark, small_dir))


def test_itemset_mining_uses_all_shuffle_partitions(spark, medium_dir):
    itemsets_df = JOBS["frequent_itemsets"](spark, medium_dir)
    assert itemsets_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)
