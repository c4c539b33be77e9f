"""Tests that every job expressible in SQL matches its DuckDB reference query."""

import re

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from tillhouse.benchmarks import duckdb_sql as benchmarks
from tillhouse.jobs import JOBS
from tillhouse.maintenance import duckdb_sql as maintenance
from tillhouse.marts import duckdb_sql as marts
from tillhouse.models import duckdb_sql as models
from tillhouse.plans import duckdb_sql as plans
from tillhouse.quality import duckdb_sql as quality
from tillhouse.streaming import duckdb_sql as streaming

EXPECTED_SQL_BY_JOB = {
    "bronze_landing": plans.BRONZE_SALES,
    "silver_sales": plans.SILVER_SALES,
    "silver_rejects": plans.REJECTED_SALES,
    "silver_orders": plans.SILVER_ORDERS,
    "order_rejects": plans.REJECTED_ORDERS,
    "silver_merge_corrections": plans.CORRECTED_SILVER,
    "correction_impact": plans.CORRECTION_IMPACT,
    "gold_sales_by_store": plans.SALES_BY_STORE,
    "gold_daily_revenue": plans.DAILY_REVENUE,
    "gold_top_stores": plans.TOP_STORES,
    "gold_first_days": plans.FIRST_DAYS,
    "channel_sales_ledger": plans.SALES_LEDGER,
    "orders_csv_exchange": plans.EXCHANGED_ORDERS,
    "synthetic_orders_sequence": plans.SEQUENCE_ORDERS,
    "synthetic_orders_grid": plans.GRID_ORDERS,
    "layer_quality_report": quality.ROW_LOSSES,
    "layer_reconciliation": quality.RECONCILED_LAYERS,
    "ticket_amount_audit": quality.AMOUNT_AUDIT,
    "column_profile": quality.COLUMN_PROFILE,
    "late_arrival_report": quality.ARRIVAL_LAGS,
    "approx_hot_keys": quality.HOT_KEYS,
    "store_paid_totals": benchmarks.PAID_PER_STORE_SQL,
    "category_price_totals": benchmarks.PRICE_PER_CATEGORY_SQL,
    "benchmark_report_csv": benchmarks.TRIAL_SUMMARY_SQL,
    "codec_name_validation": benchmarks.RESOLVED_NAMES_SQL,
    "codec_ranking": benchmarks.CODEC_RANKING_SQL,
    "codec_scorecard": benchmarks.CODEC_SCORECARD_SQL,
    "write_time_model": benchmarks.WRITE_TIME_MODEL_SQL,
    "catalog_inventory": maintenance.CATALOG_TABLES,
    "folder_usage": maintenance.FOLDER_USAGE,
    "table_file_inventory": maintenance.TABLE_INVENTORY,
    "compaction_plan": maintenance.COMPACTION_BATCHES,
    "orphan_file_audit": maintenance.FILE_FINDINGS,
    "revenue_geo_rollup": marts.GEO_ROLLUP,
    "store_monthly_growth": marts.MONTHLY_GROWTH,
    "store_rolling_revenue": marts.ROLLING_REVENUE,
    "store_revenue_anomalies": marts.REVENUE_ANOMALIES,
    "store_profit_mart": marts.STORE_PROFIT,
    "top_items_per_store": marts.TOP_ITEMS,
    "item_abc_classes": marts.ABC_CLASSES,
    "customer_rfm": marts.RFM_SCORES,
    "cohort_retention": marts.COHORT_RETENTION,
    "customer_households": marts.HOUSEHOLDS,
    "promo_category_mart": marts.PROMO_COMPARISON,
    "basket_pairs": marts.BASKET_PAIRS,
    "frequent_itemsets": marts.FREQUENT_ITEMSETS,
    "item_copurchase_rank": marts.COPURCHASE_RANK,
    "discount_response": models.DISCOUNT_REGRESSIONS,
    "stream_bronze_landing": streaming.MONTHLY_BRONZE,
    "stream_silver_sales": plans.SILVER_SALES,
    "stream_daily_revenue": plans.DAILY_REVENUE,
    "stream_sales_by_store": plans.SALES_BY_STORE,
    "stream_customer_visits": streaming.CUSTOMER_VISITS,
    "stream_quality_monitor": streaming.SLIDING_QUALITY,
    "stream_corrections_upsert": streaming.LATEST_SALE_STATES,
    "stream_quick_voids": streaming.QUICK_VOIDS,
}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_duckdb(spark, request, job, folder):
    input_dir = request.getfixturevalue(folder)
    expected = run_sql(input_dir, EXPECTED_SQL_BY_JOB[job])
    result_df = JOBS[job](spark, input_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert expected.num_rows
    assert_same_rows(result_df, expected)
