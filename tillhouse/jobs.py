"""Registry of CLI jobs, grouped by area. Each job is invoked by its function name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.benchmarks import advice, files, history, questions, sorting
from tillhouse.benchmarks import tables as table_benchmarks
from tillhouse.maintenance import (
    compaction,
    footers,
    inventory,
    migration,
    publishing,
    retention,
    tables,
    tiering,
)
from tillhouse.marts import (
    baskets,
    customers,
    estimates,
    households,
    items,
    promotions,
    stores,
)
from tillhouse.models import forecast, recommendations, segments
from tillhouse.models import promotions as promotion_models
from tillhouse.plans import (
    bronze,
    corrections,
    daily_update,
    extracts,
    gold,
    incremental,
    medallion,
    orders,
    silver,
    synthetic,
)
from tillhouse.quality import arrivals, layers, tickets
from tillhouse.streaming import corrections as live_corrections
from tillhouse.streaming import layers as live_layers
from tillhouse.streaming import monitor, visits, voids

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Layers": (
        medallion.medallion_elt,
        medallion.resume_elt,
        bronze.bronze_landing,
        silver.silver_sales,
        silver.silver_rejects,
        orders.silver_orders,
        orders.order_rejects,
        gold.gold_sales_by_store,
        gold.gold_daily_revenue,
        gold.gold_top_stores,
        gold.gold_first_days,
    ),
    "Incremental loads": (
        daily_update.update_lake,
        incremental.land_delivery,
        incremental.load_silver_deliveries,
        incremental.backfill_silver_month,
        incremental.refresh_daily_revenue,
        corrections.correction_impact,
        corrections.silver_merge_corrections,
    ),
    "Streams": (
        live_layers.stream_bronze_landing,
        live_layers.stream_silver_sales,
        live_layers.stream_daily_revenue,
        live_layers.stream_sales_by_store,
        visits.stream_customer_visits,
        monitor.stream_quality_monitor,
        live_corrections.stream_corrections_upsert,
        voids.stream_quick_voids,
    ),
    "Quality": (
        layers.layer_quality_report,
        layers.layer_reconciliation,
        tickets.ticket_amount_audit,
        tickets.column_profile,
        arrivals.late_arrival_report,
        arrivals.approx_hot_keys,
    ),
    "Extracts": (
        extracts.channel_sales_ledger,
        extracts.sales_sample,
        extracts.orders_csv_exchange,
    ),
    "Generated data": (
        synthetic.synthetic_medallion_elt,
        synthetic.bronze_synthetic_sales,
        synthetic.synthetic_store_sales,
        synthetic.synthetic_orders_random,
        synthetic.synthetic_orders_sequence,
        synthetic.synthetic_orders_grid,
    ),
    "Storage benchmarks": (
        files.format_codec_benchmark,
        files.parquet_compression_study,
        files.format_read_write_benchmark,
        files.codec_level_sweep,
        sorting.sort_order_study,
        table_benchmarks.lake_table_load,
        table_benchmarks.lake_table_codec_matrix,
        questions.store_paid_totals,
        questions.category_price_totals,
        advice.codec_advisor,
        advice.sampled_size_estimate,
        history.benchmark_report_csv,
        history.codec_name_validation,
        history.codec_ranking,
        history.codec_scorecard,
        history.write_time_model,
    ),
    "Upkeep": (
        tables.catalog_inventory,
        tables.describe_catalog,
        tables.query_inputs,
        tables.orders_table_lifecycle,
        tables.set_table_codec,
        tables.lake_default_codec,
        publishing.publish_to_lake,
        publishing.publish_orders,
        publishing.publish_folder,
        publishing.list_publications,
        publishing.publication_objects,
        publishing.withdraw_publication,
        inventory.folder_usage,
        inventory.table_file_inventory,
        inventory.orphan_file_audit,
        compaction.compaction_plan,
        compaction.compact_bronze,
        compaction.compact_dataset,
        retention.vacuum_plan,
        footers.audit_codecs,
        footers.column_sizes,
        footers.column_storage_profile,
        migration.format_migration,
        tiering.storage_tiering,
    ),
    "Marts": (
        stores.revenue_geo_rollup,
        stores.store_monthly_growth,
        stores.store_rolling_revenue,
        stores.store_revenue_anomalies,
        stores.store_profit_mart,
        items.top_items_per_store,
        items.item_abc_classes,
        customers.customer_rfm,
        customers.cohort_retention,
        households.customer_households,
        promotions.promo_category_mart,
        baskets.basket_pairs,
        baskets.frequent_itemsets,
        baskets.item_copurchase_rank,
    ),
    "Estimates": (
        estimates.approx_store_customers,
        estimates.approx_customer_rollup,
        estimates.approx_order_value_quantiles,
        estimates.sampled_revenue_estimate,
    ),
    "Models": (
        segments.customer_segments,
        forecast.store_revenue_forecast,
        promotion_models.promo_classifier,
        promotion_models.discount_response,
        recommendations.item_recommendations,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
