"""Boundary tests for marts and reports, using small inputs with hand-computed expected results."""

from datetime import date, timedelta

from tests.support import column, make_sale, utc
from tillhouse.benchmarks.history import codec_ranking
from tillhouse.functions.units import MIB
from tillhouse.maintenance.compaction import compaction_plan
from tillhouse.maintenance.inventory import folder_usage, orphan_file_audit
from tillhouse.marts import baskets, customers, households, items, stores

NEW_YEAR = utc("2025-01-01")


def make_sale_on_day(
    sale_id: int, days_after_new_year: int, price: float = 10.0, **overrides
) -> dict:
    sale_ts = NEW_YEAR + timedelta(days=days_after_new_year)
    return make_sale(sale_id, sale_ts=sale_ts, unit_price=price, **overrides)


def make_ticket_lines(*tickets: list[int]) -> list[dict]:
    return [
        {"ss_ticket_number": ticket_number, "ss_item_sk": item_id}
        for ticket_number, item_ids in enumerate(tickets)
        for item_id in item_ids
    ]


def make_table_file(path: str, size_bytes: int) -> dict:
    defaults = {"table_name": "t", "file_format": "ORC", "record_count": 1}
    return defaults | {"file_path": path, "file_size_in_bytes": size_bytes}


def test_rolling_revenue_fills_date_gaps_and_resets_ytd(spark, inputs):
    input_dir = inputs.add(
        raw_sales=[
            make_sale_on_day(1, -1, 0.1),
            make_sale_on_day(2, 0, 0.2),
            make_sale_on_day(3, 6, 4.0),
        ]
    )
    daily_rows = sorted(
        stores.store_rolling_revenue(spark, input_dir).drop("store_id").collect()
    )
    assert len(daily_rows) == 8
    assert daily_rows[-2:] == [
        (date(2025, 1, 6), 0.0, 0.3, 0.3, 0.2),
        (date(2025, 1, 7), 4.0, 4.2, 4.3, 4.2),
    ]


def test_monthly_growth_is_null_after_month_without_sales(spark, inputs):
    input_dir = inputs.add(
        raw_sales=[
            make_sale_on_day(1, -1),
            make_sale_on_day(2, 0, 15.0),
            make_sale_on_day(3, 60),
        ]
    )
    monthly_rows = sorted(stores.store_monthly_growth(spark, input_dir).collect())
    assert [row.growth for row in monthly_rows] == [None, 0.5, None]


def test_revenue_exactly_at_threshold_is_not_an_anomaly(spark, inputs):
    revenues = [100.0] * 4 + [99.0, 101.0] * 4 + [105.0, 94.99]
    input_dir = inputs.add(
        raw_sales=[
            make_sale_on_day(day, day, price) for day, price in enumerate(revenues)
        ]
    )
    anomalies = stores.store_revenue_anomalies(spark, input_dir).collect()
    assert anomalies == [(1, date(2025, 1, 14), 94.99, 100.0, 1.0, -5.01)]


def test_abc_class_changes_when_preceding_revenue_share_equals_cutoff(spark, inputs):
    sales = [
        make_sale_on_day(n, 0, price, item_id=n)
        for n, price in enumerate([0.4, 0.4, 0.15, 0.05])
    ]
    classes_df = items.item_abc_classes(spark, inputs.add(raw_sales=sales))
    ranked_items = sorted(
        classes_df.select("position", "item_id", "abc_class").collect()
    )
    assert ranked_items == [(1, 0, "A"), (2, 1, "A"), (3, 2, "B"), (4, 3, "C")]


def test_tied_customers_get_equal_rfm_scores(spark, inputs):
    prices = [1.0, 1.0, 1.0, 2.0, 3.0]
    sales = [
        make_sale_on_day(n, -n, price, customer_email=f"c{n}")
        for n, price in enumerate(prices)
    ]
    scores = sorted(
        customers.customer_rfm(spark, inputs.add(raw_sales=sales)).collect()
    )
    assert [row[-3:] for row in scores] == [
        (5, 1, 1),
        (4, 1, 1),
        (3, 1, 1),
        (2, 1, 4),
        (1, 1, 5),
    ]


def test_households_ignore_addresses_shared_by_more_than_twenty_customers(
    spark, inputs
):
    edges = [(customer, 1) for customer in range(20)] + [(19, 3), (50, 3)]
    edges += [(customer, 2) for customer in range(50, 71)]
    lines = [
        {
            "ss_ticket_number": ticket_number,
            "ss_item_sk": 1,
            "ss_customer_sk": customer,
            "ss_addr_sk": address,
        }
        for ticket_number, (customer, address) in enumerate(edges)
    ]
    actual = households.customer_households(
        spark, inputs.add(store_sales=lines)
    ).collect()
    shared_household = [(customer, 0, 21, 2) for customer in [*range(20), 50]]
    assert sorted(actual) == shared_household + [
        (customer, customer, 1, 0) for customer in range(51, 71)
    ]


def test_single_item_baskets_count_towards_lift_and_support(spark, inputs):
    input_dir = inputs.add(
        store_sales=make_ticket_lines(
            *[[9, 10, 11]] * 4, [9, 10], [9], [9], [9], [1], [2]
        )
    )
    assert (9, 10, 5, 8, 5, 0.625, 1.25) in baskets.basket_pairs(
        spark, input_dir
    ).collect()
    assert baskets.frequent_itemsets(spark, input_dir).collect() == [
        ("9,10", 2, 5, 0.5)
    ]
    lower_support_df = baskets.frequent_itemsets(spark, input_dir, min_baskets=4)
    assert column(lower_support_df, "itemset") == ["10,11", "9,10", "9,10,11", "9,11"]


def test_codec_ranking_uses_latest_completed_trial(spark, inputs):
    log_entries = [
        ("UNCOMPRESSED", 201, 1.0),
        ("gzip", 1, 1.0),
        (" ZLIB", 200, 1.0),
        ("gzip", 5, None),
    ]
    trials = [
        {"trial_id": n, "run_id": 1, "file_format": "orc"}
        | {"codec": codec, "size_bytes": size, "write_s": seconds}
        for n, (codec, size, seconds) in enumerate(log_entries)
    ]
    assert sorted(codec_ranking(spark, inputs.add(bench_trials=trials)).collect()) == [
        (1, "orc", "gzip", 200, 1.0, 1.01, 1, 1),
        (1, "orc", "none", 201, 1.0, 1.0, 2, 1),
    ]


def test_compaction_plan_closes_batch_at_128_mib_and_skips_single_file_batches(
    spark, inputs
):
    sizes_mib = [30, 30, 32, 30, 30, 8, 1]
    files = [
        make_table_file(f"s3://shop/t/{n}", size * MIB)
        for n, size in enumerate(sizes_mib)
    ]
    plan = compaction_plan(spark, inputs.add(table_files=files * 2)).collect()
    assert plan == [
        ("t", "s3://shop/t/", 0, 5, 128 * MIB, "s3://shop/t/0", "s3://shop/t/5")
    ]


def test_audit_reconciles_bucket_with_catalog_and_usage_rolls_up_by_folder(
    spark, inputs
):
    age_hours_by_key = {
        "tables/a.orc": 0,
        "tables/b.orc": 72,
        "tables/t/c.orc": 73,
        "d.orc": 99,
    }
    objects = [
        {
            "object_key": key,
            "size_bytes": 5,
            "modified_ts": NEW_YEAR - timedelta(hours=hours),
        }
        for key, hours in age_hours_by_key.items()
    ]
    files = [
        make_table_file("s3a://shop/tables/a.orc", 6),
        make_table_file("s3://shop/tables/A.orc", 5),
    ]
    input_dir = inputs.add(lake_objects=objects, table_files=files)
    assert sorted(orphan_file_audit(spark, input_dir).collect()) == [
        ("tables/A.orc", "missing", None, 5, 1),
        ("tables/a.orc", "size_mismatch", 5, 6, 1),
        ("tables/t/c.orc", "orphan", 5, None, 0),
    ]
    usage_df = folder_usage(spark, input_dir).select("folder", "depth", "size_bytes")
    assert sorted(usage_df.collect()) == [
        ("", 0, 20),
        ("tables/", 1, 15),
        ("tables/t/", 2, 5),
    ]
