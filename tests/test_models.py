"""Test that models outperform simple baselines on held-out data and score the same after reloading."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    assert_same_rows,
    create_input_df,
    rows_by_key,
    make_order,
    records,
    run_sql,
    make_sale,
    utc,
)
from tillhouse.benchmarks.history import write_time_model
from tillhouse.marts.duckdb_sql import CUSTOMER_ACTIVITY
from tillhouse.models import duckdb_sql, promotions, segments
from tillhouse.models.forecast import store_revenue_forecast
from tillhouse.models.recommendations import (
    item_recommendations,
    mine_association_rules,
)
from tillhouse.plans.orders import clean_orders
from tillhouse.sources.reports import create_report_df


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_segments_are_compact_and_reproduced_by_saved_model(
    spark, request, folder, lake
):
    input_dir = request.getfixturevalue(folder)
    result_df = segments.customer_segments(spark, input_dir, lake.root)
    assert_same_rows(result_df.drop("segment"), run_sql(input_dir, CUSTOMER_ACTIVITY))
    customers = result_df.toArrow().to_pandas()
    features = np.log1p(customers[list(segments.FEATURE_COLUMNS)].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert ((features - centroids[customers.segment]) ** 2).sum() < 0.35 * (
        features**2
    ).sum()

    saved_model = PipelineModel.load(lake.path(segments.MODEL_FOLDER))
    assert_same_rows(
        segments.assign_segments(saved_model, result_df.drop("segment")), result_df
    )


def test_segment_count_is_capped_by_distinct_feature_vectors(spark, inputs):
    input_dir = inputs.add(
        raw_sales=[make_sale(1), make_sale(2, customer_email="bo@shop.example")]
    )
    assert [
        row.segment for row in segments.customer_segments(spark, input_dir).collect()
    ] == [0, 0]
    inputs.add(raw_sales=[make_sale(3, customer_email="cy@shop.example", quantity=9)])
    assert {
        row.segment for row in segments.customer_segments(spark, input_dir).collect()
    } == {0, 1}


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_forecast_outperforms_weekday_mean_baseline(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    result_df = store_revenue_forecast(spark, input_dir)
    assert_same_rows(
        result_df.drop("forecast"), run_sql(input_dir, duckdb_sql.FORECAST_BASELINES)
    )
    daily = result_df.toArrow().to_pandas()
    assert (daily.forecast >= 0).all()
    assert ((daily.forecast - daily.actual) ** 2).sum() < (
        (daily.baseline - daily.actual) ** 2
    ).sum()


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark, inputs):
    monday = utc("2024-01-01 12:00")
    sales = [
        make_sale(
            day,
            sale_ts=monday + timedelta(days=day),
            quantity=day % 7 + 1 if day < 28 else 99,
        )
        for day in range(56)
    ]
    short_history_sale = make_sale(100, store_id=3, sale_ts=monday + timedelta(days=1))
    forecasts = store_revenue_forecast(
        spark, inputs.add(raw_sales=[*sales, short_history_sale])
    ).collect()
    assert [(row.store_id, row.actual) for row in forecasts] == [(1, 990.0)] * 28
    assert all(
        row.forecast == pytest.approx(10 * row.sale_date.isoweekday())
        for row in forecasts
    )


def test_promo_classifier_outperforms_baseline_on_holdout_orders(
    spark, medium_dir, lake
):
    result_df = promotions.promo_classifier(spark, medium_dir, lake.root)
    assert_same_rows(
        result_df.drop("promo_probability"),
        run_sql(medium_dir, duckdb_sql.ORDER_SPLITS),
    )
    orders = result_df.toArrow().to_pandas()
    train = orders[orders.split == "train"]
    test = orders[orders.split == "test"]

    def log_loss(probability) -> float:
        return -np.log(np.where(test.is_promo, probability, 1 - probability)).mean()

    assert orders.promo_probability.between(0, 1).all()
    assert log_loss(test.promo_probability) < 0.85 * log_loss(train.is_promo.mean())

    unseen_categories_df = create_input_df(
        spark,
        "store_orders",
        [make_order(1, category=None), make_order(2, category="new")],
    )
    saved_model = PipelineModel.load(lake.path(promotions.MODEL_FOLDER))
    predictions = promotions.score_orders(
        saved_model, clean_orders(unseen_categories_df)
    ).collect()
    assert [0 < row.promo_probability < 1 for row in predictions] == [True, True]


def test_promo_classifier_does_not_train_on_holdout_labels(spark, inputs):
    orders = [
        make_order(n, is_promo=n % 5 == 0, qty=9 if n % 5 == 0 else 1)
        for n in range(50)
    ]
    predictions = promotions.promo_classifier(
        spark, inputs.add(store_orders=orders)
    ).collect()
    assert max(row.promo_probability for row in predictions) < 0.01


def test_discount_regression_requires_discount_variance(spark, inputs):
    sales = [make_sale(n, discount_pct=n / 10, quantity=1 + 2 * n) for n in range(4)]
    sales += [
        make_sale(10 + n, store_id=3, discount_pct=0.1, quantity=1 + n)
        for n in range(7)
    ]
    sales += [
        make_sale(20 + n, store_id=4, discount_pct=n / 10, quantity=3) for n in range(3)
    ]
    rows = promotions.discount_response(spark, inputs.add(raw_sales=sales)).collect()
    fits_by_region = {region: fit for region, *fit in rows}
    assert fits_by_region["Север"] == pytest.approx([4, 1, 20, 1, 5])
    assert fits_by_region["Юг"] == [7, None, None, None, None]
    assert fits_by_region[None] == [3, 3, 0, None, 3]


def test_write_time_model_recovers_exponents_unless_features_are_collinear(
    spark, inputs
):
    trial_specs = [("zstd", 10**n, 7 ** (n * n % 5 + 3)) for n in range(1, 7)]
    trial_specs += [("none", 3**n, 17 * 3**n) for n in range(1, 7)] + [
        ("lz4", 5, 9)
    ] * 4
    trials = [
        {
            "trial_id": n,
            "run_id": 1,
            "file_format": "orc",
            "codec": codec,
            "row_count": row_count,
        }
        | {
            "size_bytes": size_bytes,
            "write_s": math.e * row_count**0.5 * size_bytes**0.25,
        }
        for n, (codec, row_count, size_bytes) in enumerate(trial_specs)
    ]
    models = rows_by_key(
        write_time_model(spark, inputs.add(bench_trials=trials)), "codec"
    )
    fit_columns = ("intercept", "rows_exponent", "bytes_exponent", "rmse")
    assert models.keys() == {"zstd", "none"}
    assert [models["zstd"][name] for name in fit_columns] == pytest.approx(
        [1, 0.5, 0.25, 0], abs=1e-6
    )
    assert [models["none"][name] for name in fit_columns] == [None] * 4


def split_purchases(input_dir: str) -> tuple[dict, dict]:
    """Return each customer's purchased items for the training and holdout periods."""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for row in records(run_sql(input_dir, duckdb_sql.PURCHASES)):
        (holdout_items if row["held_out"] else train_items)[row["customer"]].add(
            row["item"]
        )
    return train_items, holdout_items


def get_validated_recommendations(spark, input_dir: str, train_items: dict) -> dict:
    """Validate each customer's ranked list and return the recommended items by customer."""
    rows_by_customer = defaultdict(list)
    all_items = set().union(*train_items.values())
    for row in sorted(item_recommendations(spark, input_dir).collect()):
        rows_by_customer[row.ss_customer_sk].append(row)
    assert rows_by_customer.keys() <= train_items.keys()
    for customer, items in train_items.items():
        rows, candidate_items = rows_by_customer[customer], all_items - items
        assert [row.position for row in rows] == list(
            range(1, min(10, len(candidate_items)) + 1)
        )
        assert len({row.ss_item_sk for row in rows} & candidate_items) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        customer: {row.ss_item_sk for row in rows}
        for customer, rows in rows_by_customer.items()
    }


def test_recommendations_outperform_best_seller_baseline(spark, large_dir):
    train_items, holdout_items = split_purchases(large_dir)
    recommended = get_validated_recommendations(spark, large_dir, train_items)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    ranked_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    hits = best_seller_hits = 0
    for customer, items in train_items.items():
        best_sellers = islice((item for item in ranked_items if item not in items), 10)
        best_seller_hits += len(holdout_items[customer].intersection(best_sellers))
        hits += len(holdout_items[customer] & recommended[customer])
    assert hits > 1.25 * best_seller_hits


def test_small_catalog_limits_recommendations_to_unpurchased_items(spark, inputs):
    line_items = [
        {
            "ss_ticket_number": n,
            "ss_customer_sk": n,
            "ss_item_sk": item,
            "ss_sold_date_sk": day,
        }
        for n, (day, count) in enumerate([(0, 1), (0, 9), (0, 14), (1, 20), (60, 1)])
        for item in range(count)
    ]
    train_items, _ = split_purchases(inputs.add(store_sales=line_items))
    recommended = get_validated_recommendations(spark, inputs.path, train_items)
    assert {customer: len(items) for customer, items in recommended.items()} == {
        0: 10,
        1: 5,
        2: 0,
    }


def test_association_rules_include_large_overlapping_baskets_without_pair_expansion(
    spark,
):
    small_baskets = [{1, 2}, {1, 2, 3}, {1, 2}, {3, 4}, set(range(30)), {5, 19_999}]
    baskets = small_baskets + [set(range(start, 20_000 + start)) for start in range(3)]
    line_items = (
        {"basket": n, "item": item} for n, items in enumerate(baskets) for item in items
    )
    rules_df = mine_association_rules(
        create_report_df(spark, line_items, "basket long, item long"), 1, 0.03, 10
    )
    expected = {}
    for antecedent, consequent in permutations([*range(40), 19_999], 2):
        weight = sum(
            min(1, 10 / len(items))
            for items in baskets
            if {antecedent, consequent} <= items
        )
        if (
            affinity := weight / (sum(antecedent in items for items in baskets) + 5)
        ) >= 0.03:
            expected[antecedent, consequent] = affinity
    assert {row[:2]: row.affinity for row in rules_df.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_segmentation_distinguishes_one_cent_spend_differences(spark, inputs):
    sales = [
        make_sale(n, customer_email=f"{n}@shop.example", unit_price=10 + n / 100)
        for n in range(3)
    ]
    assignments = segments.customer_segments(
        spark, inputs.add(raw_sales=sales)
    ).collect()
    assert {row.segment for row in assignments} == {0, 1, 2}
