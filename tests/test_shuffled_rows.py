"""Test that incremental loads and corrections shuffle only new or changed rows."""

import pytest
from pyspark.sql.functions import broadcast, col, concat, concat_ws, lit, sha2

from tests.support import STORES, make_correction, create_input_df, make_sale
from tillhouse.operators import keys
from tillhouse.plans.corrections import merge_corrections
from tillhouse.plans.incremental import append_new_sales
from tillhouse.plans.silver import SILVER_SALES
from tillhouse.session import temporary_settings
from tillhouse.sources.partitioned import PartitionedTable

SALES, EMAIL_BYTES = 4_000, 1_024
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def measure_shuffle_bytes(spark, action) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with temporary_settings(spark, NO_BROADCAST_CONF):
        action()
    return get_total_shuffle_bytes() - bytes_before


def test_load_shuffles_each_sale_once_and_merge_shuffles_minimal_data(spark, lake):
    silver, stores_df = PartitionedTable(lake, SILVER_SALES), create_input_df(
        spark, "stores", STORES
    )
    seed_df, stores_df = create_input_df(spark, "raw_sales", [make_sale(0)]), broadcast(
        stores_df
    )
    # Use long synthetic email values with enough entropy to resist compression.
    email_col = concat(*(sha2(concat_ws("-", "id", lit(n)), 512) for n in range(8)))
    numbered_df = spark.range(1, SALES + 1).crossJoin(broadcast(seed_df))
    raw_df = numbered_df.withColumns(
        {"sale_id": col("id"), "customer_email": email_col}
    ).drop("id")
    corrections_df = create_input_df(
        spark,
        "sale_corrections",
        [make_correction(1, 1), make_correction(2, SALES, "delete")],
    )
    append_new_sales(silver, seed_df, stores_df)

    load_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: append_new_sales(silver, raw_df, stores_df)
    )
    merge_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_corrections(silver, corrections_df, stores_df)
    )
    assert 0 < load_shuffle_bytes < 1.5 * SALES * EMAIL_BYTES
    assert merge_shuffle_bytes < 0.1 * SALES * EMAIL_BYTES
    assert silver.read().count() == SALES


def test_results_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 0)
    silver = PartitionedTable(lake, SILVER_SALES)
    stores_df = create_input_df(spark, "stores", STORES)
    for sale_ids in ([1, 2], [2, 3, 3, 4]):
        append_new_sales(
            silver,
            create_input_df(spark, "raw_sales", [make_sale(n) for n in sale_ids]),
            stores_df,
        )
    corrections = [make_correction(1, 1, "delete"), make_correction(2, 4, quantity=7)]
    merge_corrections(
        silver, create_input_df(spark, "sale_corrections", corrections), stores_df
    )
    assert sorted(silver.read().select("sale_id", "quantity").collect()) == [
        (2, 1),
        (3, 1),
        (4, 7),
    ]


def test_split_by_keys_matches_null_keys(spark):
    df = spark.sql("VALUES (1), (2), (NULL), (NULL)").toDF("id")
    unmatched_df, matched_df = keys.split_by_keys(df, df.filter("id = 2 OR id IS NULL"))
    assert (unmatched_df.collect(), matched_df.count()) == ([(1,)], 3)
