"""Test skew-resistant operators against brute force, lowering thresholds to trigger skew handling."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import rows_by_key, get_physical_plan, records
from tillhouse.operators import baskets, components, ordering, pagerank, quantiles
from tillhouse.operators.comparison import compare_rows
from tillhouse.operators.copies import deduplicate_with_counts
from tillhouse.operators.frequent import find_frequent_values
from tillhouse.session import temporary_settings
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.workspace import materialize


def table(spark, rows, schema: str):
    column_names = [field.split()[0] for field in schema.split(",")]
    return create_report_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def contents() -> list[list[int]]:
    """Return baskets, including several overlapping ones that exceed ``ordinary_size=5``."""
    rng = random.Random(3)
    sizes = [rng.randint(1, 5) for _ in range(60)] + [6, 9, 9, 14, 20, 28]
    items = [*range(-8, 8), *range(58, 70), -(2**63), 2**63 - 1]
    return [sorted(rng.sample(items, size)) for size in sizes] + [
        [77],
        list(range(40, 48)),
    ]


@pytest.fixture
def split(spark, contents, monkeypatch):
    line_items = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    monkeypatch.setattr(baskets, "BLOCK_SIZE", 5)
    return baskets.split_by_size(
        table(spark, line_items, "basket bigint, item bigint"), ordinary_size=5
    )


def test_deduplication_counts_occurrences(spark):
    df = table(
        spark, [(1, None, 2.5)] * 3 + [(2, "b", None)], "id int, name string, x double"
    )
    assert sorted(deduplicate_with_counts(df, "id").collect()) == [
        (1, None, 2.5, 3),
        (2, "b", None, 1),
    ]


def test_tables_are_compared_as_multisets(spark):
    source_df = table(
        spark, [(1, None), (1, None), (2, "a"), (3, "")], "id int, x string"
    )
    target_df = table(
        spark, [(1, None), (2, "a"), (2, "a"), (2, "a"), (3, None)], "id int, x string"
    )
    assert compare_rows(source_df, target_df).first().asDict() == {
        "source_rows": 4,
        "target_rows": 5,
        "distinct_rows": 3,
        "missing_rows": 2,
        "extra_rows": 3,
    }


def test_finds_frequent_values_in_high_cardinality_column(spark):
    id_col = col("id")
    key_col = (
        when(id_col < 101, -1)
        .when(id_col >= 9900, -2)
        .when(id_col % 3 == 0, None)
        .otherwise(id_col)
    )
    df = spark.range(10_000, numPartitions=7).select(key_col.alias("key"))
    assert find_frequent_values(df, one_in=100).collect() == [
        ("key", "-1", 101, 10_000)
    ]


@pytest.mark.usefixtures("many_ranges")
def test_prefix_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), n, rng.randrange(9))
        for n in range(900)
    ]
    expected, running_totals = {}, Counter()
    for group, position, weight in rows:
        expected[position] = running_totals[group]
        running_totals[group] += weight
    weighted_df = table(spark, rows, "name string, position int, weight int")
    result_df = ordering.with_exclusive_prefix_sums(
        weighted_df, ["name"], [asc("position")], before=col("weight")
    )
    assert dict(result_df.select("position", "before").collect()) == expected


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("name", col("id") % 2)
    top_df = ordering.top_n_per_group(df, 2, ["name"], [desc("id")])
    assert sorted(top_df.select("id", "position").collect()) == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_quantile_search_handles_ties_and_outliers(spark):
    rng = random.Random(2)
    groups = {
        "long tail": [int(rng.lognormvariate(8, 4)) - 500 for _ in range(700)],
        "mostly tied": [5] * 400 + [rng.randrange(10) for _ in range(99)],
        "constant": [7] * 100,
        None: [3],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"low": 1, "middle": 50, "high": 95, "last": 100}
    ranks = {
        name: quantiles.nearest_rank(pct, 100) for name, pct in percentiles.items()
    }
    values_df = table(spark, [*rows, ("empty", None)], "name string, x bigint")
    result_df = quantiles.select_order_statistics(
        values_df, ["name"], "x", ranks, sort_limit=20, buckets=64
    )
    assert {
        name: quantile_values for name, *quantile_values in result_df.collect()
    } == {
        name: [
            sorted(group)[math.ceil(len(group) * pct / 100) - 1]
            for pct in percentiles.values()
        ]
        for name, group in groups.items()
    }


def test_medians_of_odd_and_even_counts(spark):
    groups = {1: [0.5], 2: [1.0, 4.0], 3: [9.0, -1.0, 2.5], 4: [1.0, 1.0, 2.0, 8.0]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = quantiles.compute_medians(
        table(spark, rows, "name int, x double"), ["name"], "x"
    )
    assert dict(result_df.collect()) == {
        name: statistics.median(groups[name]) for name in groups
    }


@pytest.mark.parametrize("hub_edges", [2, 1000])
def test_connected_components_handles_long_chain_hub_and_cycle(spark, hub_edges):
    chain = random.Random(4).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(10, 60)),
        (-1, 1),
        (1, 2),
        (2, -1),
    ]
    expected = dict.fromkeys(range(101, 400), 100) | dict.fromkeys(range(11, 60), 10)
    edges_df = table(spark, [*edges, (7, 7), (None, 8)], "one bigint, other bigint")
    result_df = components.connected_components(edges_df, hub_edges=hub_edges)
    assert sorted(result_df.collect()) == sorted((expected | {1: -1, 2: -1}).items())


@pytest.mark.parametrize(("end", "other"), [("node", "root"), ("root", "node")])
def test_hub_edge_join_is_distributed_across_partitions(spark, many_ranges, end, other):
    star_edges_df = spark.range(1, 4001).select(
        (col("id") * 0).alias(end),
        col("id").alias(other),
        xxhash64("id").alias("edge_hash"),
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = components._with_min_neighbour(
            star_edges_df, end, components._find_hubs(star_edges_df, 100)
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id(), "lowest").collect()
        )
    assert (
        partition_sizes.total() == 4000 and max(partition_sizes.values()) < 4000 * 0.6
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pairs_are_exact_when_baskets_are_split_by_size(
    split, contents, at_least
):
    pair_counts = Counter(pair for items in contents for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    ]
    assert sorted(baskets.find_frequent_pairs(split, at_least).collect()) == sorted(
        expected
    )


def test_cooccurring_item_counts_are_exact_when_large_baskets_overlap(split, contents):
    pairs = {pair for items in contents for pair in permutations(items, 2)}
    result_df = baskets.count_cooccurring_items(
        split, baskets.count_small_basket_pairs(split)
    )
    assert dict(result_df.collect()) == Counter(item for item, _ in pairs)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_pagerank_with_large_baskets_matches_fully_expanded_graph(
    split, contents, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_ITEMS", broadcast_limit)
    adjacency = defaultdict(Counter)
    for source, target in (
        pair for items in contents for pair in permutations(items, 2)
    ):
        adjacency[source][target] += 1
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        contribs = {item: scores[item] / adjacency[item].total() for item in adjacency}
        scores = {
            item: 0.15 / len(adjacency)
            + 0.85 * sum(contribs[node] * weight for node, weight in neighbours.items())
            for item, neighbours in adjacency.items()
        }
    result_df = pagerank.rank_items(
        split, materialize(baskets.count_small_basket_pairs(split)), 6, 0.85
    )
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_large_basket_avoids_quadratic_pair_expansion(spark):
    large_df = spark.range(100_000).select(lit(0).cast("bigint"), "id")
    small_df = table(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)], "basket bigint, item bigint"
    )
    split = baskets.split_by_size(small_df.union(large_df))
    assert records(baskets.find_frequent_pairs(split, 3)) == [
        {"item_a": 5, "item_b": 6, "together": 3}
    ]
    counts_by_item = rows_by_key(
        baskets.count_cooccurring_items(split, baskets.count_small_basket_pairs(split)),
        "item",
    )
    assert [counts_by_item[item]["partners"] for item in (-1, 4, 5)] == [
        2,
        99_999,
        100_000,
    ]


def test_cooccurring_item_counts_for_two_large_overlapping_baskets(spark):
    first_df, second_df = (
        spark.range(n, n + 12_000).select(lit(n), "id") for n in (0, 2_000)
    )
    split = baskets.split_by_size(first_df.union(second_df).toDF("basket", "item"))
    grouped = baskets.count_cooccurring_items(
        split, baskets.count_small_basket_pairs(split)
    ).groupBy("partners")
    assert dict(grouped.count().collect()) == {11_999: 4_000, 13_999: 10_000}
