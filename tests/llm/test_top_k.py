"""Tests that top-k search matches brute force and prunes candidates where possible."""

import math

import numpy as np
import pytest

from tests.llm.corpus import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows
from tillhouse.errors import InvalidArgument
from tillhouse.llm import duckdb_sql
from tillhouse.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKAccumulator
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.top_k import quantize, top_inner_products

VECTOR_SCHEMA = "id bigint, components array<bigint>"


def brute_force_top_k(vectors: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        candidates = {n: vector for n, vector in vectors.items() if n != query_id}
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in candidates.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


def search(
    vectors: np.ndarray, num_queries: int, k: int, bar: int = NO_SCORE
) -> tuple[TopKAccumulator, int]:
    ids = np.arange(len(vectors))
    top_k = TopKAccumulator(k, np.full(num_queries, bar), np.full(num_queries, NO_ID))
    return top_k, BallTree(ids, vectors, 8).search(
        ids[:num_queries], vectors[:num_queries], top_k
    )


def test_nearest_embeddings_match_duckdb(spark, small_dir):
    expected = run_corpus_sql(small_dir, duckdb_sql.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(nearest_embeddings(spark, small_dir), expected)


@pytest.mark.parametrize("largest", [0, 1, 50, 10**9])
def test_ball_tree_is_exact_with_ties_and_beyond_double_precision(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (1500, 3))
    top_k, num_products = search(vectors, 12, 5)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = brute_force_top_k(
        vectors_by_id, {n: vectors_by_id[n] for n in range(12)}, 5
    )
    assert list(zip(top_k.ids.ravel(), top_k.scores.ravel())) == [
        row[2:] for row in expected
    ]
    assert num_products < 0.2 * 12 * len(vectors)


def test_shared_threshold_prunes_low_scoring_shard():
    top_k, num_products = search(
        np.random.default_rng(0).integers(-9, 9, (800, 4)), 10, 5, bar=999
    )
    assert (top_k.scores == NO_SCORE).all() and num_products <= 10 * 8


def test_search_raises_only_when_scores_overflow_int64():
    assert search(np.array([[2**40, 1], [3, 1]]), 1, 1)[0].scores.tolist() == [
        [3 * 2**40 + 1]
    ]
    with pytest.raises(InvalidArgument, match="64 bits"):
        search(np.full((2, 2), 2**31), 1, 1)


@pytest.mark.parametrize(("count", "k"), [(300, 7), (45, 60)])
def test_matches_brute_force_across_shards_and_blocks(spark, count, k):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (count, 4)).tolist(), -9)
    )
    vectors |= dict.fromkeys(range(0, count - 9, 3), [2, 2, 0, 1]) | {1: [], 2: [3] * 6}
    queries = {n: vector for n, vector in vectors.items() if n < 16}
    ignored_rows = [
        (None, [9, 9]),
        (900, None),
        (901, [9, None]),
        (2, [9] * 6),
        (2, [3] * 6),
    ]
    result_df = top_inner_products(
        with_conflicting_columns(
            table(spark, VECTOR_SCHEMA, [*vectors.items(), *ignored_rows]),
            "shard",
            "vec_id",
        ),
        table(spark, VECTOR_SCHEMA, [*queries.items(), *ignored_rows]),
        k,
        shard_rows=40,
        block_rows=10,
        leaf_size=4,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(vectors, queries, k)


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    single_row_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df, 3).isEmpty()
        and top_inner_products(single_row_df, empty_df, 3).isEmpty()
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = table(
        spark, "v array<float>", [(vector,) for vector in vectors]
    ).select(quantize("v"))
    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1, 63],
        [],
        None,
        None,
        None,
        None,
    ]
