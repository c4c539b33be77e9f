"""Exact top-k maximum inner product search, using one ball tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task
searches one shard for one block. Each query first searches a single initial shard. The k-th score
found there becomes the pruning threshold for all other shards, which visit only the tree nodes that
could beat it and return only the rows that do.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import group_and_position_indices
from tillhouse.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKAccumulator
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.sources.workspace import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint, place bigint"


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component.cast("double")) < math.inf, lit(False))

    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(forall(vector, is_finite), quantized)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[group_and_position_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_tiles(
    vectors: DataFrame, queries: DataFrame, k: int, leaf_size: int
) -> DataFrame:
    """Cogroup vectors and queries by ``shard`` and ``block``, and run a top-k search per group."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        top_k = TopKAccumulator(
            k, block["bar_score"].to_numpy(), block["bar_id"].to_numpy()
        )
        if len(shard) and len(block):
            vecs = shard["vector"].combine_chunks()
            query_vecs = block["query"].combine_chunks()
            dim = max(
                array.value_lengths().to_numpy().max() for array in (vecs, query_vecs)
            )
            tree = BallTree(
                shard["vec_id"].to_numpy(), _to_matrix(vecs, dim), leaf_size
            )
            tree.search(query_ids, _to_matrix(query_vecs, dim), top_k)
        query_idx, rank_idx = hits = np.nonzero(top_k.scores != NO_SCORE)
        columns = [
            query_ids[query_idx],
            top_k.ids[hits],
            top_k.scores[hits],
            rank_idx + 1,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "place"])

    tiles = vectors.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    return tiles.applyInArrow(search_tile, _MATCH_SCHEMA)


def _deduplicate_by_id(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    typed = df.select(df[0].cast("long"), df[1].cast("array<long>"))
    valid = (
        typed.toDF(id_column, vector_column)
        .dropna()
        .filter(forall(vector_column, isnotnull))
    )
    return materialize(
        valid.groupBy(id_column).agg(F.min(vector_column).alias(vector_column))
    )


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The first two columns of both inputs must be an id and an integer array; others are ignored. A
    query never matches the vector with its own id, and ties go to the smaller id. Rows with a null
    id, vector or component are dropped, duplicate ids keep only their minimum vector, and shorter
    vectors are zero-padded. Scores that would overflow 64 bits raise an error.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise InvalidArgument(
            "k and the sizes of shards, blocks and leaves must be positive"
        )
    unique_vectors = _deduplicate_by_id(vectors, "vec_id", "vector")
    unique_queries = _deduplicate_by_id(queries, "query_id", "query")
    num_shards = max(1, math.ceil(unique_vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(unique_queries.count() / block_rows))
    sharded = unique_vectors.withColumn("shard", _hash_bucket(num_shards, "vec_id"))
    initial_shard = _hash_bucket(num_shards, "query_id")

    def search_shards(query_df: DataFrame, blocks_per_shard: int) -> DataFrame:
        blocks = query_df.withColumn(
            "block", _hash_bucket(blocks_per_shard, "query_id", "shard")
        )
        return _search_tiles(
            sharded.withColumn("block", _explode_buckets(blocks_per_shard)),
            blocks,
            k,
            leaf_size,
        )

    no_threshold = {"bar_score": int(NO_SCORE), "bar_id": int(NO_ID)}
    unbounded = unique_queries.withColumns(
        {name: lit(value) for name, value in no_threshold.items()}
    )
    matches = search_shards(
        unbounded.withColumn("shard", initial_shard), math.ceil(num_blocks / num_shards)
    )
    if num_shards > 1:
        initial_matches = materialize(matches)
        thresholds = initial_matches.filter(col("place") == k).select(
            "query_id", col("score").alias("bar_score"), col("vec_id").alias("bar_id")
        )
        bounded = unique_queries.join(thresholds, "query_id", "left").fillna(
            no_threshold
        )
        replicated = bounded.withColumn("shard", _explode_buckets(num_shards)).filter(
            col("shard") != initial_shard
        )
        matches = initial_matches.union(search_shards(replicated, num_blocks))
    top_matches = top_n_per_group(
        matches, k, ["query_id"], [desc("score"), asc("vec_id")]
    )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )
