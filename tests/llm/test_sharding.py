"""Test that shards are balanced, shuffled, complete and independent of the input layout."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyarrow import parquet

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import rows_by_key
from tillhouse.errors import InvalidArgument
from tillhouse.llm.queries import sharded_documents
from tillhouse.llm.sharding import FeistelPermutation, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-5)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)
    with pytest.raises(InvalidArgument):
        permutation.forward(np.array([size]))


def test_different_seeds_produce_uncorrelated_permutations_on_large_domain():
    indices = np.arange(5000)
    orderings = [FeistelPermutation(10**12, seed).forward(indices) for seed in (0, 1)]
    assert np.abs(np.corrcoef([indices, *orderings]) - np.eye(3)).max() < 0.05


def test_sample_documents_are_split_into_forty_balanced_shards(spark, small_dir):
    rows_by_id = rows_by_key(sharded_documents(spark, small_dir), "doc_id")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored_rows(small_dir, "documents")
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows_by_id.items()
    } == {doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()}
    positions = [
        rows_by_id[doc_id]["slot"] * 40 + rows_by_id[doc_id]["shard"]
        for doc_id in sorted(texts)
    ]
    assert positions == list(
        FeistelPermutation(len(texts)).forward(np.arange(len(texts)))
    )


def test_sharding_of_edge_case_and_duplicate_rows_is_order_independent(spark, tmp_path):
    rows = edge_case_rows() + [(7, "same")] * 30 + [(7, "other"), (None, None)]

    def write_and_collect(
        dir_name: str, input_rows: list, num_partitions: int
    ) -> Counter:
        docs = with_conflicting_columns(
            create_documents_df(spark, input_rows),
            "shard",
            "slot",
            "place",
            "origin",
            "a.b",
        )
        sharded_df = write_shards(
            docs.repartition(num_partitions), str(tmp_path / dir_name), 4, seed=3
        )
        assert {"place", "origin"} < set(sharded_df.columns)
        return Counter(sharded_df.select("doc_id", "text", "shard", "slot").collect())

    assignments = write_and_collect("one", rows, 1)
    assert assignments == write_and_collect("other", rows[::-1], 5)
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert sorted(row.slot * 4 + row.shard for row in assignments) == list(
        range(len(rows))
    )
    files = sorted((tmp_path / "one" / "shard=1").glob("*.parquet"))
    slots = [
        slot for file in files for slot in parquet.read_table(file)["slot"].to_pylist()
    ]
    assert slots == list(range(len(rows[1::4])))


def test_empty_input_produces_no_shards_and_non_empty_output_dir_is_rejected(
    spark, tmp_path
):
    assert write_shards(create_documents_df(spark, []), str(tmp_path), 4).isEmpty()
    with pytest.raises(InvalidArgument, match="not empty"):
        write_shards(create_documents_df(spark, []), str(tmp_path), 4)
