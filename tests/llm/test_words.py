"""Tests that array helpers match plain Python and salted group operations match unsalted joins."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tillhouse.llm.arrays import HashIndex, slices_within_budget
from tillhouse.llm.groups import with_group_minimum, join_lookup
from tillhouse.llm.words import (
    NON_ALPHANUMERIC_TABLE,
    WordSpans,
    tokenize_prose,
    split_words,
)
from tillhouse.session import get_shuffle_partitions, temporary_settings


def to_word_lists(words: WordSpans) -> list[list[bytes]]:
    tokens = [words.content[start:end] for start, end in zip(words.starts, words.ends)]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb1é _\x00\n", max_size=40), max_size=5))
def test_split_words_matches_regex_without_hash_collisions(texts):
    encoded = [text.encode() for text in texts] + [
        b"abcdefgh abcdefghi abcdefghj " + b"a" * 99
    ]
    words = split_words(encoded, NON_ALPHANUMERIC_TABLE)
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        for text in encoded
    ]
    assert to_word_lists(words) == to_word_lists(words.single_spaced()) == expected
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_tokenize_prose_lowercases_unicode_and_splits_on_typographic_punctuation():
    words = tokenize_prose(pa.array(["«ÉTÉ»—“Дом”\u00a0x…".encode(), b""]))
    assert to_word_lists(words) == [["été".encode(), "дом".encode(), b"x"], []]


def test_hash_index_finds_only_indexed_keys_at_high_load_factor():
    keys = np.unique(np.random.default_rng(0).integers(1, 2**64, 60_000, np.uint64))
    positions = HashIndex(keys[:30_000]).find(np.append(keys, np.uint64(0)))
    assert positions.tolist() == [*range(30_000), *[-1] * 30_001]
    assert HashIndex(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_oversized_item_gets_its_own_slice():
    spans = slices_within_budget(np.array([2, 3, 9, 0, 0, 5, 1]), 5)
    assert [(span.start, span.stop) for span in spans] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_salting_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn("salt", greatest(col("id"), lit(2990)))
    lookup_df = spark.range(2990, 2995).select(
        col("id").alias("salt"), (-col("id")).alias("name")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, shuffle_join_conf):
        group_min_df = with_group_minimum(skewed_df, "salt", "id", least=col("id"))
        actual = join_lookup(group_min_df, lookup_df, "salt", "id").withColumn(
            "task", spark_partition_id()
        )
        actual = actual.collect()
    assert sorted((row.id, row.least, row.name) for row in actual) == [
        (n, n if n > 2990 else 0, -max(n, 2990) if n < 2995 else None)
        for n in range(3000)
    ]
    assert (
        len({row.task for row in actual if row.least == 0})
        >= get_shuffle_partitions(spark) // 2
    )
