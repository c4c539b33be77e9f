"""Test token counts against SentencePiece, the sampling distribution and lossless decoding."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    random_text,
    create_documents_df,
    edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillhouse.llm import piece_sampling
from tillhouse.llm.piece_sampling import (
    PieceSampler,
    decode_pieces,
    piece_log_probabilities,
    sample_pieces,
)
from tillhouse.llm.pieces import PieceVocabulary, default_model_path
from tillhouse.llm.queries import document_token_counts, sampled_segmentations
from tillhouse.llm.token_counts import TokenCounter, count_tokens

FRAGMENTS = st.sampled_from(
    [" ", "  ", "the", "ing", "▁", "\r", "\n", ");", "\0", "<s>", "日本"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return PieceSampler(vocabulary, alpha=0.1)


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_token_counts_match_sentencepiece_on_arbitrary_text(counter, library, texts):
    counts = counter.count([text.encode() for text in texts])
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_merges_only_distinct_unresolved_pre_tokens(counter, monkeypatch):
    merged, original_merge = [], counter._merge
    monkeypatch.setattr(
        counter,
        "_merge",
        lambda pre_tokens: merged.extend(pre_tokens) or original_merge(pre_tokens),
    )
    counter.count([b"the house, the thnderer.", b"a thnderer"])
    assert merged == [b" thnderer"]


def test_sample_document_token_counts_match_sentencepiece(spark, medium_dir, library):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(medium_dir, "documents")}
    counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    result_df = document_token_counts(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == [
        (doc_id, len(texts[doc_id].encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id in sorted(texts)
    ]


def test_counts_tokens_in_edge_case_rows(spark, library):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "n_tokens", "computed"
    )
    assert count_tokens(docs).collect() == [
        (doc_id, text, len(library.encode(text or "")), "theirs")
        for doc_id, text in edge_case_rows()
    ]


def test_segmentations_are_sampled_in_proportion_to_weight(vocabulary, sampler):
    piece_to_id = {
        vocabulary.surfaces[piece_id]: piece_id
        for piece_id in vocabulary.text_ids.tolist()
    }

    def enumerate_segmentations(text: bytes) -> list[tuple]:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
        ]
        segmentations = [
            (piece_to_id[prefix], *rest)
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :])
        ]
        return segmentations if text else [()]

    log_probs = piece_log_probabilities(vocabulary)
    num_samples = 100_000
    paths = enumerate_segmentations(" thé in".encode())
    weights = {path: math.exp(0.1 * log_probs[list(path)].sum()) for path in paths}
    samples = sampler.sample(
        ["thé in".encode()] * num_samples, np.arange(num_samples, dtype=np.uint64)
    )
    observed = Counter(map(tuple, samples.to_pylist()))
    assert observed.keys() == weights.keys() and len(observed) > 15
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 4.5 * math.sqrt(expected)


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_samples_decode_with_sentencepiece_and_are_batch_independent(
    sampler, library, texts
):
    encoded = [text.encode() for text in texts]
    seeds = np.arange(len(texts), dtype=np.uint64)
    batch_samples = sampler.sample(encoded, seeds).to_pylist()
    assert [library.decode(ids) for ids in batch_samples] == texts
    assert batch_samples[1:] == sampler.sample(encoded[1:], seeds[1:]).to_pylist()


def test_long_and_short_pre_token_code_paths_produce_same_samples(sampler, monkeypatch):
    texts = [b"x" * 900 + b" " * 400, "thé information 東京".encode()]
    seeds = np.ones(2, np.uint64)
    samples = []
    for threshold_bytes in (0, 10_000):
        monkeypatch.setattr(piece_sampling, "_LONG_BYTES", threshold_bytes)
        samples.append(sampler.sample(texts, seeds))
    assert samples[0] == samples[1]


def test_edge_case_rows_round_trip(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "piece_ids", "lossless"
    )
    sampled = (
        sample_pieces(docs).withColumn("decoded", decode_pieces("piece_ids")).collect()
    )
    assert [(row.doc_id, row.decoded) for row in sampled] == edge_case_rows()
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in sampled
    )
    assert [row.piece_ids for row in sampled[:2]] == [None, []]


def test_counting_and_sampling_handle_invalid_utf8_and_empty_input(spark, library):
    # Deliberately invalid UTF-8: a lone continuation byte between two letters.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\x80b").cast("string")
    )
    row = count_tokens(sample_pieces(docs.toDF("doc_id", "text"))).first()
    assert row.lossless and row.n_tokens == len(library.encode("a\ufffdb"))
    assert count_tokens(sample_pieces(create_documents_df(spark, []))).isEmpty()


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    docs = create_documents_df(
        spark,
        [
            (doc_id, random_text(0, 50) + " information" * 50)
            for doc_id in (1, 2, 2, None)
        ],
    )

    def collect_samples(df, seed: int) -> set[tuple]:
        return {
            (row.doc_id, *row.piece_ids)
            for row in sample_pieces(df, seed=seed).collect()
        }

    baseline = collect_samples(docs, 0)
    assert len({row[1:] for row in baseline}) == len(baseline) == 3
    assert baseline == collect_samples(docs.repartition(2), 0)
    assert not baseline & collect_samples(docs, 1)


def test_encodes_all_sample_documents(spark, small_dir, library):
    actual = sampled_segmentations(spark, small_dir).collect()
    assert {
        row.doc_id: library.decode(row.piece_ids) for row in actual if row.lossless
    } == {row["doc_id"]: row["text"] for row in stored_rows(small_dir, "documents")}
