"""Test benchmark n-gram matching against brute force, and overlap removal, on synthetic text."""

import re

import numpy as np
import pytest

from tests.llm.corpus import (
    random_text,
    create_documents_df,
    edge_case_rows,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from tillhouse.llm import decontamination, duckdb_sql
from tillhouse.llm.decontamination import decontaminate, find_contamination
from tillhouse.llm.queries import benchmark_overlap
from tillhouse.llm.words import NON_ALPHANUMERIC_TABLE, WordSpans, split_words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[n : n + ngram_size])
            for n in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_sample_overlap_matches_duckdb_without_shuffle(spark, small_dir):
    result_df = benchmark_overlap(spark, small_dir)
    expected = run_corpus_sql(small_dir, duckdb_sql.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 100])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(
    spark, broadcast_bytes
):
    item_words = random_text(7, 20).split()
    items = [
        (10, " ".join(item_words)),
        (9, ", ".join(item_words[5:])),
        (2, "two words"),
        (2, "two words"),
    ]
    items += [
        (None, "ÉTÉ Straße"),
        (3, None),
        (4, "?!"),
        (5, "été"),
        (6, "b c d"),
        (7, "c"),
    ]
    texts = [
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
        "_-".join(item_words[2:19]).upper(),
    ]
    texts += [
        f"{random_text(1, 38)} two words",
        f"{random_text(1, 39)} two words",
        "two words " * 3,
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "n_words", "item_ids", "contaminated"
    )
    actual = find_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, items), broadcast_bytes=broadcast_bytes
    )
    actual = actual.select(
        "text", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert len(actual) == len(rows)
    assert [row[1:] for row in actual] == [
        brute_force_contamination(row.text, items) for row in actual
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    windows = decontamination._WindowSet(["1", "2"], [b"a b", b"c d"], 13)
    words = split_words([b"x y c d a"], NON_ALPHANUMERIC_TABLE)
    assert list(windows.occurrences(words)) == [(0, 2, 4, ["2"])]


def test_drops_contaminated_documents_and_optionally_removes_matched_spans(spark):
    filler = "é " * 80
    rows = [
        (1, "a secret answer"),
        (2, f"Secret, answer! {filler}secret\nanswer"),
        (3, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "spans", "N_HIT")
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "secret answer")])
    filtered_df = decontaminate(docs, benchmark_df)
    assert (filtered_df.columns, filtered_df.collect()) == (
        docs.columns,
        docs.collect()[1:],
    )
    redacted_df = decontaminate(docs, benchmark_df, cut_spans=True)
    assert [row.text for row in redacted_df.collect()] == [f"! {filler}", None]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            create_documents_df(spark, [(1, "a")]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert decontaminate(
        create_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
