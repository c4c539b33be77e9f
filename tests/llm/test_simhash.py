"""Test SimHash fingerprints and groups against brute force, including on skewed fingerprints."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    random_text,
    create_documents_df,
    edge_case_rows,
    stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillhouse.llm.byte_index import find_near_duplicate_edges
from tillhouse.llm.queries import read_table, simhash_groups
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillhouse.session import temporary_settings


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_pairs(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, brute_force_pairs(distinct_fingerprints)
    )

    def get_canonical_id(fingerprint: int) -> int | None:
        member_ids = (
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        )
        return min(member_ids, default=None)

    return Counter(
        (doc_id, fingerprint, get_canonical_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_sample_document_groups_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(medium_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_groups(rows)
    ]
    assert sorted(simhash_groups(spark, medium_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_skewed_buckets_preserve_connected_components(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for centre, max_flips, count in [
        (0, 4, 400),
        (-1, 2, 150),
        (0x1234_5678_9ABC, 9, 100),
    ]:
        for _ in range(count):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = table(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        edges = find_near_duplicate_edges(
            fingerprints_df, distance, block_rows=32
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_pairs(fingerprints, distance)
    )


def test_matches_hamming_distance_three_but_not_four_at_any_byte_positions(spark):
    rng, fingerprints = random.Random(0), []
    for positions in [*combinations(range(8), 3), *combinations(range(8), 4)]:
        base = rng.getrandbits(63)
        fingerprints += [base, base ^ sum(1 << 8 * position for position in positions)]
    edges = find_near_duplicate_edges(
        table(spark, "fingerprint bigint", list(zip(fingerprints))), 3
    ).collect()
    assert set(map(frozenset, edges)) == set(
        map(frozenset, brute_force_pairs(fingerprints))
    )
    assert len(brute_force_pairs(fingerprints)) == 56


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    base_text = random_text(3, 3000)
    near_duplicates = [
        (20 + n, f"{base_text} {random_text(n, 3 * n)}") for n in range(6)
    ]
    rows = [
        *edge_case_rows(),
        *near_duplicates,
        (None, base_text),
        (20, base_text.upper()),
        (20, "the same id again"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "member", "leader", "root"
    )
    expected = brute_force_groups(rows)
    actual = near_duplicate_groups(docs).collect()
    assert (
        Counter(
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        )
        == expected
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in expected
                if canonical_id == 20
            }
        )
        > 2
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = Counter({canonical_id for *_, canonical_id in expected}) + Counter(
        [20]
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_text_column_is_shuffled_only_once(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(read_table(spark, small_dir, "documents"))
        )
    # That single shuffle carries the text in an aggregation buffer, under a different name.
    assert not re.search(r"\) Exchange\nInput.*text#", plan)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
