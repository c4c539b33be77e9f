"""Find 64-bit fingerprints within a small Hamming distance using an inverted index of their bytes.

Fingerprints within distance d match in at least 8 - d byte positions. The index has one posting
list per (position, byte). A pair's match count is the number of lists it shares. Pairs with fewer
than 8 - d matches are dropped, and the rest are verified by exact Hamming distance.

Each list holds 1/256 of all fingerprints, too many to compare pairwise. However, at least half of
a similar pair's matches fall in the same half of the fingerprint, so lists are first intersected on
that many positions (an anchor) within each half. For d = 3, each fingerprint falls into eight
buckets (cells), each keyed by three bytes. Those three count as matches, and the other five
positions are counted within the cell. Oversized cells are split into blocks, and each pair of
blocks is compared in a separate tile.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import (
    group_and_position_indices,
    run_offsets,
    slices_within_budget,
)
from tillhouse.sources.workspace import materialize

_FINGERPRINT_BYTES = 8
_TILE_KEY = ("anchor", "cell", "low_block", "high_block")
# Limit on the sum of squared tile sizes per batch, which bounds task memory.
_MATCH_COUNT_BUDGET = 2**20


def _anchor_masks(min_matches: int) -> np.ndarray:
    """Return byte-position masks such that every similar pair is equal under at least one."""
    width = math.ceil(min_matches / 2)
    anchors = [*combinations(range(0, 4), width), *combinations(range(4, 8), width)]
    masks = [sum(0xFF << 8 * position for position in anchor) for anchor in anchors]
    return np.array(masks, np.uint64).view(np.int64)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, *, block_rows: int = 512
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all similar pairs.

    ``fingerprints_df`` must be materialized and have a distinct ``fingerprint`` per row. Each tile
    emits only a spanning forest of its similar pairs, which limits the output for dense clusters.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise InvalidArgument(
            "the distance must be from 0 to 6, which guarantees two equal bytes"
        )
    masks = _anchor_masks(_FINGERPRINT_BYTES - max_distance)
    cells = array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks.tolist()))
    entries_df = fingerprints_df.select(
        "fingerprint", posexplode(cells).alias("anchor", "cell")
    )
    num_blocks = ceil(count("*") / block_rows).alias("blocks")
    oversized_df = (
        entries_df.groupBy("anchor", "cell").agg(num_blocks).filter(F.col("blocks") > 2)
    )

    block, partner = F.col("block"), F.col("partner")
    other_blocks = array_remove(sequence(lit(0), F.col("blocks") - 1), block)
    tiled_df = (
        entries_df.join(materialize(oversized_df), ["anchor", "cell"], "left")
        .withColumn("block", zeroifnull(pmod(xxhash64("fingerprint"), "blocks")))
        .withColumn("partner", explode_outer(other_blocks))
        .withColumns(
            {"low_block": least(block, partner), "high_block": greatest(block, partner)}
        )
        .select(*_TILE_KEY, "fingerprint")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sizes in _rebatch_by_tile(batches):
            fingerprints = np.ascontiguousarray(rows[:, -1])
            left, right = _find_similar_pairs(
                fingerprints,
                group_and_position_indices(sizes)[0],
                masks[rows[:, 0]],
                max_distance,
            )
            roots = _component_roots(len(fingerprints), left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "one": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )

    sorted_df = tiled_df.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "fingerprint"
    )
    return sorted_df.mapInArrow(emit_edges, "one bigint, other bigint")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch's rows and tile sizes."""
    buffer = np.empty((0, len(_TILE_KEY) + 1), np.int64)
    for batch in batches:
        buffer = np.vstack(
            [buffer, np.column_stack([col.to_numpy() for col in batch.columns])]
        )
        # Keep the last tile buffered, since it may continue in the next batch.
        starts = run_offsets(*buffer.T[:-1])[:-1]
        sizes = np.diff(starts)
        for tile_slice in slices_within_budget(sizes**2, _MATCH_COUNT_BUDGET):
            yield buffer[starts[tile_slice.start] : starts[tile_slice.stop]], sizes[
                tile_slice
            ]
        buffer = buffer[starts.max(initial=0) :]
    yield buffer, np.array([len(buffer)])


def _find_similar_pairs(
    fingerprints: np.ndarray,
    tile_ids: np.ndarray,
    anchors: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs within each tile that pass the count filter and Hamming distance check."""
    is_anchor = anchors.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) > 0
    row, position = np.nonzero(~is_anchor)
    byte = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[row, position]
    posting_keys = (tile_ids[row] * _FINGERPRINT_BYTES + position) * 256 + byte
    order = np.argsort(posting_keys, kind="stable")
    postings = row[order]
    _, num_preceding = group_and_position_indices(
        np.diff(run_offsets(posting_keys[order]))
    )
    posting, lag = group_and_position_indices(num_preceding)
    pair_keys = postings[posting] * len(fingerprints) + postings[posting - lag - 1]
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, max(len(fingerprints), 1))
    is_candidate = (
        match_counts + is_anchor.sum(axis=1)[left] >= _FINGERPRINT_BYTES - max_distance
    )
    left = left[is_candidate]
    right = right[is_candidate]
    is_similar = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_similar], right[is_similar]


def _component_roots(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
