"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is a hierarchical softmax: a token's
probability is the product of the binary decisions on its path through a Huffman tree. This is
exactly normalized over the vocabulary, and costs about ten dot products instead of one per token.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    group_and_position_indices,
    run_offsets,
)

CONTEXT_OFFSETS = (-2, -1, 1, 2)
_EMBEDDING_DIM = 16
_HIDDEN_DIM = 31
_MINIBATCH_SIZE = 1024
_LEARNING_RATE = 0.1
_ADAGRAD_INITIAL_ACCUMULATOR = 0.1
# Batch, tile and chunk sizes are chosen to fit in the CPU cache.
_SCORING_BATCH_SIZE = 1024
_MATMUL_TILE_ROWS = 128
_CELLS_PER_CHUNK = 32_768
_BLOCK_SIZE = 16
_NODE_PADDING = 16
_CACHE_LINE_BYTES = 64


class SoftmaxTree(NamedTuple):
    """A hierarchical softmax tree, with token paths grouped by depth.

    The internal nodes on token ``t``'s path are ``nodes[d][places[t]]``, where ``d`` is
    ``depths[t]``. ``turns`` has the same shape and holds the branch signs: -1 left, 1 right.
    """

    nodes: dict[int, np.ndarray]
    turns: dict[int, np.ndarray]
    depths: np.ndarray
    places: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def huffman(cls, counts: np.ndarray) -> Self:
        """Build a Huffman tree and each node's log-odds from positive token counts."""
        size = len(counts)
        parents = [0] * (2 * size - 1)
        signs = [0] * (2 * size - 1)
        log_odds = []
        heap = sorted(zip(counts.tolist(), range(size)))
        for parent in range(size, 2 * size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parents[left], signs[left], parents[right], signs[right] = (
                parent,
                -1,
                parent,
                1,
            )
            log_odds.append(np.log(right_count / left_count))
            heapq.heappush(heap, (left_count + right_count, parent))
        paths = defaultdict(list)
        depths = []
        path_indices = []
        for node in range(size):
            path = []
            while parents[node]:
                path.append(node)
                node = parents[node]
            depths.append(len(path))
            path_indices.append(len(paths[len(path)]))
            paths[len(path)].append(path)
        return cls(
            {depth: np.take(parents, nodes) - size for depth, nodes in paths.items()},
            {
                depth: np.take(signs, nodes).astype(np.float32)
                for depth, nodes in paths.items()
            },
            np.array(depths, np.uint8),
            np.array(path_indices),
            np.array(log_odds),
        )

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the id of the padding token at text boundaries."""
        return len(self.depths)


def build_context_windows(
    tokens: np.ndarray, bounds: np.ndarray, pad_id: int
) -> np.ndarray:
    """Build one row of context tokens per token, padding with ``pad_id`` at text boundaries."""
    radius = max(CONTEXT_OFFSETS)
    text_indices, _ = group_and_position_indices(np.diff(bounds))
    positions = np.arange(len(tokens)) + radius * (text_indices + 1)
    padded = np.full(len(tokens) + radius * len(bounds), pad_id, np.int32)
    padded[positions] = tokens
    return np.stack([padded[positions + offset] for offset in CONTEXT_OFFSETS], axis=1)


class _ExampleBlocks(NamedTuple):
    """Blocks of ``_BLOCK_SIZE`` examples, with one slot per distinct node on a block's paths.

    ``patterns`` holds each slot's branch pattern index; it is 0 outside the ``used`` slots.
    ``groups`` pairs the ids of blocks that have the same slot count with their slice of slots.
    """

    nodes: np.ndarray
    patterns: np.ndarray
    used: np.ndarray
    groups: list[tuple[np.ndarray, slice]]


class _TreePaths(NamedTuple):
    """The root-to-leaf paths of a tree, laid out for training.

    ``ranks`` numbers the tokens from left to right, and ``paths`` holds each rank's nodes, padded
    with -1. ``ends`` holds the exclusive end ranks of each node's left and right subtrees.
    """

    ranks: np.ndarray
    paths: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tree: SoftmaxTree) -> Self:
        dtype = np.min_scalar_type(-tree.size - 1)
        nodes = np.full((tree.size, max(tree.nodes)), -1, dtype)
        codes = np.zeros(nodes.shape, np.int8)
        for depth in tree.nodes:
            nodes[tree.depths == depth, :depth] = tree.nodes[depth][:, ::-1]
            codes[tree.depths == depth, :depth] = tree.turns[depth][:, ::-1] > 0
        order = np.lexsort(codes.T[::-1])
        ranks = np.argsort(order).astype(dtype)
        ends = np.zeros((2, tree.size - 1), dtype)
        np.maximum.at(
            ends, (codes[nodes >= 0], nodes[nodes >= 0]), ranks.repeat(tree.depths) + 1
        )
        return cls(ranks, nodes[order], ends.T.copy())

    def bundles(self, ranks: np.ndarray) -> _ExampleBlocks:
        """Group rank-sorted examples into blocks, as adjacent leaves share most of their paths."""
        paths = self.paths.take(ranks, axis=0)
        is_new_node = np.empty(paths.shape, bool)
        np.not_equal(paths[1:], paths[:-1], out=is_new_node[1:])
        is_new_node[::_BLOCK_SIZE] = True
        is_new_node &= paths >= 0
        (positions,) = is_new_node.ravel().nonzero()
        nodes = paths.take(positions).astype(np.intp)
        examples = positions // paths.shape[1]
        block_ids = examples // _BLOCK_SIZE

        block_starts = block_ids * _BLOCK_SIZE
        ends = self.ends.take(nodes, axis=0)
        edges = np.concatenate([[-1], ranks, [len(self.ranks)]])
        rank_offsets = np.arange(len(ranks) + 1, dtype=np.int32).repeat(
            edges[1:] - edges[:-1]
        )
        splits, stops = np.minimum(
            np.maximum(rank_offsets.take(ends.T) - block_starts, 0), _BLOCK_SIZE
        )
        patterns = ((examples - block_starts) * (_BLOCK_SIZE + 1) + splits) * (
            _BLOCK_SIZE + 1
        ) + stops

        counts = np.bincount(block_ids)
        widths = counts + -counts % _NODE_PADDING
        order = widths.argsort(kind="stable")
        starts = np.empty_like(counts)
        bounds = sizes_to_offsets(widths[order])
        starts[order], n_slots = bounds[:-1], bounds[-1]
        runs = pairwise(run_offsets(widths[order]).tolist())
        groups = [
            (order[start:stop], slice(bounds[start], bounds[stop]))
            for start, stop in runs
        ]
        used_slots = (starts + counts - counts.cumsum()).take(block_ids) + np.arange(
            len(nodes)
        )
        slot_nodes, slot_patterns = np.zeros((2, n_slots), np.intp)
        slot_nodes[used_slots], slot_patterns[used_slots] = nodes, patterns
        return _ExampleBlocks(slot_nodes, slot_patterns, used_slots, groups)


@cache
def _build_branch_patterns() -> np.ndarray:
    """Build a lookup table of a block's branch signs at a node, one row per (start, split, stop).

    Examples in ``[start, split)`` go left (-1), those in ``[split, stop)`` go right (1), and the
    rest do not visit the node (0).
    """
    start, split, stop = np.indices([_BLOCK_SIZE + 1] * 3).reshape(3, -1, 1)
    positions = np.arange(_BLOCK_SIZE)
    signs = np.where(positions < split, -1, 1) * (
        (start <= positions) & (positions < stop)
    )
    return signs.astype(np.float32)


class WindowNetwork:
    """A context window model. Layers are views of one flat vector so replicas can be averaged."""

    def __init__(self, tree: SoftmaxTree, weights: np.ndarray):
        self.tree, self.weights = tree, weights
        self._views = self._layers(weights)

    def __reduce__(self) -> tuple:
        return type(self), (self.tree, self.weights)

    @classmethod
    def untrained(cls, tree: SoftmaxTree, seed: int) -> Self:
        """Initialize a network that predicts the tree's unigram distribution for any context."""
        size = sum(rows * columns for rows, columns in cls._shapes(tree))
        network = cls(tree, np.zeros(size, np.float32))
        embeddings, projection, node_vectors = network._layers(network.weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        projection[:] = rng.normal(0, len(projection) ** -0.5, projection.shape)
        node_vectors[:, -1] = tree.log_odds
        return network

    @staticmethod
    def _shapes(tree: SoftmaxTree) -> list[tuple[int, int]]:
        return [
            (tree.size + 1, _EMBEDDING_DIM),
            (len(CONTEXT_OFFSETS) * _EMBEDDING_DIM, _HIDDEN_DIM),
            (tree.size - 1, _HIDDEN_DIM + 1),
        ]

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        layers = []
        for rows, columns in self._shapes(self.tree):
            layers.append(flat[: rows * columns].reshape(rows, columns))
            flat = flat[rows * columns :]
        return layers

    def _encode(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated embeddings, and the hidden activations with a bias unit of 1."""
        embeddings, projection, _ = self._views
        inputs = embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(projection)
        )
        hidden = _tiled_matmul(inputs, _pad_bias_column(projection))
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        return inputs, hidden

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context window."""
        _, _, node_vectors = self._views
        depths = self.tree.depths.take(targets)
        log_probs = np.empty(len(targets))
        order = np.argsort(depths, kind="stable")
        for run_start, run_end in pairwise(run_offsets(depths.take(order)).tolist()):
            for start in range(run_start, run_end, _SCORING_BATCH_SIZE):
                batch = order[start : min(run_end, start + _SCORING_BATCH_SIZE)]
                depth = depths[batch[0]]
                path_indices = self.tree.places.take(targets.take(batch))
                _, hidden = self._encode(contexts.take(batch, axis=0))
                vectors = node_vectors.take(
                    self.tree.nodes[depth].take(path_indices, axis=0), axis=0
                )
                margins = np.einsum("edh,eh->ed", vectors, hidden)
                margins *= self.tree.turns[depth].take(path_indices, axis=0)
                branch_log_probs = np.minimum(margins, 0) - np.log(
                    1 + np.exp(-np.abs(margins))
                )
                log_probs[batch] = np.einsum("ed->e", branch_log_probs)
        return log_probs

    def trained(self, contexts: np.ndarray, targets: np.ndarray) -> Self:
        """Return a copy trained with AdaGrad for one epoch, without shuffling the examples."""
        weights, flat_accumulators = _empty_aligned(2, len(self.weights))
        weights[:], flat_accumulators[:] = self.weights, _ADAGRAD_INITIAL_ACCUMULATOR
        network = type(self)(self.tree, weights)
        layers = network._views
        accumulators = network._layers(flat_accumulators)
        for start in range(0, len(targets), _MINIBATCH_SIZE):
            batch = slice(start, start + _MINIBATCH_SIZE)
            grads = network._slopes(contexts[batch], targets[batch])
            for layer, accumulator, (rows, grad) in zip(layers, accumulators, grads):
                for chunk in _chunk_slices(*grad.shape):
                    _apply_adagrad_step(layer, accumulator, rows[chunk], grad[chunk])
        return network

    def _slopes(self, contexts: np.ndarray, targets: np.ndarray) -> list[tuple]:
        """Compute each layer's sparse log-likelihood gradient as (row indices, values)."""
        _, projection, _ = self._views
        ranks = self._steps.ranks.take(targets)
        order = ranks.argsort(kind="stable")
        contexts = contexts.take(order, axis=0)
        blocks = self._steps.bundles(ranks.take(order))
        inputs, hidden = self._encode(contexts)
        grad_hidden, grad_slots = self._tree_slopes(hidden, blocks)
        grad_nodes = _sum_gradients_by_row(blocks.nodes, grad_slots, blocks.used)
        hidden *= hidden
        grad_hidden *= np.subtract(1, hidden, out=hidden)
        grad_projection = _sum_outer_products(inputs, grad_hidden)[:, :-1].copy()
        grad_inputs = _tiled_matmul(
            grad_hidden, _pad_bias_column(projection).T
        ).reshape(-1, _EMBEDDING_DIM)
        return [
            _sum_gradients_by_row(
                contexts.ravel(), grad_inputs, np.arange(contexts.size)
            ),
            (np.arange(len(projection)), grad_projection),
            grad_nodes,
        ]

    def _tree_slopes(
        self, hidden: np.ndarray, blocks: _ExampleBlocks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute gradients for the hidden activations and node slots using batched matmuls."""
        _, _, node_vectors = self._views
        n_examples, width = hidden.shape
        if pad_rows := -n_examples % _BLOCK_SIZE:
            hidden = np.pad(hidden, [(0, pad_rows), (0, 0)])
        # The derivative of a branch's log-probability w.r.t. its logit x is (sign - tanh(x/2)) / 2.
        half_hidden = 0.5 * hidden.reshape(-1, _BLOCK_SIZE, width)
        grad_hidden = np.empty_like(half_hidden)
        grad_slots = np.empty((len(blocks.nodes), width), np.float32)
        for group, slots in blocks.groups:
            group_hidden = half_hidden.take(group, axis=0)
            vectors = node_vectors.take(
                blocks.nodes[slots].reshape(len(group), -1), axis=0
            )
            signs = _build_branch_patterns().take(
                blocks.patterns[slots].reshape(len(group), -1), axis=0
            )
            residuals = vectors @ group_hidden.mT.copy()
            np.subtract(signs, np.tanh(residuals, out=residuals), out=residuals)
            residuals *= np.abs(signs, out=signs)
            grad_hidden[group] = residuals.mT @ vectors
            np.matmul(
                residuals, group_hidden, out=grad_slots[slots].reshape(vectors.shape)
            )
        grad_hidden *= 0.5
        return grad_hidden.reshape(-1, width)[:n_examples], grad_slots

    @cached_property
    def _steps(self) -> _TreePaths:
        return _TreePaths.of(self.tree)


def _pad_bias_column(projection: np.ndarray) -> np.ndarray:
    """Append a zero column for the bias unit, so that matrix products are contiguous."""
    return np.concatenate(
        [projection, np.zeros((len(projection), 1), projection.dtype)], axis=1
    )


def _empty_aligned(rows: int, width: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned matrix so row reads touch fewer cache lines."""
    buffer = np.empty(rows * width + _CACHE_LINE_BYTES, np.float32)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[start : start + rows * width].reshape(rows, width)


def _split_into_tiles(matrix: np.ndarray) -> np.ndarray:
    """Split a matrix into row tiles for faster matmul; use one tile if rows don't divide evenly."""
    rows = len(matrix) if len(matrix) % _MATMUL_TILE_ROWS else _MATMUL_TILE_ROWS
    return matrix.reshape(-1, rows, matrix.shape[1])


def _tiled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` in tiles, for a tall ``left`` and a small ``right``."""
    return (_split_into_tiles(left) @ np.ascontiguousarray(right)).reshape(
        -1, right.shape[1]
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in tiles."""
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)


def _chunk_slices(rows: int, width: int) -> Iterator[slice]:
    chunk_rows = _CELLS_PER_CHUNK // width
    return (slice(start, start + chunk_rows) for start in range(0, rows, chunk_rows))


def _apply_adagrad_step(
    layer: np.ndarray, accumulator: np.ndarray, rows: np.ndarray, grad: np.ndarray
) -> None:
    """Apply one in-place AdaGrad update to the given rows, which must be distinct."""
    sum_squares = accumulator.take(rows, axis=0)
    sum_squares += np.square(grad)
    _put_rows(accumulator, rows, sum_squares)
    grad *= _LEARNING_RATE
    grad /= np.sqrt(sum_squares, out=sum_squares)
    grad += layer.take(rows, axis=0)
    _put_rows(layer, rows, grad)


def _put_rows(layer: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``layer[rows] = values``, copying each row as a single item for speed."""
    row_dtype = f"V{layer.strides[0]}"
    layer.view(row_dtype).put(rows, values.view(row_dtype))


@cache
def _flat_indices(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


def _sum_gradients_by_row(
    rows: np.ndarray, grads: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices at ``positions`` and the summed gradient for each.

    Each sum is initialized with one of its gradients, so only duplicates need the slow scatter-add.
    """
    rows = rows.take(positions).astype(np.intp, copy=False)
    row_lookup = np.empty(rows.max(initial=0) + 1, np.int32)
    row_lookup[rows] = positions
    is_representative = row_lookup.take(rows) == positions
    (representatives,), (duplicates,) = (
        is_representative.nonzero(),
        (~is_representative).nonzero(),
    )
    unique_rows = rows.take(representatives)
    sums = grads.take(positions.take(representatives), axis=0)
    row_lookup[unique_rows] = np.arange(len(unique_rows), dtype=np.int32)
    # Summing pairs of floats as complex numbers halves the number of additions.
    duplicate_grads = grads.take(positions.take(duplicates), axis=0).view(np.complex64)
    index_grid = _flat_indices(2 ** len(sums).bit_length(), duplicate_grads.shape[1])
    scatter_indices = index_grid.take(row_lookup.take(rows.take(duplicates)), axis=0)
    np.add.at(
        sums.view(np.complex64).ravel(),
        scatter_indices.ravel(),
        duplicate_grads.ravel(),
    )
    return unique_rows, sums
