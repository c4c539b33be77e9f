"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), and decoding.

A text's lattice represents all of its possible segmentations. Forward filtering sums the weights of
all paths up to each byte; backward sampling then selects pieces from last to first, so each
segmentation is sampled exactly in proportion to its weight. Random values depend only on the seed,
the row key and the byte position in the text, never on partitions, batches or retries.
"""

import math

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, when, xxhash64

from tillhouse.llm.arrays import GOLDEN_GAMMA, HashIndex, sizes_to_offsets, mix64
from tillhouse.llm.columns import byte_lengths, to_utf8_bytes, with_arrow_columns
from tillhouse.llm.pieces import PieceVocabulary

_SLICE_BYTES = 2 * 2**20
# Pre-tokens are processed byte by byte in lockstep. Longer ones take the scalar path, as they would
# degrade the vectorised loop to single-element arrays.
_LONG_BYTES = 256


def piece_log_probabilities(vocabulary: PieceVocabulary) -> np.ndarray:
    """Return the log-probability of each piece, indexed by id.

    Unigram scores are used as is. A BPE model has only ranks, so its probabilities are estimated
    with Zipf's law. Fallback bytes get the score of the least likely piece.
    """
    scores = vocabulary.scores[vocabulary.text_ids]
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(vocabulary.surfaces), scores.min())
    log_probs[vocabulary.text_ids] = scores
    return log_probs


class PieceSampler:
    """Samples segmentations in proportion to their probability raised to the power ``alpha``.

    All pieces that end at a given byte are suffixes of the longest one. A lattice therefore stores
    only the longest piece per byte; the others are reached through the suffix links in ``_shorter``.
    """

    def __init__(self, vocabulary: PieceVocabulary, alpha: float):
        self._vocabulary = vocabulary
        self._weights = alpha * piece_log_probabilities(vocabulary)
        self._lengths = np.array([len(surface) for surface in vocabulary.surfaces])
        ids = {
            vocabulary.surfaces[piece_id]: piece_id
            for piece_id in vocabulary.text_ids.tolist()
        }
        self._shorter = np.full(len(self._lengths), -1)
        for surface, piece_id in ids.items():
            suffixes = (surface[start:] for start in range(1, len(surface)))
            self._shorter[piece_id] = next(
                (ids[suffix] for suffix in suffixes if suffix in ids), -1
            )
        # Build a trie: transition s leads to node s + 1 and is keyed by its parent node and a byte.
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        transition_keys = [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        self._steps = HashIndex(np.array(transition_keys, np.uint64))
        self._piece_after = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def sample(self, texts: list[bytes], seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text using its unsigned 64-bit seed."""
        pre_tokens = self._vocabulary.pre_tokens(texts)
        # Duplicate pre-tokens share one forward pass but are sampled independently.
        encoded = pre_tokens.strings.dictionary_encode()
        start_nodes, longest = self._lattices(encoded.dictionary)
        is_long = np.diff(start_nodes) > _LONG_BYTES
        forward = self._filter_forward(start_nodes[:-1][~is_long], longest)

        text_starts = pre_tokens.offsets[pre_tokens.bounds]
        streams = mix64(seeds) - text_starts[:-1].view(np.uint64) * GOLDEN_GAMMA
        streams = np.repeat(streams, np.diff(pre_tokens.bounds))
        lattice_ids = encoded.indices.to_numpy()
        ends = pre_tokens.offsets[1:]
        piece_by_end = np.full(text_starts[-1] + 1, -1, np.int32)
        use_scalar = is_long.take(lattice_ids)
        for i in np.flatnonzero(use_scalar):
            positions = np.arange(pre_tokens.offsets[i], ends[i] + 1)
            lattice = longest[start_nodes[lattice_ids[i]] :][: len(positions)]
            piece_by_end[positions[1:]] = self._sample_alone(
                lattice, _uniform(streams[i], positions)
            )

        nodes = start_nodes[1:].take(lattice_ids[~use_scalar]) - 1
        ends = ends[~use_scalar]
        streams = streams[~use_scalar]
        while len(nodes):
            piece_by_end[ends] = pieces = self._draw(
                nodes, _uniform(streams, ends), longest, forward
            )
            nodes = nodes - self._lengths[pieces]
            ends = ends - self._lengths[pieces]
            active = np.flatnonzero(longest[nodes] >= 0)
            nodes = nodes[active]
            ends = ends[active]
            streams = streams[active]
        piece_ends = np.flatnonzero(piece_by_end >= 0)
        offsets = np.searchsorted(piece_ends, text_starts, "right")
        return pa.ListArray.from_arrays(offsets, piece_by_end[piece_ends])

    def _lattices(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Build lattices and return each string's start node and the longest piece ending at each node.

        A string has a start node before its first byte, where no piece ends, and a node after each
        byte. A fallback byte is used wherever no regular piece ends.
        """
        start_nodes = sizes_to_offsets(byte_lengths(strings) + 1)
        follows_byte = np.ones(start_nodes[-1] + 1, bool)
        follows_byte[start_nodes] = False
        nodes = np.flatnonzero(follows_byte)
        prev_byte = np.zeros(len(follows_byte), np.int64)
        prev_byte[nodes] = np.frombuffer(
            strings.buffers()[2] or b"", np.uint8, len(nodes)
        )
        longest = np.where(follows_byte, self._vocabulary.byte_ids[prev_byte], -1)
        states = np.zeros(len(nodes), np.int64)
        while len(nodes):
            transitions = self._steps.find(
                (states * 256 + prev_byte[nodes]).view(np.uint64)
            )
            matched = np.flatnonzero(
                (transitions >= 0) & (self._piece_after[transitions] >= 0)
            )
            longest[nodes[matched]] = self._piece_after[transitions[matched]]
            active = np.flatnonzero((transitions >= 0) & follows_byte[nodes + 1])
            nodes = nodes[active] + 1
            states = transitions[active] + 1
        return start_nodes, longest

    def _filter_forward(
        self, start_nodes: np.ndarray, longest: np.ndarray
    ) -> np.ndarray:
        """Compute the log of the total weight of all paths to each node."""
        forward = np.zeros(len(longest))
        nodes = start_nodes + 1
        while len(nodes):
            pieces = longest[nodes]
            forward[nodes] = (
                forward[nodes - self._lengths[pieces]] + self._weights[pieces]
            )
            end_nodes = nodes
            while len(active := np.flatnonzero((pieces := self._shorter[pieces]) >= 0)):
                end_nodes = end_nodes[active]
                pieces = pieces[active]
                scores = (
                    forward[end_nodes - self._lengths[pieces]] + self._weights[pieces]
                )
                log_totals = forward[end_nodes]
                abs_diff = np.abs(log_totals - scores)
                forward[end_nodes] = np.maximum(log_totals, scores) + np.log(
                    1 + np.exp(-abs_diff)
                )
            nodes = nodes[longest[nodes + 1] >= 0] + 1
        return forward

    def _draw(
        self,
        nodes: np.ndarray,
        draws: np.ndarray,
        longest: np.ndarray,
        forward: np.ndarray,
    ) -> np.ndarray:
        """Select a piece ending at each node by inverse transform sampling of uniform ``draws``."""
        selected = pieces = longest[nodes]
        pending = np.arange(len(nodes))
        log_totals = forward[nodes]
        while len(pending):
            scores = forward[nodes - self._lengths[pieces]] + self._weights[pieces]
            draws = draws - np.exp(scores - log_totals)
            pieces = self._shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces >= 0))
            pending = pending[active]
            nodes = nodes[active]
            log_totals = log_totals[active]
            draws, pieces = draws[active], pieces[active]
            selected[pending] = pieces
        return selected

    def _sample_alone(self, longest: np.ndarray, draws: np.ndarray) -> list[int]:
        """Run both passes on one lattice with scalar loops; return the piece ending at each byte, or -1."""
        edges = {}
        for head in np.unique(longest).tolist():
            edges[head], piece = [], head
            while piece >= 0:
                edges[head].append(
                    (piece, int(self._lengths[piece]), float(self._weights[piece]))
                )
                piece = self._shorter[piece]
        forward = [0.0]
        for head in longest[1:].tolist():
            scores = [forward[-length] + weight for _, length, weight in edges[head]]
            max_score = max(scores)
            forward.append(
                max_score
                + math.log(sum(math.exp(score - max_score) for score in scores))
            )
        piece_by_end = [-1] * len(forward)
        node = len(forward) - 1
        while node:
            draw = float(draws[node])
            for piece, length, weight in edges[longest[node]]:
                draw -= math.exp(forward[node - length] + weight - forward[node])
                if draw < 0:
                    break
            piece_by_end[node] = piece
            node -= length
        return piece_by_end[1:]


def _uniform(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the uniform value in [0, 1) at the given position of each SplitMix64 stream."""
    return (
        mix64(streams + positions.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(11)
    ) * 2.0**-53


def _decode_ids(surfaces: pa.Array, piece_ids: pa.ListArray) -> pa.Array:
    """Decode lists of piece ids to bytes and strip the leading space added during encoding."""
    offsets = sizes_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
    parts = surfaces.take(piece_ids.flatten()).fill_null(b"")
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts, mask=piece_ids.is_null()), b""
    )
    stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
    return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def sample_pieces(
    docs_df: DataFrame,
    model_path: str | None = None,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each full text, and its length ``n_pieces``.

    An ``alpha`` of 0 samples segmentations uniformly; higher values favour the most likely one.
    Change ``seed`` to resample, e.g. for each epoch. ``lossless`` reports whether decoding the
    result reproduces the text byte for byte. The round trip preserves even the character
    ▁, which SentencePiece would convert to a space.

    An empty text has no pieces; a null text has null ids and 0 pieces. Rows with the same key and
    text get the same ids, and null is a valid key. Returns one row per input row and overwrites
    existing columns with the output names. No shuffle is required.
    """
    vocabulary = PieceVocabulary.load(model_path)
    sampler = PieceSampler(vocabulary, alpha)
    surfaces = pa.array(vocabulary.surfaces)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> tuple[pa.Array, ...]:
        piece_ids = sampler.sample(texts.to_pylist(), seeds.to_numpy().view(np.uint64))
        return (
            piece_ids,
            piece_ids.value_lengths(),
            pc.equal(_decode_ids(surfaces, piece_ids), texts),
        )

    input_columns = [
        to_utf8_bytes(text_column),
        xxhash64(lit(seed).cast("long"), key_column),
    ]
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    sampled_df = with_arrow_columns(
        docs_df, sample_batch, input_columns, schema, _SLICE_BYTES
    )
    return sampled_df.withColumn(
        "piece_ids", when(isnotnull(text_column), col("piece_ids"))
    )


def decode_pieces(piece_ids: Column | str, model_path: str | None = None) -> Column:
    """Decode a column of piece id arrays to text, returning null for a null array.

    Null ids and special token ids are skipped. An out-of-range id fails the job.
    """
    surfaces = pa.array(PieceVocabulary.load(model_path).surfaces)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(surfaces, id_lists)

    return decode_batch(piece_ids).cast("string")
