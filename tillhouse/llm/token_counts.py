"""Exact token counts that run the tokenizer on as little text as possible.

A vocabulary string does not always encode to one token, as the merges may never produce it. Each
vocabulary string is therefore encoded in isolation up front, and those that yield a single token
are cached. A pre-token found in that cache counts as 1 and costs only a lookup. The remaining
pre-tokens are deduplicated within each batch of texts and passed to the tokenizer.
"""

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.columns import to_utf8_bytes, with_arrow_columns
from tillhouse.llm.pieces import SPACE_MARKER, PieceVocabulary

_SLICE_BYTES = 8 * 2**20
_MERGE_BATCH_SIZE = 64
# No piece contains NUL, so it always encodes as its own token and can delimit pre-tokens.
_SEPARATOR = b"\x00"


class TokenCounter:
    """Counts tokens exactly as ``sentencepiece`` does, excluding BOS and EOS tokens."""

    def __init__(self, vocabulary: PieceVocabulary):
        pieces = [vocabulary.surfaces[piece_id] for piece_id in vocabulary.text_ids]
        if any(_SEPARATOR in piece for piece in pieces):
            raise InvalidArgument("the model must have no piece with a NUL character")
        self._vocabulary = vocabulary
        self._library = SentencePieceProcessor(model_proto=vocabulary.model)
        single_tokens = [
            piece for piece, count in zip(pieces, self._merge(pieces)) if count == 1
        ]
        self.whole_tokens = pa.array([*single_tokens, _SEPARATOR], pa.large_binary())

    def _merge(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token when encoded in isolation."""
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(pre_tokens), _MERGE_BATCH_SIZE):
            delimited = _SEPARATOR.join(
                [b"", *pre_tokens[start : start + _MERGE_BATCH_SIZE], b""]
            )
            ids = np.array(self._library.encode(delimited.decode()))
            counts.append(
                np.diff(np.flatnonzero(ids == self._vocabulary.byte_ids[0])) - 1
            )
        return np.concatenate(counts)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text. Texts must be valid UTF-8."""
        # SentencePiece does not distinguish its space marker from a literal space.
        normalised = [text.replace(SPACE_MARKER.encode(), b" ") for text in texts]
        pre_tokens = self._vocabulary.pre_tokens(normalised)
        encoded = pre_tokens.strings.dictionary_encode()
        needs_merge = pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
        counts = np.ones(len(encoded.dictionary), np.int64)
        merged_counts = self._merge(encoded.dictionary.filter(needs_merge).to_pylist())
        counts[needs_merge.to_numpy(zero_copy_only=False)] = merged_counts
        return np.diff(
            sizes_to_offsets(counts.take(encoded.indices.to_numpy()))[pre_tokens.bounds]
        )


def count_tokens(
    docs: DataFrame, model_path: str | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a SentencePiece model.

    Null and empty texts have 0 tokens. Strings such as ``<s>`` are treated as ordinary text, and
    malformed UTF-8 counts as replacement characters. The output has one row per input row, and an
    existing ``n_tokens`` column is overwritten. No shuffle is required.
    """
    counter = TokenCounter(PieceVocabulary.load(model_path))

    def count_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return (counter.count(texts.to_pylist()),)

    text_bytes = to_utf8_bytes(make_valid_utf8(text_column))
    return with_arrow_columns(
        docs, count_batch, [text_bytes], "n_tokens bigint", _SLICE_BYTES
    )
