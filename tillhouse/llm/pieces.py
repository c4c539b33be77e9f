"""SentencePiece vocabulary loading, and pre-tokenisation that does not affect segmentation."""

import os
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.errors import InvalidArgument, MissingSetting
from tillhouse.llm.arrays import sizes_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Detects normalisation using leading, trailing and double spaces, a ligature and a full-width letter.
_NORMALISATION_PROBE = " a  ﬁ\tＡ "


def default_model_path() -> str:
    """Return the default model's path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingSetting(
            "pass the path of a SentencePiece model or set TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts.

    Pre-token ``i`` starts at byte ``offsets[i]``, and text ``t`` starts at pre-token ``bounds[t]``.
    """

    strings: pa.Array
    offsets: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class PieceVocabulary:
    """The contents of a model file, serialised with the job so executors do not need the file.

    ``surfaces`` maps each id to its bytes, with space markers replaced by spaces. ``text_ids`` holds
    the regular piece ids and ``byte_ids`` the fallback id for each byte. ``joinable[b, a]`` is true
    if byte ``b`` can follow byte ``a`` within a piece or a UTF-8 character.
    """

    model: bytes
    surfaces: list[bytes]
    scores: np.ndarray
    text_ids: np.ndarray
    byte_ids: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model, which must use byte fallback, prefix a space and not normalise its input."""
        model = Path(path or default_model_path()).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARKER)
        if not all(map(processor.is_byte, byte_ids)):
            raise InvalidArgument("the model must fall back to bytes")
        if processor.normalize(_NORMALISATION_PROBE) != expected:
            raise InvalidArgument(
                "the model must prefix a space and not normalise its input"
            )

        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        text_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        surfaces = [b""] * len(ids)
        joinable = np.zeros((256, 256), bool)
        joinable[0x80:0xC0, :] = True
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])
        for i in text_ids:
            surfaces[i] = surface = (
                processor.id_to_piece(i).replace(SPACE_MARKER, " ").encode()
            )
            joinable[list(surface[1:]), list(surface[:-1])] = True
        scores = np.array([processor.get_score(i) for i in ids])
        return cls(
            model, surfaces, scores, np.array(text_ids), np.array(byte_ids), joinable
        )

    def pre_tokens(self, texts: list[bytes]) -> PreTokens:
        """Prefix each non-empty text with a space and split it at boundaries no piece can span.

        Every segmentation shares these boundaries, so pre-tokens can be processed independently.
        """
        prefixed = [b" " + text if text else b"" for text in texts]
        content = b"".join(prefixed)
        text_starts = sizes_to_offsets(
            np.fromiter(map(len, prefixed), np.int64, len(texts))
        )
        is_boundary = np.ones(len(content) + 1, bool)
        if content:
            byte_pairs = np.ndarray(len(content) - 1, "<u2", content, strides=(1,))
            is_boundary[1:-1] = ~self.joinable.take(byte_pairs)
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        strings = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return PreTokens(strings, offsets, np.searchsorted(offsets, text_starts))
