"""Tokenize batches of texts into words, stored as buffer offsets instead of Python strings."""

import string
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from tillhouse.llm.arrays import sizes_to_offsets, group_and_position_indices, mix64
from tillhouse.llm.columns import to_utf8_bytes

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
NON_ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class WordSpans(NamedTuple):
    """Word offsets into a buffer shared by a batch of texts.

    Word ``i`` is ``content[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def single_spaced(self) -> Self:
        """Return a copy with exactly one space after each word."""
        content = np.frombuffer(self.content, np.uint8)
        keep_mask = content != SPACE
        keep_mask[self.ends] = True
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        packed = content[keep_mask].tobytes() + b" " * 8
        return self._replace(content=packed, starts=offsets[:-1], ends=offsets[1:] - 1)

    def prefixes(self, width: int) -> np.ndarray:
        """Pack the first ``width`` bytes (at most eight) of each word into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, width))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(self.prefixes(8))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words] + 8
        ends = self.ends[long_words]
        chunk_counts = (ends - starts + 7) // 8
        word_indices, chunk_indices = group_and_position_indices(chunk_counts)
        offsets = starts[word_indices] + 8 * chunk_indices
        chunks = self._load(offsets, np.minimum(ends[word_indices] - offsets, 8))
        chunk_hashes = mix64(mix64(chunks) + chunk_indices.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def _load(self, offsets: np.ndarray, widths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return sliding_view[offsets] & _LOW_BYTE_MASKS[widths]


def split_words(texts: Sequence[bytes], translation_table: bytes) -> WordSpans:
    """Tokenize UTF-8 texts with a translation table. One space precedes each text in the buffer."""
    return _split_buffer(_join_with_padding(texts).translate(translation_table), texts)


def get_text_offsets(texts: Sequence[bytes]) -> np.ndarray:
    """Return the start offset of each text in the shared buffer."""
    return sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes for ``tokenize_prose``, treating null as empty."""
    return to_utf8_bytes(make_valid_utf8(text))


def tokenize_prose(texts: pa.Array) -> WordSpans:
    """Tokenize model input with Unicode lowercasing, also splitting on typographic punctuation."""
    lowercased = pc.utf8_lower(texts.cast(pa.string())).cast(pa.binary()).to_pylist()
    content = np.frombuffer(
        _join_with_padding(lowercased).translate(NON_ALPHANUMERIC_TABLE), np.uint8
    ).copy()
    # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
    content[np.flatnonzero(content == 0xC2)[:, None] + np.arange(2)] = SPACE
    lead_offsets = np.flatnonzero(content == 0xE2)
    content[lead_offsets[content[lead_offsets + 1] == 0x80, None] + np.arange(3)] = (
        SPACE
    )
    return _split_buffer(content.tobytes(), lowercased)


def _join_with_padding(texts: Sequence[bytes]) -> bytes:
    """Join texts with spaces, padded so that an eight-byte load from any word stays in bounds."""
    return b" ".join([b"", *texts, b" " * 8])


def _split_buffer(content: bytes, texts: Sequence[bytes]) -> WordSpans:
    is_word_byte = np.frombuffer(content, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return WordSpans(
        content, starts, ends, np.searchsorted(starts, get_text_offsets(texts))
    )
