"""Detect and remove benchmark contamination in training texts.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is a word
13-gram from a benchmark item, or the whole item if it is shorter. The window hashes are broadcast
as a set. Each task computes the same rolling hash over its texts and verifies matches against the
actual words, so hash collisions cannot cause false positives. Training texts are never shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    lit,
    octet_length,
    pmod,
    size,
    substr,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    group_and_position_indices,
    run_offsets,
)
from tillhouse.llm.columns import (
    filter_preserving_columns,
    to_utf8_bytes,
    with_arrow_columns,
)
from tillhouse.llm.words import (
    NON_ALPHANUMERIC_TABLE,
    WordSpans,
    split_words,
    get_text_offsets,
)
from tillhouse.sources.workspace import materialize

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, start_byte: bigint, end_byte: bigint>>"
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class _RollingHashes:
    """Constant-time polynomial hashes of word ranges, using prefix sums modulo 2**64."""

    def __init__(self, words: WordSpans):
        num_words = len(words.starts)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(np.full(num_words, _GOLDEN_INVERSE))

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + widths] - self._sums[starts]
        ) * self._inverse_powers[starts]


class _WindowSet:
    """A hash index of benchmark item windows, using about 60 bytes per window."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ):
        words = split_words(texts, NON_ALPHANUMERIC_TABLE).single_spaced()
        widths = np.minimum(words.counts(), window_words)
        items, positions = group_and_position_indices(
            np.where(widths > 0, words.counts() - widths + 1, 0)
        )
        starts = words.bounds[items] + positions
        widths = widths[items]
        hashes = _RollingHashes(words).of(starts, widths)
        order = np.argsort(hashes)
        self._runs = run_offsets(hashes[order])
        self._index = HashIndex(hashes[order[self._runs[:-1]]])
        self._windows = np.stack(
            [items, words.starts[starts], words.ends[starts + widths - 1]], 1
        )
        self._windows = self._windows[order].astype(np.int32)
        self._widths = np.unique(widths).tolist()
        self._item_ids = item_ids
        self._content = words.content

    def occurrences(
        self, words: WordSpans
    ) -> Iterator[tuple[int, int, int, list[str | None]]]:
        """Yield (text index, start word, exclusive end word, item ids) for each verified match."""
        hashes = _RollingHashes(words)
        text_indices = words.owners()
        words_remaining = words.bounds[text_indices + 1] - np.arange(len(text_indices))
        match_cache: dict[bytes, list[str | None]] = {}
        for width in self._widths:
            starts = np.flatnonzero(words_remaining >= width)
            buckets = self._index.find(hashes.of(starts, width))
            for start, bucket in zip(
                starts[buckets >= 0].tolist(), buckets[buckets >= 0].tolist()
            ):
                raw_window = words.content[
                    words.starts[start] : words.ends[start + width - 1]
                ]
                window = b" ".join(raw_window.split())
                if window not in match_cache:
                    match_cache[window] = self._items_with(window, bucket)
                if match_cache[window]:
                    yield int(text_indices[start]), start, start + width, match_cache[
                        window
                    ]

    def _items_with(self, window: bytes, bucket: int) -> list[str | None]:
        candidates = self._windows[self._runs[bucket] : self._runs[bucket + 1]].tolist()
        matches = (
            item
            for item, start, end in candidates
            if self._content[start:end] == window
        )
        return [self._item_ids[item] for item in matches]


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _make_scanner(windows: _WindowSet) -> Callable:
    """Return a function that merges matches of ``windows`` with the results of previous passes."""

    def scan(
        batch: pa.Array, previous_spans: pa.Array, previous_items: pa.Array
    ) -> tuple:
        texts = batch.to_pylist()
        words = split_words(texts, NON_ALPHANUMERIC_TABLE)
        byte_offsets = get_text_offsets(texts)
        intervals = [
            [(span["first_word"], span["end_word"]) for span in spans]
            for spans in previous_spans.to_pylist()
        ]
        matched_items = [set(item_ids) for item_ids in previous_items.to_pylist()]
        word_offsets = words.bounds.tolist()
        for row, start, end, item_ids in windows.occurrences(words):
            intervals[row].append((start - word_offsets[row], end - word_offsets[row]))
            matched_items[row].update(item_ids)
        spans = [
            [
                (
                    start,
                    end,
                    words.starts[base + start] - byte_offset,
                    words.ends[base + end - 1] - byte_offset,
                )
                for start, end in _merge_intervals(text_intervals)
            ]
            for text_intervals, base, byte_offset in zip(
                intervals, word_offsets, byte_offsets
            )
        ]
        return (
            words.counts(),
            spans,
            [sorted(item_ids - {None}) for item_ids in matched_items],
        )

    return scan


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    window_words: int = 13,
    one_in: int = 20,
    broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    ``spans`` holds the matched ranges as zero-based, end-exclusive word and byte offsets.
    ``n_words`` counts all words and ``n_hit`` those inside spans. ``item_ids`` lists the matched
    items, sorted as strings. A text is ``contaminated`` if at least 1/``one_in`` of its words match.

    Null texts have no words, and items without words produce no windows. Items with a null id are
    matched but not listed. Duplicate items count once. The output has one row per input row, and
    existing columns with the same names are replaced. A benchmark larger than ``broadcast_bytes``
    is split into chunks of about that size, with one scan per chunk and an identical result.
    """
    if window_words < 1:
        raise InvalidArgument("a window needs at least one word")
    items_df = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    num_chunks = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / broadcast_bytes
    )

    defaults = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated_df = docs_df.withColumns(defaults)
    for chunk_id in range(num_chunks):
        chunk = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        ).toArrow()
        windows = _WindowSet(*chunk.to_pydict().values(), window_words)
        annotated_df = with_arrow_columns(
            materialize(annotated_df) if chunk_id else annotated_df,
            _make_scanner(windows),
            [to_utf8_bytes(text_column), col("spans"), col("item_ids")],
            f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>",
        )
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    is_contaminated = (col("n_hit") > 0) & (one_in * col("n_hit") >= col("n_words"))
    return annotated_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans reported by ``find_contamination`` from a text, preserving nulls."""
    content = text.cast("binary")
    starts = array_prepend(spans.end_byte, lit(0))
    ends = array_append(spans.start_byte, octet_length(content))
    segments = zip_with(
        starts, ends, lambda a, b: substr(content, a + 1, b - a).cast("string")
    )
    return when(size(spans) > 0, array_join(segments, "")).otherwise(text)


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    cut_spans: bool = False,
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Filter out contaminated documents, preserving the input columns.

    With ``cut_spans``, also remove any matched spans from the remaining documents. ``options`` are
    passed to ``find_contamination``.
    """

    def drop_contaminated(df: DataFrame) -> DataFrame:
        annotated_df = find_contamination(
            df, benchmark, text_column=text_column, **options
        )
        clean_df = annotated_df.filter(~col("contaminated"))
        cleaned_text = remove_spans(col(text_column), col("spans"))
        return clean_df.withColumn(text_column, cleaned_text) if cut_spans else clean_df

    temp_columns = ("n_words", "n_hit", "spans", "item_ids", "contaminated")
    return filter_preserving_columns(docs_df, temp_columns, drop_contaminated)
