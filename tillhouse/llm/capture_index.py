"""Build a web archive capture index, ordered by URL key and time, with an external merge sort.

Each entry is a CDXJ line (URL key, timestamp and JSON object) that sorts correctly as raw bytes.
Each task sorts its lines into a run and splits the run into small blocks. The key space is divided
into roughly equal ranges, and one task per range merges the blocks with a loser tree. Range
boundaries are full lines, so the captures of a hot URL are spread across multiple tasks.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    split,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.errors import InvalidArgument
from tillhouse.llm.groups import with_group_minimum
from tillhouse.llm.warc import WARC_RECORD_SCHEMA
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.workspace import materialize

_SAMPLES_PER_RANGE = 20
_BATCH_LINES = 4096
_BLOCK_SCHEMA = pa.schema(
    [("key_range", pa.int32()), ("needed_after", pa.binary()), ("lines", pa.binary())]
)


def url_key(url: Column) -> Column:
    """A sort-friendly URL: ``https://www.Example.com/A?b#c`` gives ``com,example)/a?b``."""
    stripped = regexp_replace(
        lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?(www\.)?|(?s)#.*", ""
    )
    host, port, path_and_query = (
        regexp_extract(
            stripped, r"(?s)^([^/?]*?)(?::80|:443|(:\d+))?(?:/|(?=\?)|\z)(.*)", group
        )
        for group in (1, 2, 3)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","), port, lit(")/"), path_and_query
    )


def merge_runs(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line."""
    heads = [next(run, None) for run in runs]
    num_runs = len(runs)

    def precedes(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    # Node n has children 2n and 2n + 1; run r maps to leaf num_runs + r.
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_ranges(
    records: DataFrame, *, range_lines: int = 2_000_000, block_lines: int = 128
) -> DataFrame:
    """Return each record's CDXJ ``line``, ``key_range`` and offset in that range (``place``).

    ``records`` is the output of ``read_records``. Captures with the same URL key and timestamp are
    ordered by record id, then by archive location, so lines are unique. Empty input gives empty
    output. Partition n holds range n. Each range has up to roughly ``range_lines`` lines, and its
    task keeps one block per run in memory.
    """
    timestamp = rpad(regexp_replace("warc_date", r"\D", ""), 14, "0")
    metadata_json = to_json(struct(*records.drop("payload").columns))
    line = concat_ws(" ", url_key(col("url")), timestamp, metadata_json)
    lines_df = materialize(records.select(line.cast("binary").alias("line")))
    num_ranges = max(
        get_shuffle_partitions(records.sparkSession),
        math.ceil(lines_df.count() / range_lines),
    )
    boundaries = _sample_range_boundaries(lines_df, num_ranges)

    blocks_df = lines_df.sortWithinPartitions("line").mapInArrow(
        lambda run: _split_into_blocks(run, boundaries, block_lines),
        "key_range int, needed_after binary, lines binary",
    )
    return (
        blocks_df.repartitionById(num_ranges, "key_range")
        .sortWithinPartitions("key_range", "needed_after")
        .mapInArrow(_merge_blocks, "key_range bigint, place bigint, line binary")
    )


def merge_index(records: DataFrame, **merge_options: int) -> DataFrame:
    """Return each ``line`` from ``merge_ranges`` with its zero-based global ``position``."""
    merged_df = materialize(merge_ranges(records, **merge_options))
    sizes = dict(merged_df.groupBy("key_range").count().collect())
    num_ranges = max(sizes, default=0) + 1
    offsets = lit(
        [0, *accumulate(sizes.get(key_range, 0) for key_range in range(num_ranges))]
    )
    position = get(offsets, col("key_range").cast("int")) + col("place")
    return merged_df.select(position.alias("position"), col("line").cast("string"))


def write_index(records: DataFrame, folder: str, **merge_options: int) -> None:
    """Write the lines from ``merge_ranges`` as CDXJ text to a new or empty folder.

    Each merge task writes one file. Reading the files in part-number order gives the full index.
    """
    if filesystem.list_child_names(records.sparkSession, folder):
        raise InvalidArgument(f"{folder} is not empty; name a new folder for the index")
    lines_df = merge_ranges(records, **merge_options).select(col("line").cast("string"))
    lines_df.write.mode("append").text(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored index as ``url_key``, ``timestamp`` and the record columns."""
    entries_df = _entries(spark.read.text(folder).toDF("line"), WARC_RECORD_SCHEMA)
    return entries_df.select("url_key", "timestamp", "record.*")


def _entries(lines_df: DataFrame, record_schema: StructType | str) -> DataFrame:
    """Parse ``line`` into ``url_key``, ``timestamp`` and ``record``, then drop it."""
    parts = split("line", " ", 3)
    record = from_json(parts[2], record_schema)
    parsed_df = lines_df.withColumns(
        {"url_key": parts[0], "timestamp": parts[1], "record": record}
    )
    return parsed_df.drop("line")


def _sample_range_boundaries(lines_df: DataFrame, num_ranges: int) -> list[bytes]:
    """Pick range boundaries from sample quantiles. They affect task balance, not output order."""
    sample_df = lines_df.orderBy(xxhash64("line")).limit(
        num_ranges * _SAMPLES_PER_RANGE
    )
    sample = sorted(bytes(row.line) for row in sample_df.collect())
    return (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )


def _chunks(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def _split_into_blocks(
    run: Iterator[pa.RecordBatch], boundaries: list[bytes], block_lines: int
) -> Iterator[pa.RecordBatch]:
    """Split a sorted run into blocks within each key range.

    ``needed_after`` is the preceding line in the same run and range. It determines when the merge
    reads the block.
    """

    def iter_blocks() -> Iterator[dict]:
        lines = (line for batch in run for line in batch["line"].to_pylist())
        for key_range, group in groupby(
            lines, lambda line: bisect_right(boundaries, line)
        ):
            previous = b""
            for block in _chunks(group, block_lines):
                yield {
                    "key_range": key_range,
                    "needed_after": previous,
                    "lines": b"\n".join(block),
                }
                previous = block[-1]

    for batch in _chunks(iter_blocks(), math.ceil(_BATCH_LINES / block_lines)):
        yield pa.RecordBatch.from_pylist(batch, _BLOCK_SCHEMA)


def _open_runs(blocks: Iterator[dict]) -> list[Iterator[bytes]]:
    """Return one line iterator per run from a shared block stream.

    The stream must start with every run's first block, followed by the rest in the order that the
    merge reads them.
    """
    next_block = next(blocks, None)

    def read_block(needed_after: bytes) -> list[bytes]:
        nonlocal next_block
        if next_block is None or next_block["needed_after"] != needed_after:
            return []
        block, next_block = next_block, next(blocks, None)
        return block["lines"].split(b"\n")

    def iter_run(lines: list[bytes]) -> Iterator[bytes]:
        while lines:
            yield from lines
            lines = read_block(lines[-1])

    return [iter_run(first_block) for first_block in iter(lambda: read_block(b""), [])]


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for key_range, range_blocks in groupby(blocks, lambda block: block["key_range"]):
        for chunk in _chunks(
            enumerate(merge_runs(_open_runs(range_blocks))), _BATCH_LINES
        ):
            offsets, lines = zip(*chunk)
            range_ids = [key_range] * len(lines)
            yield pa.record_batch(
                {"key_range": range_ids, "place": offsets, "line": lines}
            )


def capture_histories(records: DataFrame, **merge_options: int) -> DataFrame:
    """Return the records in the merged index, without payloads.

    Adds ``url_key``, the 14-digit UTC ``timestamp``, the ``position`` in the index and
    ``capture_number``, which numbers each URL key's captures chronologically from 1.
    """
    schema = records.drop("payload").schema
    entries_df = _entries(merge_index(records, **merge_options), schema)
    history_df = with_group_minimum(
        entries_df, "url_key", "position", first=col("position")
    )
    capture_number = (col("position") - col("first") + 1).alias("capture_number")
    return materialize(
        history_df.select(
            "url_key", "timestamp", "position", capture_number, "record.*"
        )
    )
