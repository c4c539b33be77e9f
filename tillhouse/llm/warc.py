"""Write web pages to WARC archives with payload deduplication, and read them back."""

import hashlib
from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import count, groupby
from operator import itemgetter
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.errors import InvalidArgument, VerificationFailed
from tillhouse.llm.columns import to_utf8_bytes
from tillhouse.llm.groups import with_group_minimum, join_lookup
from tillhouse.llm.warc_format import (
    Record,
    decode_records,
    encode_record,
    build_http_header,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.task_files import to_client_path, task_client
from tillhouse.sources.workspace import materialize

ARCHIVE_SUFFIX = ".warc.gz"
NO_URL = "about:blank"
WARC_RECORD_SCHEMA = """
    record_id string, record_type string, page_id bigint, url string, warc_date string,
    original_id string, payload_bytes bigint, payload_digest string,
    archive string, offset bigint, length bigint
"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_ESCAPES = {code: f"%{code:02X}" for code in [*range(0x21), 0x7F]}
_BATCH_BYTES = 8 * 2**20
_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 10**9,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one WARC record per page to a new folder; return each archive's record count and size.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id gets a ``response`` record and the others get a
    ``revisit`` record referencing it. Files roll over once they reach ``archive_bytes``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, a missing
    timestamp defaults to the Unix epoch, and null ids sort last. Spaces and control characters in
    URLs are percent-encoded. Every row gets a unique record id; exact duplicate rows are treated
    like any other pages that share a payload. Other columns are ignored.

    Payloads are shuffled once. Each file is written to a temporary path and renamed when complete,
    and task retries are idempotent, so executor loss neither drops nor duplicates records.
    """
    spark = pages.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise InvalidArgument(
            f"{folder} is not empty; name a new folder for the archives"
        )
    filesystem.make_folder(spark, folder)
    client, base_path = task_client(spark, folder)

    seconds = zeroifnull(unix_seconds(time_column)) if time_column else lit(0)
    captures = _build_captures(
        pages, col(id_column), col(url_column), to_utf8_bytes(html_column), seconds
    )
    sort_key = struct(isnull("page_id"), "page_id", "record_id", "url", "warc_date")
    with_first_df = with_group_minimum(
        captures, "digest", "record_id", gather=True, first=sort_key
    )
    is_dedup_eligible = col("size") >= min_revisit_bytes
    is_revisit = is_dedup_eligible & (col("record_id") != col("first.record_id"))
    deduplicated_df = with_first_df.withColumns(
        {
            "payload": when(~is_revisit, col("payload")),
            "first": when(is_dedup_eligible, col("first")),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _encode_gzip_members(batches, gzip_level)
        file_ids = count()
        while member := next(members, None):
            name = f"part-{TaskContext.get().partitionId():05}-{next(file_ids):04}{ARCHIVE_SUFFIX}"
            temp_path = f"{base_path}/_unfinished-{uuid4().hex}"
            with client.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
                size, n_records = stream.write(member), 1
                while size < archive_bytes and (member := next(members, None)):
                    size, n_records = size + stream.write(member), n_records + 1
            client.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch(
                {"archive": [name], "records": [n_records], "size_bytes": [size]}
            )

    sorted_df = deduplicated_df.sortWithinPartitions("digest", "record_id")
    manifest_df = sorted_df.mapInArrow(
        write_partition, "archive string, records bigint, size_bytes bigint"
    )
    return materialize(manifest_df)


def _build_captures(
    pages: DataFrame, page_id: Column, url: Column, payload: Column, seconds: Column
) -> DataFrame:
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_time = timestamp_add("SECOND", seconds, epoch).cast("string")
    captures = pages.select(
        page_id.cast("long").alias("page_id"),
        coalesce(nullif(make_valid_utf8(url), lit("")), lit(NO_URL)).alias("url"),
        concat(translate(utc_time, " ", "T"), lit("Z")).alias("warc_date"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    # Derive a version 8 UUID from the capture so that the id is stable across task retries.
    capture_hash = sha2(concat_ws(" ", "digest", "warc_date", "page_id", "url"), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    record_id = regexp_replace(
        capture_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[bytes]:
    """Yield one gzip member per capture.

    Captures with the same record id must be adjacent; their position is used to derive unique ids.
    """
    captures = (capture for batch in batches for capture in batch.to_pylist())
    for base_id, duplicates in groupby(captures, itemgetter("record_id")):
        for index, capture in enumerate(duplicates):
            record_id = base_id
            if index:
                record_id = f"<{uuid5(UUID(base_id.strip('<>')), str(index)).urn}>"
            first = capture["first"]
            original = first if first and first["record_id"] != record_id else None
            block = build_http_header(capture["size"]) + (
                b"" if original else capture["payload"]
            )
            yield encode_record(
                _build_warc_headers(capture, record_id, original), block, level
            )


def _build_warc_headers(
    capture: dict, record_id: str, original: dict | None
) -> dict[str, object]:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": capture["warc_date"],
        "WARC-Target-URI": capture["url"].translate(_URL_ESCAPES),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = original["url"].translate(_URL_ESCAPES)
        headers["WARC-Refers-To-Date"] = original["warc_date"]
    return headers


def read_records(
    spark: SparkSession, folder: str, *, with_payload: bool = True
) -> DataFrame:
    """Read the response and revisit records from all ``.warc.gz`` files under a folder.

    ``archive``, ``offset`` and ``length`` locate a record. A response's payload size and SHA-256
    are computed from the bytes read, and a mismatch with the digest header fails the job. For a
    revisit both are null, and ``original_id`` references the record that holds the payload.
    """
    client, base_path = task_client(spark, folder)

    def read_archive(path: str, _: Iterator[dict]) -> Iterator[Record]:
        with client.open_input_stream(path, None, _BUFFER_BYTES) as stream:
            yield from decode_records(stream)

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    file_paths = files.select(col("path").alias("file_path"))
    client_paths = file_paths.select(
        to_client_path(spark, folder, base_path).alias("path")
    )
    return _read_archive_records(client_paths, read_archive, base_path, with_payload)


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by index entries, with the same schema as ``read_records``.

    Only the byte ranges given by ``archive``, ``offset`` and ``length`` are read, and reads from
    one archive are distributed across all tasks. Entries are deduplicated, and those with a null
    in any of these columns are dropped. Other columns are ignored.
    """
    spark = index_entries.sparkSession
    client, base_path = task_client(spark, folder)

    def read_ranges(path: str, byte_ranges: Iterator[dict]) -> Iterator[Record]:
        with client.open_input_file(path) as file:
            for offset, length in map(itemgetter("offset", "length"), byte_ranges):
                if offset + length > file.size():
                    raise VerificationFailed(
                        f"the record at byte {offset} is cut short"
                    )
                yield from decode_records(BytesIO(file.read_at(length, offset)), offset)

    path = concat(lit(f"{base_path}/"), "archive").alias("path")
    byte_ranges = index_entries.select(path, "offset", "length").dropna().distinct()
    # Each row is tiny but triggers a full record read, so Spark would choose too few partitions.
    partitioned_df = byte_ranges.repartition(
        get_shuffle_partitions(spark), "path", "offset"
    )
    return _read_archive_records(
        partitioned_df.sortWithinPartitions("path", "offset"),
        read_ranges,
        base_path,
        True,
    )


def _read_archive_records(
    requests: DataFrame,
    reader: Callable[[str, Iterator[dict]], Iterator[Record]],
    base_path: str,
    with_payload: bool,
) -> DataFrame:
    """Call ``reader`` with each ``path`` and its requests, and return one row per capture."""
    schema = StructType.fromDDL(
        WARC_RECORD_SCHEMA + (", payload binary" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_file_batches(
        path: str, file_requests: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in reader(path, file_requests):
            if record.headers.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(record, path.removeprefix(f"{base_path}/")))
                buffered_bytes += record.length + len(record.block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_requests in groupby(rows, itemgetter("path")):
            try:
                yield from read_file_batches(path, file_requests)
            except VerificationFailed as error:
                raise VerificationFailed(f"{path}: {error}") from error

    return requests.mapInArrow(read_partition, schema)


def _record_to_row(record: Record, archive: str) -> dict:
    headers = record.headers
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri", NO_URL).translate(_URL_ESCAPES),
        "warc_date": headers.get("warc-date", ""),
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }
    if row["record_type"] == "revisit":
        return row | {"original_id": headers.get("warc-refers-to")}
    payload = record.payload()
    digest = hashlib.sha256(payload).hexdigest()
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    if (
        algorithm == "sha256"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        raise VerificationFailed(
            f"the payload at byte {record.offset} contradicts its digest"
        )
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original response to populate the payload columns.

    ``refers_to`` is set to the response's page id. These columns stay null if the response is not
    in ``records``. The input is scanned several times, so it should be materialized.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit").drop(*payload_columns)
    originals = responses.dropDuplicates(["record_id"]).select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    resolved_df = join_lookup(revisits, originals, "original_id", "record_id")
    return responses.unionByName(resolved_df, allowMissingColumns=True)
