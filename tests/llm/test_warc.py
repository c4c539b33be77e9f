"""Tests for WARC round trips and the sort order of the merged index. All pages are synthetic."""

import gzip
import io
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, utc
from tillhouse.errors import InvalidArgument, VerificationFailed
from tillhouse.llm import duckdb_sql
from tillhouse.llm.capture_index import (
    capture_histories,
    merge_runs,
    read_index,
    url_key,
    write_index,
)
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import (
    fetch_records,
    read_records,
    resolve_revisits,
    write_archives,
)
from tillhouse.llm.warc_format import decode_records, encode_record
from tillhouse.sources.workspace import materialize

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched timestamp"


def test_archived_pages_match_duckdb(spark, small_dir):
    expected = run_corpus_sql(small_dir, duckdb_sql.ARCHIVED_PAYLOADS_SQL)
    assert_same_rows(
        archived_pages(spark, small_dir).select(expected.column_names), expected
    )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    shared_html, short_html = "é" * 50, "s" * 99
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        shared_html,
        shared_html,
        short_html,
        short_html,
    ]
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    rows.append((None, None, shared_html))
    rows.append((-1, "http://b.example/a b\r\nX: y", "", utc("2024-03-10 02:30")))
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "digest", "payload", "salt"
    )
    archive_dir = tmp_path / "my 100% archive"
    written_files = write_archives(
        pages_df, str(archive_dir), time_column="fetched", archive_bytes=600
    ).collect()
    assert {file.archive for file in written_files} == {
        file.name for file in archive_dir.iterdir()
    }
    assert sum(file.records for file in written_files) == len(rows)

    records = resolve_revisits(
        materialize(read_records(spark, str(archive_dir)))
    ).collect()
    by_page_id = {record.page_id: record for record in records}
    assert len(records) == len({record.record_id for record in records}) == len(rows)
    for page_id, _, html, *_ in rows:
        record, payload = by_page_id[page_id], (html or "").encode()
        assert (record.payload, record.payload_bytes) == (payload, len(payload))
        assert record.payload_digest == sha256(payload).hexdigest()
        gzip_member = Path(archive_dir, record.archive).read_bytes()[record.offset :][
            : record.length
        ]
        assert (payload in gzip.decompress(gzip_member)) == (
            record.record_type == "response"
        )
    original_id = htmls.index(shared_html)
    revisits = {r.page_id: r.refers_to for r in records if r.record_type == "revisit"}
    assert revisits == {original_id + 1: original_id, None: original_id}
    assert (by_page_id[None].url, by_page_id[None].warc_date) == (
        "about:blank",
        "1970-01-01T00:00:00Z",
    )
    assert by_page_id[-1].url == "http://b.example/a%20b%0D%0AX:%20y"
    assert by_page_id[-1].warc_date == "2024-03-10T02:30:00Z"
    with pytest.raises(InvalidArgument, match="not empty"):
        write_archives(pages_df, str(archive_dir))


@pytest.mark.parametrize("partitions", [1, 5])
def test_duplicate_rows_get_distinct_records(spark, tmp_path, partitions):
    long_html = "l" * 100
    rows = [
        (1, "http://a.example/", long_html),
        (2, None, long_html),
        (3, None, "short"),
        (None, None, None),
    ]
    pages_df = materialize(table(spark, PAGE_SCHEMA, rows * 5).repartition(partitions))
    write_archives(pages_df, str(tmp_path))
    records = resolve_revisits(
        materialize(read_records(spark, str(tmp_path)))
    ).collect()
    assert len({record.record_id for record in records}) == 20
    record_counts = Counter(
        (r.page_id, r.record_type, r.refers_to, r.payload.decode()) for r in records
    )
    assert record_counts == {
        (1, "response", None, long_html): 1,
        (1, "revisit", 1, long_html): 4,
        (2, "revisit", 1, long_html): 5,
        (3, "response", None, "short"): 5,
        (None, "response", None, ""): 5,
    }


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(
        capture_histories(read_records(spark, str(tmp_path)))
    ).isEmpty()


def test_corrupt_record_raises_with_byte_offset():
    # Deliberately corrupted records.
    gzip_member = encode_record({"WARC-Type": "resource"}, b"some content", 6)
    assert [record.payload() for record in decode_records(io.BytesIO(gzip_member))] == [
        b"some content"
    ]
    for corrupt_member in (
        gzip_member[:-3],
        gzip_member[:-6] + b"??????",
        gzip.compress(b"no record"),
    ):
        with pytest.raises(VerificationFailed, match=f"byte {len(gzip_member)}"):
            list(decode_records(io.BytesIO(gzip_member + corrupt_member)))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=2), max_size=8), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com/A?b#c": "com,example)/a?b",
        "http://me@example.com:80": "com,example)/",
        "http://m.example.com:8080?q": "com,example,m:8080)/?q",
        "about:blank": "about:blank)/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_capture_history_is_chronological_across_runs_blocks_and_ranges(spark):
    # Skewed input: one URL has a third of the captures, and many timestamps are tied.
    captures = [(n, 0 if n % 3 == 0 else n % 40, n * 7 % 60) for n in range(900)]
    rows = [
        (f"{n:03}", f"http://h{host:02}.example/", f"2024-01-01T00:00:{second:02}Z")
        for n, host, second in captures
    ]
    records_df = table(
        spark, "record_id string, url string, warc_date string", rows + rows[:1] * 9
    )
    histories_df = capture_histories(
        records_df.repartition(5), range_lines=100, block_lines=4
    )
    actual = histories_df.orderBy("position").collect()
    expected = sorted(rows + rows[:1] * 9, key=lambda row: (row[1], row[2], row[0]))
    assert [(row.record_id, row.url, row.warc_date) for row in actual] == expected
    assert [row.position for row in actual] == list(range(len(expected)))
    urls = [url for _, url, _ in expected]
    assert [row.capture_number for row in actual] == [
        position - urls.index(url) + 1 for position, url in enumerate(urls)
    ]


def test_written_index_is_sorted_and_supports_lookup_by_url(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    index_dir = tmp_path / "index"
    rows = [
        (
            n,
            f"http://h{n % 7}.example/é",
            f"v{n % 50} " * 50,
            utc(f"2024-01-01 00:{59 - n:02}"),
        )
        for n in range(60)
    ]
    write_archives(
        table(spark, PAGE_SCHEMA, [*rows, (None,)]), archive_dir, time_column="fetched"
    )
    records_df = read_records(spark, archive_dir)
    write_index(records_df, str(index_dir), range_lines=10, block_lines=2)
    lines = b"".join(
        file.read_bytes() for file in sorted(index_dir.glob("part-*"))
    ).splitlines()
    assert len(lines) == 61 and lines == sorted(lines)
    with pytest.raises(InvalidArgument, match="not empty"):
        write_index(records_df, str(index_dir))

    index_df = read_index(spark, str(index_dir))
    history_df = index_df.filter(
        col("url_key") == url_key(lit("https://www.H3.example/é"))
    )
    fetched_df = fetch_records(
        with_conflicting_columns(history_df.union(history_df), "path"), archive_dir
    )
    expected = (
        records_df.filter(col("url") == "http://h3.example/é")
        .orderBy("page_id")
        .collect()
    )
    assert {record.record_type for record in expected} == {"response", "revisit"}
    assert fetched_df.orderBy("page_id").collect() == expected
    assert fetch_records(
        history_df.withColumn("offset", lit(None).cast("long")), archive_dir
    ).isEmpty()
    with pytest.raises(PythonException, match="cut short"):
        fetch_records(
            history_df.withColumn("offset", lit(10**9)), archive_dir
        ).collect()


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_index(read_records(spark, str(tmp_path)), str(tmp_path / "index"))
    assert read_index(spark, str(tmp_path / "index")).isEmpty()
