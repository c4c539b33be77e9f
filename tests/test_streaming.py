"""Tests that streaming jobs match batch results for any input split and recover after a restart."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    all_data_files,
    assert_same_rows,
    column,
    make_correction,
    run_sql,
    make_sale,
    fail_on_call,
    read_file_codecs,
    visible_data_files,
    utc,
)
from tests.test_against_sql import EXPECTED_SQL_BY_JOB
from tillhouse.errors import SchemaMismatch
from tillhouse.jobs import JOBS, JOBS_BY_AREA
from tillhouse.sources import filesystem
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.streaming import runner
from tillhouse.streaming.corrections import stream_corrections_upsert
from tillhouse.streaming.layers import (
    LIVE_BRONZE,
    LIVE_SILVER,
    stream_bronze_landing,
    stream_silver_sales,
)
from tillhouse.streaming.monitor import stream_quality_monitor
from tillhouse.streaming.visits import stream_customer_visits
from tillhouse.streaming.voids import stream_quick_voids

NOON = utc("2024-03-10 12:00")
STREAMING_JOB_NAMES = [job.__name__ for job in JOBS_BY_AREA["Streams"]]


def wait_for_file(path: Path) -> None:
    deadline = time.monotonic() + 120
    while not path.exists():
        assert time.monotonic() < deadline, f"{path} did not appear"
        time.sleep(0.1)


@pytest.fixture(scope="module")
def halves() -> list[dict]:
    """Shuffle the edge-case sales and corrections into two batches; duplicates can span both."""
    tables = generate_edge_case_tables()
    rng = random.Random(5)
    feeds = {name: tables[name] for name in ("raw_sales", "sale_corrections")}
    for rows in feeds.values():
        rng.shuffle(rows)
    return [
        {name: rows[offset::2] for name, rows in feeds.items()} for offset in range(2)
    ]


@pytest.mark.parametrize("name", STREAMING_JOB_NAMES)
def test_stream_starts_without_input_files(spark, small_dir, tmp_path, name):
    shutil.copy(Path(small_dir, "stores.parquet"), tmp_path)
    assert JOBS[name](spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", STREAMING_JOB_NAMES)
def test_restart_resumes_and_is_noop_without_new_files(
    spark, inputs, lake, halves, name
):
    for batch in halves:
        JOBS[name](spark, inputs.add(**batch), lake.root)
    files_before = visible_data_files(lake.path("live"))
    result_df = JOBS[name](spark, inputs.path, lake.root)
    assert_same_rows(result_df, run_sql(inputs.path, EXPECTED_SQL_BY_JOB[name]))
    assert visible_data_files(lake.path("live")) == files_before


@pytest.mark.parametrize(
    ("name", "owner", "step", "call"),
    [
        ("stream_daily_revenue", PartitionedTable, "replace", 1),
        ("stream_sales_by_store", filesystem, "move", 2),
        ("stream_customer_visits", PartitionedTable, "replace", 1),
        ("stream_customer_visits", filesystem, "move", 3),
        ("stream_corrections_upsert", filesystem, "move", 2),
        ("stream_quick_voids", PartitionedTable, "append", 1),
        ("stream_quick_voids", PartitionedTable, "append", 3),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, inputs, lake, halves, name, owner, step, call
):
    JOBS[name](spark, inputs.add(**halves[0]), lake.root)
    with fail_on_call(owner, step, call, after=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[name](spark, inputs.add(**halves[1]), lake.root)
    result_df = JOBS[name](spark, inputs.path, lake.root)
    assert_same_rows(result_df, run_sql(inputs.path, EXPECTED_SQL_BY_JOB[name]))


def test_new_file_with_old_modification_time_is_ingested(spark, inputs, lake):
    stream_bronze_landing(spark, inputs.add(raw_sales=[make_sale(1)]), lake.root)
    latest_file = max(
        Path(inputs.add(raw_sales=[make_sale(2)]), "raw_sales.parquet").iterdir()
    )
    os.utime(latest_file, (NOON.timestamp(), NOON.timestamp()))
    assert column(stream_bronze_landing(spark, inputs.path, lake.root), "sale_id") == [
        1,
        2,
    ]


def test_stream_fails_to_start_on_schema_mismatch(spark, small_dir, tmp_path):
    shutil.copy(Path(small_dir, "stores.parquet"), tmp_path / "raw_sales.parquet")
    with pytest.raises(SchemaMismatch, match="sale_id"):
        stream_bronze_landing(spark, str(tmp_path))


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, inputs, lake, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_TASK", 1)
    for batch in ([make_sale(1), make_sale(2)], [make_sale(2), make_sale(3)]):
        inputs.add(raw_sales=batch)
    assert column(stream_silver_sales(spark, inputs.path, lake.root), "sale_id") == [
        1,
        2,
        3,
    ]
    assert (
        len(visible_data_files(lake.path("progress", LIVE_SILVER.name, "commits"))) == 3
    )


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, inputs, lake):
    commits_dir = lake.path("progress", LIVE_BRONZE.name, "commits")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_bronze_landing, spark, inputs.path, lake.root, every="1 second"
        )
        try:
            wait_for_file(Path(commits_dir, "0"))
            inputs.add(raw_sales=[make_sale(1)])
            wait_for_file(Path(commits_dir, "1"))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert column(future.result(), "sale_id") == [1]


def test_late_sale_merges_two_visits_across_month_boundary(spark, inputs, lake):
    def ingest_and_get_sale_counts(*sales: dict) -> list:
        visits_df = stream_customer_visits(
            spark, inputs.add(raw_sales=list(sales)), lake.root
        )
        return sorted(visit.sale_count for visit in visits_df.collect())

    start_ts = utc("2024-03-31 23:45")
    gap = timedelta(minutes=30)
    sale_beyond_gap = make_sale(
        3, sale_ts=start_ts + 3 * gap + timedelta(microseconds=1)
    )
    assert ingest_and_get_sale_counts(
        make_sale(1, sale_ts=start_ts), make_sale(2, sale_ts=start_ts + 2 * gap)
    ) == [1, 1]
    assert ingest_and_get_sale_counts(
        sale_beyond_gap, make_sale(4, sale_ts=start_ts + gap)
    ) == [1, 3]


def test_void_arriving_before_its_sale_is_matched_once(spark, inputs, lake):
    void = make_correction(1, 7, "delete", changed_ts=NOON + timedelta(days=1))
    assert stream_quick_voids(
        spark, inputs.add(sale_corrections=[void]), lake.root
    ).isEmpty()
    inputs.add(raw_sales=[make_sale(7, quantity=0)] * 2, sale_corrections=[void])
    voids_df = stream_quick_voids(spark, inputs.path, lake.root)
    assert voids_df.select("correction_id", "sale_id", "delay_s").collect() == [
        (1, 7, 86_400)
    ]


def test_voids_are_matched_across_week_and_month_boundaries(spark, inputs, lake):
    sunday = utc("2024-03-31 23:00")
    monday = utc("2024-04-01 23:00")
    batches = [
        {"raw_sales": [make_sale(1, sale_ts=sunday)]},
        {
            "sale_corrections": [
                make_correction(n, n, "delete", changed_ts=monday) for n in (1, 2)
            ]
        },
        {"raw_sales": [make_sale(1, sale_ts=sunday), make_sale(2, sale_ts=sunday)]},
    ]
    voided_ids = [
        column(stream_quick_voids(spark, inputs.add(**batch), lake.root), "sale_id")
        for batch in batches
    ]
    assert voided_ids == [[], [1], [1, 2]]


def test_quality_monitor_alerts_only_above_25_percent_bad_rows(
    spark, inputs, lake, caplog
):
    inputs.add(
        raw_sales=[
            make_sale(1, quantity=0, store_id=None),
            make_sale(2),
            make_sale(2),
            make_sale(3),
        ]
    )
    windows_df = stream_quality_monitor(spark, inputs.path, lake.root)
    assert (
        windows_df.select("row_count", "bad_rows", "alert").collect()
        == [(4, 1, False)] * 4
    )
    assert "junk" not in caplog.text
    stream_quality_monitor(
        spark, inputs.add(raw_sales=[make_sale(4, unit_price=None)]), lake.root
    )
    assert "too much junk in 4 windows" in caplog.text


def test_bronze_landing_partitions_by_month_and_leaves_session_unchanged(
    spark, inputs, lake
):
    conf_before = spark.conf.getAll
    inputs.add(raw_sales=[make_sale(1), make_sale(2, received_ts=utc("2024-04-01"))])
    stream_bronze_landing(spark, inputs.path, lake.root)
    partition_dirs = {
        name.split("/")[0] for name in visible_data_files(lake.path(LIVE_BRONZE.name))
    }
    assert partition_dirs == {"received_month=2024-03", "received_month=2024-04"}
    assert read_file_codecs(lake.path(LIVE_BRONZE.name)) == {"snappy"}
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active


def test_late_sale_rewrites_only_affected_week_partition(spark, inputs, lake):
    timestamps = [NOON + timedelta(days=31 * month) for month in range(14)]
    other_customer_sales = [
        make_sale(50 + n, customer_email=f"{n}@shop.example") for n in range(20)
    ]
    inputs.add(
        raw_sales=[
            *(make_sale(n, sale_ts=ts) for n, ts in enumerate(timestamps)),
            *other_customer_sales,
        ]
    )
    stream_customer_visits(spark, inputs.path, lake.root)
    files_before = visible_data_files(lake.path("live"))
    assert len(files_before) == len(timestamps)
    visits_df = stream_customer_visits(
        spark, inputs.add(raw_sales=[make_sale(99)]), lake.root
    )
    assert column(visits_df, "sale_count") == [1] * 33 + [2]
    changed_files = files_before.items() ^ visible_data_files(lake.path("live")).items()
    assert {Path(name).parent.name for name, _ in changed_files} == {
        "end_week=2024-03-04"
    }


def test_corrections_are_append_only_and_stale_corrections_write_no_files(
    spark, inputs, lake
):
    def upsert_and_list_files(*corrections: dict) -> dict:
        stream_corrections_upsert(
            spark, inputs.add(sale_corrections=list(corrections)), lake.root
        )
        return all_data_files(lake.root)

    initial_files = upsert_and_list_files(make_correction(5, 1), make_correction(6, 2))
    assert (
        upsert_and_list_files(make_correction(4, 1, "delete"), make_correction(6, 2))
        == initial_files
    )
    assert (
        upsert_and_list_files(make_correction(7, 1, "delete")).items()
        > initial_files.items()
    )


@pytest.mark.parametrize("name", ["stream_corrections_upsert", "stream_quick_voids"])
def test_small_files_are_compacted_while_stream_runs(
    spark, inputs, lake, monkeypatch, name
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_TASK", 1)
    strict_fragmentation_check = partialmethod(
        PartitionedTable.fragmented, spare_files=0
    )
    monkeypatch.setattr(PartitionedTable, "fragmented", strict_fragmentation_check)
    for n in range(2):
        inputs.add(
            raw_sales=[make_sale(n)], sale_corrections=[make_correction(n, 0, "delete")]
        )
    result_df = JOBS[name](spark, inputs.path, lake.root)
    assert_same_rows(result_df, run_sql(inputs.path, EXPECTED_SQL_BY_JOB[name]))
    parent_dirs = [path.parent for path in all_data_files(lake.root)]
    assert len(parent_dirs) == len(set(parent_dirs))
    assert not any("_changes" in parent_dir.parts for parent_dir in parent_dirs)
