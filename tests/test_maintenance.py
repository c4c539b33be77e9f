"""Tests for maintenance jobs that write, move, inspect and delete files."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.support import (
    Stopped,
    all_data_files,
    assert_same_rows,
    create_input_df,
    rows_by_key,
    make_order,
    run_sql,
    make_sale,
    fail_on_call,
    read_file_codecs,
    visible_data_files,
    utc,
)
from tillhouse.errors import InvalidArgument, UnsupportedLayout, VerificationFailed
from tillhouse.maintenance import duckdb_sql
from tillhouse.maintenance.compaction import compact_bronze, compact_dataset
from tillhouse.maintenance.footers import audit_codecs, column_storage_profile
from tillhouse.maintenance.migration import format_migration, verify_copy
from tillhouse.maintenance.publishing import publish_to_lake
from tillhouse.maintenance.retention import vacuum_plan
from tillhouse.maintenance.tables import (
    lake_default_codec,
    orders_table_lifecycle,
    set_table_codec,
)
from tillhouse.maintenance.tiering import TIERED_SALES, storage_tiering
from tillhouse.plans.bronze import BRONZE_SALES, ingest_delivery
from tillhouse.session import temporary_settings
from tillhouse.sources import catalog, filesystem
from tillhouse.sources.layouts import ORC_ZSTD
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.schemas import STORES


def test_codec_audit_uses_footers_not_file_names(spark, tmp_path):
    arrow_table = pa.table({"a": range(10), "b": range(10)})
    data_dir = tmp_path / "мой 100% набор"
    (data_dir / "deep").mkdir(parents=True)
    parquet.write_table(
        arrow_table, data_dir / "1.snappy.parquet", compression="gzip", row_group_size=4
    )
    parquet.write_table(
        arrow_table, data_dir / "deep" / "2", compression={"a": "zstd", "b": "snappy"}
    )
    parquet.write_table(
        arrow_table.slice(0, 0), data_dir / "3.parquet", compression="snappy"
    )
    for marker in ("_SUCCESS", ".2.crc"):
        (data_dir / marker).write_text("not Parquet")
    assert sorted(audit_codecs(spark, str(data_dir)).collect()) == [
        ("gzip", 10, 1, 3, (data_dir / "1.snappy.parquet").stat().st_size),
        ("zstd", 10, 1, 1, (data_dir / "deep" / "2").stat().st_size),
    ]


@pytest.mark.parametrize("whole_files", [False, True])
def test_codec_audit_reads_footers_through_viewfs_mount(spark, tmp_path, whole_files):
    arrow_table = pa.table({"a": range(2000)})
    parquet.write_table(
        arrow_table, tmp_path / "rows.parquet", compression="gzip", row_group_size=2
    )
    mount_conf = {
        f"fs.viewfs.mounttable.shop{whole_files:d}.link./data": tmp_path.as_uri()
    }
    with temporary_settings(spark, mount_conf):
        audit_df = audit_codecs(
            spark, f"viewfs://shop{whole_files:d}/data", whole_files=whole_files
        )
        assert audit_df.drop("size_bytes").collect() == [("gzip", 2000, 1, 1000)]


def test_column_storage_profile_matches_source_data(spark, small_dir):
    profile = rows_by_key(
        column_storage_profile(spark, small_dir), "codec", "column_name"
    )
    source = run_sql(small_dir, "FROM store_sales")
    assert len(profile) == 3 * source.num_columns
    for (_, name), row in profile.items():
        assert (row["value_count"], row["null_count"]) == (
            len(source),
            source[name].null_count,
        )
        assert row["ratio"] == row["uncompressed_bytes"] / row["compressed_bytes"]
    size_shares = [
        row["size_share"] for (codec, _), row in profile.items() if codec == "gzip"
    ]
    assert sum(size_shares) == pytest.approx(1)


def test_compaction_merges_small_files_and_is_idempotent(spark, lake):
    bronze = PartitionedTable(lake, BRONZE_SALES)
    april_sale = make_sale(3, quantity=None, received_ts=utc("2024-04-01"))
    batches = [[make_sale(1), april_sale], [make_sale(1)], [make_sale(2, quantity=5)]]
    for day, batch in enumerate(batches):
        ingest_delivery(bronze, create_input_df(spark, "raw_sales", batch), str(day))
    report = compact_bronze(spark, lake.root).drop("bytes_before", "bytes_after")
    assert sorted(report.collect()) == [
        ("2024-03", 3, 2, 7, 3, 1),
        ("2024-04", 1, 1, None, 1, 1),
    ]
    assert_same_rows(
        bronze.read(), create_input_df(spark, "raw_sales", sum(batches, []))
    )
    compacted_files = visible_data_files(bronze.path)
    assert len(all_data_files(lake.root)) == len(compacted_files) == 2
    compact_bronze(spark, lake.root)
    assert visible_data_files(bronze.path) == compacted_files


def test_migration_preserves_all_rows(spark, awkward_dir, lake):
    source_files = visible_data_files(awkward_dir)
    report = rows_by_key(format_migration(spark, awkward_dir, lake.root), "dataset")
    assert len(report) == 3
    for table, row in report.items():
        source = run_sql(awkward_dir, f"FROM {table}")
        assert_same_rows(spark.read.orc(lake.path("migrated", table)), source)
        assert row["source_rows"] == row["target_rows"] == source.num_rows
        assert row["distinct_rows"] == len(
            run_sql(awkward_dir, f"SELECT DISTINCT * FROM {table}")
        )
    assert read_file_codecs(lake.root) == {"zstd"}
    assert visible_data_files(awkward_dir) == source_files


def test_verify_copy_rejects_changed_value_or_column_order(spark):
    source_df = create_input_df(spark, "store_orders", [make_order(1, category="")])
    with pytest.raises(VerificationFailed, match="differs"):
        verify_copy(
            "orders",
            source_df,
            create_input_df(spark, "store_orders", [make_order(1, category=None)]),
        )
    with pytest.raises(VerificationFailed, match="columns"):
        verify_copy("orders", source_df, source_df.select(sorted(source_df.columns)))


def test_tiers_change_at_30_and_180_days(spark, small_dir, inputs, lake):
    today = utc("2025-01-01")
    ages = [timedelta(days=days) for days in (-1, 29, 179)]
    timestamps = [
        today - age - timedelta(microseconds=offset)
        for age in ages
        for offset in (0, 1)
    ]
    sales = [
        make_sale(n, sale_ts=ts, received_ts=today)
        for n, ts in enumerate([*timestamps, None])
    ]
    for input_dir in (small_dir, inputs.add(raw_sales=sales)):
        report = storage_tiering(spark, input_dir, lake.root).drop(
            "file_count", "size_bytes"
        )
        assert_same_rows(report, run_sql(input_dir, duckdb_sql.TIER_CONTENTS))
    assert dict(report.select("tier", "row_count").collect()) == {
        "hot": 3,
        "warm": 2,
        "cold": 2,
    }
    assert_same_rows(
        lake.read(TIERED_SALES).drop("tier"), create_input_df(spark, "raw_sales", sales)
    )
    assert read_file_codecs(lake.path(TIERED_SALES.name, "tier=cold")) == {"gzip"}


def test_withdrawing_publication_preserves_unrelated_files(spark, inputs, lake):
    unrelated_file = Path(lake.path("publication", "orders_zstd", "theirs.parquet"))
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("someone else's")
    files_before = visible_data_files(lake.root)
    inputs.add(store_orders=[make_order(1), make_order(1), make_order(2)])
    report = publish_to_lake(spark, inputs.path, lake.root)
    assert report.drop("file_count", "size_mb").collect() == [
        ("orders_zstd", "zstd", 3, 2, 0),
        ("orders_snappy", "snappy", 3, 2, 0),
    ]
    assert visible_data_files(lake.root) == files_before


def test_table_lifecycle_recreates_existing_table(spark, inputs, lake):
    catalog.recreate_table(lake, "lakehouse.orders", STORES, ORC_ZSTD)
    inputs.add(store_orders=[make_order(1), make_order(1)])
    report = orders_table_lifecycle(spark, inputs.path, lake.root)
    assert report.drop("file_count").collect() == [
        ("lakehouse.orders", 0, 2, "zstd", False, 0)
    ]
    assert report.first().file_count > 0


def test_lake_default_codec_appears_in_table_footers(spark, inputs, lake):
    assert set_table_codec(spark, lake.root, codec="GZip").collect() == [("gzip",)]
    with pytest.raises(UnsupportedLayout, match="brotli"):
        set_table_codec(spark, lake.root, codec="brotli")
    report = orders_table_lifecycle(
        spark, inputs.add(store_orders=[make_order(1)]), lake.root
    )
    assert report.first().footer_codec == "gzip"


def test_inserts_use_default_codec_unless_overridden(spark, inputs, lake):
    original_conf = spark.conf.getAll
    report = lake_default_codec(
        spark, inputs.add(store_orders=[make_order(1)] * 3), lake.root
    ).collect()
    assert sorted(row[:5] for row in report) == [
        (file_format, load_number, codec, 3, 3 * load_number)
        for file_format, deflate_codec in (("orc", "zlib"), ("parquet", "gzip"))
        for load_number, codec in enumerate(
            ["zstd", deflate_codec, "snappy", deflate_codec], 1
        )
    ]
    file_sizes = [file.stat().st_size for file in all_data_files(lake.root)]
    assert sum(row.file_count for row in report) == len(file_sizes)
    assert sum(row.size_bytes for row in report) == sum(file_sizes)
    assert (catalog.get_default_codec(lake), spark.conf.getAll) == (
        "zstd",
        original_conf,
    )


@pytest.mark.parametrize("dataset", ["silver/sales", "no/such"])
def test_compaction_rejects_missing_dataset(spark, lake, dataset):
    with pytest.raises(InvalidArgument, match=dataset):
        compact_dataset(spark, lake.root, dataset=dataset)


def test_vacuum_plan_lists_obsolete_files_and_excludes_recovery_files(spark, lake):
    bronze = PartitionedTable(lake, BRONZE_SALES)
    sales_df = create_input_df(spark, "raw_sales", [make_sale(1)])
    sales_df.write.parquet(f"{bronze.path}/received_month=2024-03")
    for old_file in all_data_files(lake.root):
        os.utime(old_file, (0, 0))
    bronze.replace(["2024-03"], sales_df)
    with fail_on_call(filesystem, "move", 1), pytest.raises(Stopped):
        bronze.replace(["2024-03"], sales_df)
    obsolete_files = {
        file for file in all_data_files(lake.root) if "_changes" in file.parts
    }
    with fail_on_call(filesystem, "move", 3), pytest.raises(Stopped):
        bronze.replace(["2024-03"], sales_df)

    files_before = all_data_files(lake.root)
    for retention_hours, expired in ((72, False), (0, True)):
        plan = vacuum_plan(spark, lake.root, retention_hours=retention_hours).collect()
        assert [row.expired for row in plan] == [expired] * 2
        assert sum(row.size_bytes for row in plan) == sum(
            file.stat().st_size for file in obsolete_files
        )
        assert {
            file for row in plan for file in all_data_files(row.folder)
        } == obsolete_files
    assert all_data_files(lake.root) == files_before
