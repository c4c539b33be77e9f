"""Tests for input schemas, storage layouts, file listings, CSV, the catalog and the workspace."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    column,
    create_input_df,
    make_order,
    records,
    make_sale,
    read_file_codecs,
    visible_data_files,
    utc,
)
from tillhouse.errors import MissingSetting, SchemaMismatch, UnsupportedLayout
from tillhouse.plans.bronze import BRONZE_SALES
from tillhouse.session import ObjectStore, get_shuffle_partitions, temporary_settings
from tillhouse.sources import catalog, filesystem, workspace
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.inputs import read_input
from tillhouse.sources.lake import Dataset
from tillhouse.sources.layouts import ORC_ZSTD, Layout
from tillhouse.sources.listing import list_data_files, compute_listing_footprint
from tillhouse.sources.schemas import STORE_ORDERS, STORES


def test_read_input_selects_only_declared_columns_in_schema_order(spark, tmp_path):
    data = {
        "region": ["r"],
        "note": [1],
        "city": ["c"],
        "store_name": ["n"],
        "store_id": [7],
    }
    parquet.write_table(pa.table(data), tmp_path / "stores.parquet")
    assert read_input(spark, str(tmp_path), "stores").collect() == [(7, "n", "c", "r")]


def test_schema_mismatch_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    data = {"store_id": ["7"], "store_name": ["n"], "region": ["r"]}
    parquet.write_table(pa.table(data), tmp_path / "stores.parquet")
    with pytest.raises(
        SchemaMismatch, match="store_id .* is string; city .* is missing"
    ):
        read_input(spark, str(tmp_path), "stores")
    assert read_input(spark, str(tmp_path), "stores", "region").collect() == [("r",)]


@pytest.mark.parametrize(
    ("text", "recorded"),
    [
        ("parquet:uncompressed", "uncompressed"),
        ("Parquet: ZLIB", "gzip"),
        ("parquet:zstd:9", "zstd"),
        ("orc:none", "uncompressed"),
        ("orc:gzip", "zlib"),
        ("orc:lz4", "lz4"),
    ],
)
def test_files_are_written_with_requested_codec(spark, lake, text, recorded):
    df = spark.range(5)
    stored_df = lake.store(Dataset("n", Layout.parse(text), df.schema), df)
    assert column(stored_df, "id") == [0, 1, 2, 3, 4]
    assert read_file_codecs(lake.path("n")) == {recorded}


@pytest.mark.parametrize(
    "text",
    [
        "avro:zstd",
        "orc:brotli",
        "parquet:snappy:1",
        "parquet:gzip:10",
        "orc:zstd:0",
        "orc",
    ],
)
def test_unsupported_layouts_are_rejected(text):
    with pytest.raises(UnsupportedLayout):
        Layout.parse(text)


def test_missing_codec_library_fails_before_overwriting_output(spark, lake):
    df = spark.range(3)
    lake.write(Dataset("n", ORC_ZSTD, df.schema), df)
    files_before = visible_data_files(lake.root)
    with pytest.raises(UnsupportedLayout, match="lacks"):
        lake.write(Dataset("n", Layout("parquet", "brotli"), df.schema), df)
    assert visible_data_files(lake.root) == files_before


def test_timestamps_keep_microsecond_precision_regardless_of_session_config(
    spark, lake
):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(conf_key, "TIMESTAMP_MILLIS")
    sales = [make_sale(1, sale_ts=utc("2024-03-10 12:00:00.000001"))]
    lake.write(BRONZE_SALES, create_input_df(session, "raw_sales", sales))
    assert (
        parquet.read_table(lake.path(BRONZE_SALES.name), partitioning=None).to_pylist()
        == sales
    )
    assert session.conf.get(conf_key) == "TIMESTAMP_MILLIS"


def test_overlapping_temporary_settings_persist_until_last_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(temporary_settings(spark, {"test.setting": "held"}))
    first.close()
    assert spark.conf.get("test.setting") == "held"
    second.close()
    assert spark.conf.get("test.setting", None) is None


def test_footprints_and_listings_include_only_data_files(spark, lake):
    folder = lake.path("numbers")
    df = spark.range(100, numPartitions=2).withColumn("odd", col("id") % 2)
    df.write.partitionBy("odd").parquet(folder)
    filesystem.write_text(spark, f"{folder}/_notes/about", "no data")
    sizes = [Path(folder, name).stat().st_size for name in visible_data_files(folder)]
    assert filesystem.footprint(spark, folder) == (4, sum(sizes))
    assert compute_listing_footprint(list_data_files(spark, folder, ".parquet")) == (
        4,
        sum(sizes),
    )
    assert compute_listing_footprint(list_data_files(spark, folder, ".orc")) == (0, 0)


def test_missing_folder_is_treated_as_empty(spark, lake):
    assert filesystem.footprint(spark, lake.path("absent")) == (0, 0)
    assert list_data_files(spark, lake.path("absent")).isEmpty()


def test_csv_round_trip_preserves_edge_case_strings(spark, lake):
    values = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r",
        "\r\n",
        "\n",
        "\0",
        "\ufeff",
        "null",
    ]
    stores = [
        dict.fromkeys(STORES.names[1:], value) for value in [*values, "я," * 100_000]
    ]
    write_csv(create_input_df(spark, "stores", stores), lake.path("export"))
    assert_same_rows(
        read_csv(spark, lake.path("export"), STORES),
        create_input_df(spark, "stores", stores),
    )


@pytest.mark.parametrize(
    "content",
    [
        # Synthetic, deliberately malformed CSV exports.
        "store_id,store_name,city,region\nseven,n,c,r\n",
        "store_id,store_name,city,region\n7,n,c\n",
        "store_id,city,store_name,region\n7,n,c,r\n",
    ],
    ids=["wrong type", "short record", "wrong header"],
)
def test_read_csv_fails_on_malformed_input(spark, tmp_path, content):
    (tmp_path / "stores.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD|header does not conform"):
        read_csv(spark, str(tmp_path), STORES).collect()


def test_table_codec_does_not_leak_and_recreated_table_is_empty(spark, lake):
    table = "trial.orders"
    orders_df = create_input_df(spark, "store_orders", [make_order(1), make_order(2)])
    catalog.recreate_table(lake, table, STORE_ORDERS, Layout("orc", "gzip"))
    catalog.insert_rows(lake, table, orders_df.toDF(*"abcdefgh"))
    assert records(spark.table(table).orderBy("order_id")) == [
        make_order(1),
        make_order(2),
    ]
    assert read_file_codecs(lake.path("tables")) == {"zlib"}
    orders_df.write.orc(lake.path("later"))
    assert read_file_codecs(lake.path("later")) == {"zstd"}

    catalog.recreate_table(lake, table, STORE_ORDERS)
    orders_df.createOrReplaceTempView("passing_view")
    assert spark.table(table).isEmpty()
    assert catalog.list_tables(spark, "trial") == ["orders"]


def test_intermediate_tables_stay_in_checkpoint_dir_until_cleanup(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    other_run_dir = checkpoint_dir / "step-of-another-run"
    other_run_dir.mkdir(parents=True)
    materialized_df = workspace.materialize(spark.range(3))
    assert all(str(checkpoint_dir) in path for path in materialized_df.inputFiles())
    workspace.cleanup_intermediate_tables()
    assert list(checkpoint_dir.glob("step-*")) == [other_run_dir]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSetting, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("master", "width"), [("local[2]", 2), ("yarn", 200)])
def test_low_parallelism_reduces_shuffle_partitions_only_in_local_mode(master, width):
    context = SimpleNamespace(master=master, defaultParallelism=2)
    session = SimpleNamespace(
        conf={"spark.sql.shuffle.partitions": "200"}, sparkContext=context
    )
    assert get_shuffle_partitions(session) == width


def test_object_store_sets_only_provided_options_and_hides_credentials_in_repr():
    # Dummy endpoint and credentials.
    store = ObjectStore(
        "https://store.example", None, "made-up-id", "made-up-secret", True
    )
    assert store.settings() == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
    assert "made-up" not in repr(store)
    assert ObjectStore().settings() == {}
