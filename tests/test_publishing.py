"""Test that named publications can be replaced and withdrawn without affecting other data."""

from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    column,
    make_order,
    fail_on_call,
    read_file_codecs,
    visible_data_files,
)
from tillhouse.errors import InvalidArgument
from tillhouse.maintenance.publishing import (
    publish_folder,
    publish_orders,
    withdraw_publication,
)
from tillhouse.maintenance.retention import vacuum_plan
from tillhouse.sources.lake import Lake


def test_replacing_and_withdrawing_prefix_preserves_other_prefixes(spark, inputs, lake):
    for prefix in ("demo-2", "demo", "demo"):
        inputs.add(store_orders=[make_order(1)])
        published_files_df = publish_orders(
            spark, inputs.path, lake.root, prefix=prefix
        )
    assert published_files_df.count() == len(visible_data_files(lake.path("demo")))
    assert spark.read.parquet(lake.path("demo", "orders_zstd")).count() == 3
    assert read_file_codecs(lake.path("demo")) == {"zstd", "snappy"}

    other_prefix_files = visible_data_files(lake.path("demo-2"))
    for _ in range(2):
        remaining_df = withdraw_publication(
            spark.newSession(), lake.root, prefix="demo"
        )
        assert column(remaining_df, "prefix") == ["demo-2", "demo-2"]
    assert not Path(lake.path("demo")).exists()
    assert visible_data_files(lake.path("demo-2")) == other_prefix_files
    assert column(vacuum_plan(spark, lake.root), "expired") == [False, False]


def test_failed_replacement_preserves_existing_publication(spark, inputs, lake):
    publish_orders(
        spark, inputs.add(store_orders=[make_order(1)]), lake.root, prefix="demo"
    )
    paths_before = sorted(Path(lake.root).rglob("*"))
    with fail_on_call(Lake, "write", after=True), pytest.raises(Stopped):
        publish_orders(spark, inputs.path, lake.root, prefix="demo")
    assert sorted(Path(lake.root).rglob("*")) == paths_before


def test_publish_folder_copies_files_byte_for_byte(spark, lake, tmp_path):
    # Arbitrary bytes, not valid ORC or gzip data.
    file_contents = {"a 100%.orc": b"one", "month=1/b.gz": bytes(range(256)) * 50_000}
    for name, data in file_contents.items():
        (tmp_path / "source" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "source" / name).write_bytes(data)
    publish_folder(
        spark, str(tmp_path / "source"), lake.root, prefix="bench", name="raw"
    )
    target_dir = lake.path("bench", "raw")
    assert {
        name: Path(target_dir, name).read_bytes()
        for name in visible_data_files(target_dir)
    } == file_contents


@pytest.mark.parametrize(
    "prefix", ["", ".", "..", "../beside", "/etc", "_hidden", "a*", "theirs"]
)
def test_publish_and_withdraw_reject_invalid_or_unmanaged_prefixes(
    spark, inputs, lake, prefix
):
    Path(lake.path("theirs")).mkdir(parents=True)
    with pytest.raises(InvalidArgument):
        publish_orders(spark, inputs.path, lake.root, prefix=prefix)
    with pytest.raises(InvalidArgument):
        withdraw_publication(spark, lake.root, prefix=prefix)
    assert [path.name for path in Path(lake.root).rglob("*")] == ["theirs"]
