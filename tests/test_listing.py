"""Tests that listing vacuum candidates and publications scales out across Spark tasks."""

import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import unix_seconds

from tillhouse.errors import UnsupportedStore
from tillhouse.maintenance.publishing import list_publications
from tillhouse.maintenance.retention import vacuum_plan
from tillhouse.sources import filesystem, listing


def create_sample_folders(root: str, index: int) -> None:
    """Create dummy files for a write attempt, a withdrawal, a publication and unmanaged data."""
    file_sizes = {
        f"bronze/sales/_changes/attempts/{index}/old/month=1/part-0": 5,
        f"bronze/sales/_changes/attempts/{index}/old/month=1/.part-0.crc": 100,
        f"bronze/sales/_changes/attempts/{index}/_done": 100,
        f"_withdrawn/gone-{index}/gone/orders/part-0": 7,
        f"demo-{index}/_publication": 0,
        f"demo-{index}/größe/part-0": 2,
        f"demo-{index}/größe/month=1/a 100%": 9,
        f"demo-{index}/größe/_temporary/part-0": 100,
        f"demo-{index}/empty/_SUCCESS": 0,
        f"theirs-{index}/orders/part-0": 100,
        f"note-{index}": 100,
    }
    for relative_path, size in file_sizes.items():
        Path(root, relative_path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, relative_path).write_bytes(b"x" * size)


@pytest.mark.parametrize("job", [vacuum_plan, list_publications])
def test_driver_filesystem_calls_do_not_grow_with_folder_count(
    spark, lake, monkeypatch, job
):
    create_sample_folders(lake.root, 0)
    monkeypatch.setattr(filesystem, "_open", open_spy := Mock(wraps=filesystem._open))
    assert job(spark, lake.root).count() == 2
    baseline_calls = open_spy.call_count
    for index in range(1, 20):
        create_sample_folders(lake.root, index)
    assert job(spark, lake.root).count() == 40
    assert open_spy.call_count == 2 * baseline_calls


@pytest.mark.parametrize("arrow_opens_store", [True, False])
def test_reports_sizes_and_mtimes_with_and_without_arrow_support(
    spark, lake, monkeypatch, arrow_opens_store
):
    if not arrow_opens_store:
        monkeypatch.setattr(
            listing, "task_client", Mock(side_effect=UnsupportedStore("unknown"))
        )
    create_sample_folders(lake.root, 0)
    attempt_path = lake.path("bronze/sales/_changes/attempts/0")
    for entry in Path(lake.root).rglob("*"):
        os.utime(entry, (1000, 1000))
    os.utime(f"{attempt_path}/_done", (2000, 2000))

    plan_df = vacuum_plan(spark, lake.root)
    candidates = plan_df.select(
        "folder", "size_bytes", unix_seconds("dead_since")
    ).collect()
    assert sorted(candidates) == [
        (lake.path("_withdrawn/gone-0"), 7, 1000),
        (attempt_path, 5, 2000),
    ]
    publications = sorted(list_publications(spark, lake.root).collect())
    assert publications == [("demo-0", "empty", 0, 0), ("demo-0", "größe", 2, 11)]
