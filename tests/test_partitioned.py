"""Test that partition replacement preserves other partitions and loses no data if interrupted."""

import shutil

import pytest
from pyspark.sql.functions import coalesce, lit, substring

from tests.support import Stopped, all_data_files, fail_on_call, visible_data_files
from tillhouse.errors import IncompleteTransaction, VerificationFailed
from tillhouse.session import temporary_settings
from tillhouse.sources import filesystem
from tillhouse.sources.layouts import PARQUET_SNAPPY, Layout
from tillhouse.sources.partitioned import PartitionedDataset, PartitionedTable
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.schemas import INT, STRING, columns

WORDS_DATASET = PartitionedDataset(
    "words",
    PARQUET_SNAPPY,
    columns(word=STRING, uses=INT),
    "initial",
    lambda: coalesce(substring("word", 1, 1), lit("none")),
)
INITIAL_COUNTS = {"ant": 1, "ape": 2, "bee": 3, "cat": 4, None: 5}


def create_words_df(spark, counts: dict):
    return create_report_df(
        spark,
        ({"word": word, "uses": counts[word]} for word in counts),
        WORDS_DATASET.schema,
    )


def content(table: PartitionedTable) -> dict:
    rows = table.read().collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.fixture
def table(spark, lake) -> PartitionedTable:
    words_table = PartitionedTable(lake, WORDS_DATASET)
    words_table.overwrite(create_words_df(spark, INITIAL_COUNTS))
    return words_table


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(spark, table):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(create_words_df(spark, {"ant": 9}))
    assert content(table) == {"ant": 9}


def test_replace_updates_drops_and_creates_partitions(spark, table):
    untouched_files = visible_data_files(f"{table.path}/initial=c")
    table.replace(
        ["a", "b"], create_words_df(spark, {"ant": 9, "dog": 8}), change_id="first"
    )
    assert content(table) == {"ant": 9, "cat": 4, "dog": 8, None: 5}
    assert visible_data_files(f"{table.path}/initial=c") == untouched_files
    assert table.has_applied("first") and not table.has_applied("second")
    assert spark.read.parquet(table.path).count() == 4


def test_replace_rejects_rows_for_unlisted_existing_partition(spark, table):
    with pytest.raises(VerificationFailed, match="'c'"):
        table.replace(["a"], create_words_df(spark, {"cow": 1}))
    assert content(table) == INITIAL_COUNTS


def test_upsert_matches_null_keys_and_preserves_other_rows(spark, table):
    changes = {"ant": 7, None: 8, "eel": 9}
    table.upsert(create_words_df(spark, changes), ["word"])
    assert content(table) == INITIAL_COUNTS | changes


@pytest.mark.parametrize("rename", range(1, 8))
def test_recovery_rolls_back_replace_interrupted_at_any_rename(spark, table, rename):
    replacement_df = create_words_df(spark, {"ant": 9, "dog": 8})
    with fail_on_call(filesystem, "move", rename), pytest.raises(Stopped):
        table.replace(["a", "b"], replacement_df, change_id="first")
    if rename > 1:
        with pytest.raises(IncompleteTransaction):
            table.read()
    table.recover()
    assert content(table) == INITIAL_COUNTS
    assert not table.has_applied("first")


@pytest.mark.parametrize("rename", range(1, 7))
def test_interrupted_recovery_can_be_retried(spark, table, rename):
    with fail_on_call(filesystem, "move", 7), pytest.raises(Stopped):
        table.replace(["a", "b"], create_words_df(spark, {"ant": 9, "dog": 8}))
    with fail_on_call(filesystem, "move", rename), pytest.raises(Stopped):
        table.recover()
    table.recover()
    assert content(table) == INITIAL_COUNTS


def test_repack_compacts_files_and_preserves_rows(spark, table):
    new_counts = {"asp": 6, "bat": 7, "cod": 8}
    table.append(create_words_df(spark, new_counts))
    table.repack({"a": 1, "b": 1})
    assert [table.footprint(partition).file_count for partition in "abc"] == [1, 1, 2]
    assert content(table) == INITIAL_COUNTS | new_counts


def test_repack_preserves_original_files_when_output_is_missing_rows(
    table, monkeypatch
):
    files_before = visible_data_files(table.path)
    original_write = Layout.write
    monkeypatch.setattr(
        Layout, "write", lambda self, df, path: original_write(self, df.limit(1), path)
    )
    with pytest.raises(VerificationFailed):
        table.repack({"a": 1})
    assert visible_data_files(table.path) == files_before


@pytest.mark.parametrize("rename", range(1, 6))
def test_append_interrupted_at_any_rename_is_atomic_after_recovery(
    spark, table, rename
):
    new_counts = {"asp": 6, "bat": 7, "dog": 8}
    with fail_on_call(filesystem, "move", rename), pytest.raises(Stopped):
        table.append(create_words_df(spark, new_counts), change_id="first")
    table.recover()
    assert table.has_applied("first") == (rename > 1)
    assert content(table) == (
        INITIAL_COUNTS | new_counts if rename > 1 else INITIAL_COUNTS
    )


def test_appended_rows_can_be_read_separately_until_compaction(spark, table):
    table.append(create_words_df(spark, {"asp": 6}), change_id="first")
    assert dict(table.appended("first").collect()) == {"asp": 6}
    table.repack({"a": 1})
    assert dict(table.appended("first").collect()) == {"ant": 1, "ape": 2, "asp": 6}


def test_replace_deletes_only_obsolete_files_written_by_current_run(spark, table):
    file_count = len(all_data_files(table.path))
    current_run_file = next(iter(all_data_files(f"{table.path}/initial=a")))
    shutil.copy(
        current_run_file, current_run_file.with_name("part-of-an-earlier-run.parquet")
    )
    for word_count in range(3):
        table.replace(["a"], create_words_df(spark, {"ant": word_count}))
    obsolete_files = [
        path.name for path in all_data_files(table.path) if "_changes" in path.parts
    ]
    assert (obsolete_files, len(visible_data_files(table.path))) == (
        ["part-of-an-earlier-run.parquet"],
        file_count,
    )
