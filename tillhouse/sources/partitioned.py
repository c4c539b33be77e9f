"""Hive-style partitioned datasets with safe partition replacement.

Spark's dynamic partition overwrite deletes a partition before its replacement is in place, skips
partitions that became empty and gives no chance to validate the new files. Here new partitions are
staged, validated and swapped in by rename, while a commit marker in the table tracks the swap's
progress. Appends use a commit marker too. A table supports only one writer at a time.

A run deletes replaced files that it wrote itself, so a stream does not accumulate stale copies.
Files from earlier runs are never deleted: they stay under ``_changes/attempts``, hidden from
readers, and ``list_retired_folders`` reports which of them are safe to expire.
"""

import json
import logging
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from tillhouse.errors import IncompleteTransaction, VerificationFailed
from tillhouse.functions.units import MIB
from tillhouse.operators.keys import fits_broadcast
from tillhouse.session import run_concurrently, temporary_settings
from tillhouse.sources import filesystem
from tillhouse.sources.filesystem import StorageFootprint, OwnedFiles
from tillhouse.sources.lake import Dataset, Lake
from tillhouse.sources.reports import create_report_df
from tillhouse.sources.schemas import STRING, columns

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * MIB
MAX_EXTRA_FILES = 16

# Each task writes few partitions, so keeping a writer open for each avoids sorting the task's rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_CHANGES_DIR = "_changes"
_COMMIT_MARKERS = ("retiring", "installing", "appending")


@dataclass(frozen=True)
class PartitionedDataset(Dataset):
    """A dataset with a partition expression, which must yield short, plain, non-null strings.

    Set ``in_order`` to skip the shuffle when rows are already mostly clustered by partition.
    """

    partition_column: str
    partition_of: Callable[[], Column]
    in_order: bool = False

    def write(self, rows: DataFrame, path: str, mode: str) -> None:
        """Cluster the rows by partition and write them."""
        with temporary_settings(rows.sparkSession, _CONCURRENT_WRITER_CONF):
            self.layout.write(self.gathered(rows), path, mode, [self.partition_column])

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by it, unless ``in_order`` is set.

        Rebalancing lets Spark split a large partition across multiple tasks.
        """
        labelled_df = rows.to(self.schema).withColumn(
            self.partition_column, self.partition_of()
        )
        return (
            labelled_df
            if self.in_order
            else labelled_df.hint("rebalance", self.partition_column)
        )


def list_retired_folders(spark: SparkSession, table_path: str) -> tuple[str, list[str]]:
    """Return the parent path and names of a table's folders of replaced or abandoned files.

    Each step of a change adds an entry to its folder, so the newest entry gives the time of the
    last step. Folders of changes that still need recovery are excluded.
    """
    changes_dir = filesystem.join(table_path, _CHANGES_DIR)
    markers = set(filesystem.list_child_names(spark, changes_dir)).intersection(
        _COMMIT_MARKERS
    )
    pending = {
        _read_commit_marker(spark, filesystem.join(changes_dir, marker))["attempt"]
        for marker in markers
    }
    attempts_dir = filesystem.join(changes_dir, "attempts")
    names = [
        name
        for name in filesystem.list_child_names(spark, attempts_dir)
        if name not in pending
    ]
    return attempts_dir, names


def _read_commit_marker(spark: SparkSession, path: str) -> dict:
    return json.loads(filesystem.read_text(spark, path))


class PartitionedTable:
    """A partitioned dataset bound to a specific lake."""

    def __init__(self, lake: Lake, dataset: PartitionedDataset):
        self.spark = lake.spark
        self.dataset = dataset
        self.path = lake.path(dataset.name)
        self._changes = filesystem.join(self.path, _CHANGES_DIR)
        self._retiring_note, self._installing_note, self._appending_note = (
            filesystem.join(self._changes, marker) for marker in _COMMIT_MARKERS
        )
        self._receipts = filesystem.join(self._changes, "applied")

    def is_committed(self) -> bool:
        """Return whether the table exists and is not partial output of an interrupted overwrite."""
        return self._exists(filesystem.join(self.path, "_SUCCESS")) or self._exists(
            self._changes
        )

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        if set(filesystem.list_child_names(self.spark, self._changes)).intersection(
            _COMMIT_MARKERS
        ):
            raise IncompleteTransaction(
                f"{self.path} is being changed; if no job runs, recover it"
            )
        return self._partitions_in(self.path)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            row[0]
            for row in rows.select(self.dataset.partition_of()).distinct().collect()
        }

    def footprint(self, partition: str) -> StorageFootprint:
        """Return the count and total size of a partition's data files."""
        return filesystem.footprint(self.spark, self._folder(self.path, partition))

    def written_since(self, since_millis: int) -> list[str]:
        """Return the partitions with a file modified at or after ``since_millis``."""
        return [
            name
            for name in self.partitions()
            if filesystem.latest_child_mtime_millis(
                self.spark, self._folder(self.path, name)
            )
            >= since_millis
        ]

    def fragmented(
        self,
        partitions: Collection[str],
        target_bytes: int = TARGET_FILE_BYTES,
        spare_files: int = MAX_EXTRA_FILES,
    ) -> dict[str, int]:
        """Return the target file count of each partition more than ``spare_files`` above target."""
        sizes = {name: self.footprint(name) for name in partitions}
        targets = {
            name: max(1, math.ceil(size / target_bytes))
            for name, (_, size) in sizes.items()
        }
        return {
            name: n
            for name, n in targets.items()
            if sizes[name].file_count > n + spare_files
        }

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), with the partition column last."""
        selected = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        return self._scan(self.path, selected)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), without the partition column."""
        return self.scan(partitions).drop(self.dataset.partition_column)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table, including its change history."""
        self.dataset.write(rows, self.path, "overwrite")
        self._claim(self.path, self._partitions_in(self.path))

    def append(self, rows: DataFrame, *, change_id: str | None = None) -> list[str]:
        """Atomically append rows as new files and return the affected partitions.

        ``change_id`` is committed together with the files, for ``has_applied`` and ``appended``.
        """
        existing = self.partitions()
        attempt_id, incoming = self._stage(rows)
        staging_dir = self._attempt_path(attempt_id, "new")
        files = {name: self._files(staging_dir, name) for name in incoming}
        self._post(self._appending_note, attempt_id, files=files, change_id=change_id)
        self._move(set(incoming).difference(existing), staging_dir, self.path)
        self._finish_append(attempt_id, change_id)
        return incoming

    def appended(self, change_id: str) -> DataFrame:
        """Read the rows of one append, or its entire partitions if its files were compacted."""
        files = _read_commit_marker(self.spark, self._receipt(change_id))["files"]
        if not files or any(
            set(files[name]) - set(self._files(self.path, name)) for name in files
        ):
            return self.read(files)
        folders = {name: self._folder(self.path, name) for name in files}
        paths = [
            filesystem.join(folders[name], file)
            for name in files
            for file in files[name]
        ]
        return self.spark.read.load(
            paths, self.dataset.layout.file_format, self.dataset.schema
        )

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        *,
        change_id: str | None = None,
        in_order: bool = False,
    ) -> None:
        """Replace the given partitions with ``rows``, which may also create new partitions.

        ``rows`` may be derived from the table itself. ``change_id`` is committed together with
        the swap, for ``has_applied``. Set ``in_order`` to skip the shuffle when the rows are
        already clustered by partition.
        """
        existing = set(self.partitions())
        attempt_id, incoming = self._stage(rows, in_order)
        if unexpected := sorted(existing.intersection(incoming).difference(partitions)):
            raise VerificationFailed(
                f"rows fall into {unexpected}, which were not to be replaced"
            )
        self._swap(
            attempt_id, sorted(existing.intersection(partitions)), incoming, change_id
        )

    def repack(self, file_counts: Mapping[str, int]) -> None:
        """Compact each partition in ``file_counts`` into at most the given number of files.

        Each task concatenates existing files, which avoids a shuffle and preserves row locality.
        The old files are replaced only after the row counts are verified to match.
        """
        if not file_counts:
            return
        partitions = sorted(file_counts)
        attempt_id = uuid4().hex
        staging_dir = self._attempt_path(attempt_id, "new")
        original_df = self.scan(partitions)

        # Run one job per partition: a single job would merge all one-file partitions into one task.
        def compact_partition(name: str) -> None:
            df = self._scan(self.path, [name]).to(self.dataset.schema)
            self.dataset.layout.write(
                df.coalesce(file_counts[name]), self._folder(staging_dir, name)
            )

        run_concurrently(self.spark, compact_partition, partitions)
        self._claim(staging_dir, partitions)
        before, after = (
            dict(df.groupBy(self.dataset.partition_column).count().collect())
            for df in (original_df, self._scan(staging_dir, partitions))
        )
        if before != after:
            raise VerificationFailed(
                f"repacking {self.path} turned {before} rows into {after}"
            )
        self._swap(attempt_id, partitions, partitions, None)

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows by ``key_cols``, which must determine the partition.

        ``rows`` is evaluated more than once, so it should be materialized or cached.
        """
        affected = self.partitions_of(rows)
        if not affected:
            return
        keys_df = rows.select(struct(*key_cols).alias("changed_key"))
        unchanged_df = self.read(affected).join(
            keys_df, struct(*key_cols) == col("changed_key"), "left_anti"
        )
        self.replace(affected, unchanged_df.unionByName(rows.to(self.dataset.schema)))

    def apply_changes(
        self,
        changes_df: DataFrame,
        key_cols: Sequence[str],
        *,
        change_id: str | None = None,
    ) -> None:
        """Insert the rows flagged ``entering`` and delete the others by their non-null key.

        Only affected partitions are rewritten. Unchanged rows are copied without a shuffle, unless
        there are too many deleted keys to broadcast. ``changes_df`` should be materialized or
        cached.
        """
        affected = self.partitions_of(changes_df)
        if not affected:
            return
        deletes_df = changes_df.filter(~col("entering")).select(*key_cols)
        inserts_df = changes_df.filter("entering").drop("entering")
        if in_order := fits_broadcast(deletes_df):
            deletes_df = broadcast(deletes_df)
            inserts_df = self.dataset.gathered(inserts_df).drop(
                self.dataset.partition_column
            )
        unchanged_df = self.read(affected).join(deletes_df, list(key_cols), "left_anti")
        self.replace(
            affected,
            unchanged_df.unionByName(inserts_df),
            change_id=change_id,
            in_order=in_order,
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change with this ID was committed."""
        return self._exists(self._receipt(change_id))

    def applied(self) -> list[str]:
        """Return the IDs of all committed changes in sorted order."""
        return filesystem.list_child_names(self.spark, self._receipts)

    def last_applied_millis(self) -> int:
        """Return when the latest change ID was recorded, in epoch milliseconds, or 0 if none was."""
        return filesystem.latest_child_mtime_millis(self.spark, self._receipts)

    def mark_applied(self, change_id: str) -> None:
        """Record a change as applied. Each of its steps must be idempotent."""
        filesystem.write_text(self.spark, self._receipt(change_id))

    def recover(self) -> None:
        """Finish an interrupted append or roll back an interrupted swap. Call before writing."""
        if self._exists(self._appending_note):
            append = _read_commit_marker(self.spark, self._appending_note)
            self._finish_append(append["attempt"], append["change_id"])
        if self._exists(self._installing_note):
            swap = _read_commit_marker(self.spark, self._installing_note)
            rollback_dir = self._attempt_path(
                swap["attempt"], f"withdrawn-{uuid4().hex}"
            )
            installed = set(self._partitions_in(self.path)).intersection(
                swap["arriving"]
            )
            self._move(installed, self.path, rollback_dir)
            filesystem.move(self.spark, self._installing_note, self._retiring_note)
        if self._exists(self._retiring_note):
            attempt_id = _read_commit_marker(self.spark, self._retiring_note)["attempt"]
            self._merge_in(self._attempt_path(attempt_id, "old"))
            filesystem.move(
                self.spark,
                self._retiring_note,
                self._attempt_path(attempt_id, "_undone"),
            )
            log.warning("undid the unfinished change %s of %s", attempt_id, self.path)

    def _stage(self, rows: DataFrame, in_order: bool = False) -> tuple[str, list[str]]:
        """Write rows to a staging folder and return the attempt ID and the staged partitions."""
        attempt_id = uuid4().hex
        staging_dir = self._attempt_path(attempt_id, "new")
        dataset = replace(self.dataset, in_order=True) if in_order else self.dataset
        dataset.write(rows, staging_dir, "error")
        incoming = self._partitions_in(staging_dir)
        self._claim(staging_dir, incoming)
        return attempt_id, incoming

    def _own_files(self, partition: str) -> OwnedFiles:
        return OwnedFiles(self.spark, self._folder(self.path, partition))

    def _claim(self, root: str, partitions: list[str]) -> None:
        for name in partitions:
            self._own_files(name).claim(self._folder(root, name))

    def _post(self, marker_path: str, attempt_id: str, **metadata: object) -> None:
        """Write a commit marker atomically.

        Markers are created and moved by rename, so they are never partial or duplicated.
        """
        temp_path = self._attempt_path(attempt_id, "_note")
        filesystem.write_text(
            self.spark, temp_path, json.dumps({"attempt": attempt_id, **metadata})
        )
        filesystem.move(self.spark, temp_path, marker_path)

    def _commit(self, marker_path: str, attempt_id: str, change_id: str | None) -> None:
        commit_path = (
            self._receipt(change_id)
            if change_id
            else self._attempt_path(attempt_id, "_done")
        )
        filesystem.move(self.spark, marker_path, commit_path)

    def _finish_append(self, attempt_id: str, change_id: str | None) -> None:
        self._merge_in(self._attempt_path(attempt_id, "new"))
        self._commit(self._appending_note, attempt_id, change_id)

    def _swap(
        self,
        attempt_id: str,
        outgoing: list[str],
        incoming: list[str],
        change_id: str | None,
    ) -> None:
        retired_dir = self._attempt_path(attempt_id, "old")
        self._post(self._retiring_note, attempt_id, arriving=incoming)
        self._move(outgoing, self.path, retired_dir)
        filesystem.move(self.spark, self._retiring_note, self._installing_note)
        self._move(incoming, self._attempt_path(attempt_id, "new"), self.path)
        self._commit(self._installing_note, attempt_id, change_id)
        log.info(
            "change %s of %s replaced %s with %s",
            attempt_id,
            self.path,
            outgoing,
            incoming,
        )
        for name in outgoing:
            self._own_files(name).remove(self._folder(retired_dir, name))

    def _move(self, partitions: Collection[str], source: str, target: str) -> None:
        for name in partitions:
            filesystem.move(
                self.spark, self._folder(source, name), self._folder(target, name)
            )

    def _merge_in(self, source: str) -> None:
        """Move partitions from ``source`` into the table, file by file if they already exist."""
        for name in self._partitions_in(source):
            source_dir = self._folder(source, name)
            target_dir = self._folder(self.path, name)
            if not self._exists(target_dir):
                filesystem.move(self.spark, source_dir, target_dir)
                continue
            for file in set(self._files(source, name)).difference(
                self._files(self.path, name)
            ):
                filesystem.move(
                    self.spark, f"{source_dir}/{file}", f"{target_dir}/{file}"
                )

    def _scan(self, root: str, partitions: list[str]) -> DataFrame:
        schema = columns(self.dataset.schema, **{self.dataset.partition_column: STRING})
        if not partitions:
            return create_report_df(self.spark, [], schema)
        folders = [self._folder(root, partition) for partition in partitions]
        return self.spark.read.load(
            folders, self.dataset.layout.file_format, schema, basePath=root
        )

    def _partitions_in(self, root: str) -> list[str]:
        prefix = f"{self.dataset.partition_column}="
        names = filesystem.list_child_names(self.spark, root)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _files(self, root: str, partition: str) -> list[str]:
        return filesystem.list_child_names(self.spark, self._folder(root, partition))

    def _folder(self, root: str, partition: str) -> str:
        return filesystem.join(root, f"{self.dataset.partition_column}={partition}")

    def _attempt_path(self, attempt_id: str, name: str) -> str:
        return filesystem.join(self._changes, "attempts", attempt_id, name)

    def _receipt(self, change_id: str) -> str:
        return filesystem.join(self._receipts, change_id)

    def _exists(self, path: str) -> bool:
        return filesystem.exists(self.spark, path)
