"""File system operations the DataFrame API lacks: marker files, listings, sizes and renames.

Uses the session's Hadoop FileSystem API, so any path that Spark can write to is supported.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageFootprint(NamedTuple):
    """Count and total size of a dataset's data files."""

    file_count: int
    size_bytes: int


def join(root: str, *parts: str) -> str:
    """Join path components onto ``root``."""
    return "/".join([str(root).rstrip("/"), *parts])


def get_hadoop_configuration(spark: SparkSession):
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_configuration(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving mount points if the path exists."""
    fs, hadoop_path = _open(spark, path)
    resolve = fs.resolvePath if fs.exists(hadoop_path) else fs.makeQualified
    return resolve(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def modified_millis(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or ``None`` if it is missing."""
    fs, hadoop_path = _open(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def latest_child_mtime_millis(spark: SparkSession, folder: str) -> int:
    """Return the latest modification time of a folder's direct children, or 0 if there are none."""
    fs, hadoop_path = _open(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return max((status.getModificationTime() for status in statuses), default=0)


def walk(
    spark: SparkSession, folder: str
) -> Iterator[tuple[list[str], int | None, int]]:
    """Recursively yield (relative path parts, size, mtime). The size is ``None`` for folders."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        is_file = status.isFile()
        yield [name], status.getLen() if is_file else None, status.getModificationTime()
        if not is_file:
            for parts, size_bytes, mtime_millis in walk(spark, join(folder, name)):
                yield [name, *parts], size_bytes, mtime_millis


def footprint(spark: SparkSession, path: str) -> StorageFootprint:
    """Return the count and total size of data files under a path, using its content summary.

    Excludes top-level markers, checksums and other hidden entries.
    """
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return StorageFootprint(0, 0)
    total = fs.getContentSummary(hadoop_path)
    _, hidden_glob = _open(spark, join(path, "[_.]*"))
    hidden = [
        fs.getContentSummary(status.getPath()) for status in fs.globStatus(hidden_glob)
    ]
    return StorageFootprint(
        total.getFileCount() - sum(summary.getFileCount() for summary in hidden),
        total.getLength() - sum(summary.getLength() for summary in hidden),
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent folders as needed."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _open(spark, source)
    _, target_path = _open(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A uniquely named folder created by this run, and therefore safe to delete.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._path = join(parent, f"{purpose}-{uuid4().hex}")
        self._store, self._location = _open(spark, self._path)
        self._store.mkdirs(self._location)

    @property
    def path(self) -> str:
        """The folder's path."""
        return self._path

    def remove(self) -> None:
        """Delete the folder recursively. Does nothing if it no longer exists."""
        self._store.delete(self._location, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


class OwnedFiles:
    """Tracks the data files this process wrote for a folder so they can be deleted safely.

    Spark includes a unique write ID in each file name, so names cannot collide with other files.
    """

    _names_by_folder: dict[str, set[str]] = defaultdict(set)

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._names = self._names_by_folder[folder]

    def claim(self, output_folder: str) -> None:
        """Track the part files in a folder that this process has just created and written."""
        names = list_child_names(self._spark, output_folder)
        self._names.update(name for name in names if name.startswith("part-"))

    def remove(self, archive_folder: str) -> None:
        """Delete only the tracked files from the folder they were moved to."""
        for name in self._names.intersection(
            list_child_names(self._spark, archive_folder)
        ):
            fs, hadoop_path = _open(self._spark, join(archive_folder, name))
            fs.delete(hadoop_path, False)
            self._names.remove(name)
