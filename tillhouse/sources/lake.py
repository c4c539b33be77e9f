"""Read and write named datasets under a data lake root."""

from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.sources import filesystem
from tillhouse.sources.filesystem import StorageFootprint
from tillhouse.sources.layouts import Layout
from tillhouse.sources.workspace import create_work_folder


@dataclass(frozen=True)
class Dataset:
    """A lake dataset, defined by its folder name, storage layout and schema."""

    name: str
    layout: Layout
    schema: StructType

    def write(self, df: DataFrame, path: str, mode: str) -> None:
        """Write a DataFrame to ``path``, matching columns to the schema by name."""
        self.layout.write(df.to(self.schema), path, mode)


class Lake:
    """A data lake rooted at a local or object store path.

    If no root is given, a new folder is created in the cluster's shared working storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else create_work_folder(spark, "lake").path

    def path(self, *parts: str) -> str:
        """Join path components onto the lake root."""
        return filesystem.join(self.root, *parts)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset with its declared schema. The codec is detected from the files."""
        reader = self.spark.read.format(dataset.layout.file_format).schema(
            dataset.schema
        )
        return reader.load(self.path(dataset.name)).select(dataset.schema.names)

    def write(self, dataset: Dataset, df: DataFrame) -> float:
        """Overwrite a dataset, matching columns by name, and return the elapsed time in seconds."""
        start_time = perf_counter()
        dataset.write(df, self.path(dataset.name), "overwrite")
        return perf_counter() - start_time

    def store(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite a dataset, print its write metrics and schema, and read it back."""
        observation = Observation()
        seconds = self.write(dataset, df.observe(observation, count("*").alias("rows")))
        file_count, size = self.footprint(dataset)
        print(
            f"wrote {self.path(dataset.name)} as {dataset.layout}: {observation.get['rows']} rows,"
            f" {size} bytes, {file_count} files, {seconds:.2f} s, {dataset.schema.simpleString()}"
        )
        return self.read(dataset)

    def footprint(self, dataset: Dataset) -> StorageFootprint:
        """Return the count and total size of a dataset's data files."""
        return filesystem.footprint(self.spark, self.path(dataset.name))

    def finished_at(self, dataset: Dataset) -> int | None:
        """Return the dataset's commit time in epoch milliseconds, or ``None`` if uncommitted."""
        return filesystem.modified_millis(
            self.spark, self.path(dataset.name, "_SUCCESS")
        )
