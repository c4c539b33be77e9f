"""Save and load trained model arrays on any storage that Spark supports.

A model is a small Parquet table with one array per row, in NumPy's ``.npy`` format. Pickling is
disabled, so loading a model cannot execute code.
"""

from io import BytesIO

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillhouse.errors import InvalidArgument
from tillhouse.sources import filesystem
from tillhouse.sources.layouts import PARQUET_ZSTD
from tillhouse.sources.reports import create_report_df

_SCHEMA = "model_kind string, array_name string, npy binary"


def _to_npy_bytes(array: np.ndarray | float) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(
    spark: SparkSession, folder: str, kind: str, **arrays: np.ndarray | float
) -> None:
    """Atomically write named arrays as a single file in a new or empty folder."""
    if filesystem.list_child_names(spark, folder):
        raise InvalidArgument(
            f"{folder} is not empty; name a new folder for the {kind}"
        )
    rows = (
        {"model_kind": kind, "array_name": name, "npy": _to_npy_bytes(arrays[name])}
        for name in arrays
    )
    PARQUET_ZSTD.write(
        create_report_df(spark, rows, _SCHEMA).coalesce(1), folder, "append"
    )


def load_arrays(spark: SparkSession, folder: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays`` for the given model kind."""
    rows = (
        spark.read.schema(_SCHEMA)
        .parquet(folder)
        .filter(col("model_kind") == kind)
        .collect()
    )
    if not rows:
        raise InvalidArgument(f"{folder} holds no {kind}")
    return {
        row.array_name: np.load(BytesIO(row.npy), allow_pickle=False) for row in rows
    }
