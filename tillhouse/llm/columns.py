"""Helpers for deriving columns from text, with bounded memory and no shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import slices_within_budget

SLICE_BYTES = 256 * 1024


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def filter_preserving_columns(
    df: DataFrame,
    temp_columns: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a filter and drop its temporary columns, preserving input columns of the same name."""
    aliases = {
        name: unique_column_name(df, f"own_{name.lower()}")
        for name in df.columns
        if name.lower() in temp_columns
    }
    filtered_df = filter_fn(df.withColumnsRenamed(aliases)).drop(*temp_columns)
    return filtered_df.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text. The array must not contain nulls."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of up to ``slice_bytes`` to bound memory. A larger text gets its own slice."""
    return slices_within_budget(byte_lengths(texts), slice_bytes)


def with_arrow_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    input_columns: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``compute_fn`` receives one Arrow array per input column, the first holding the texts as bytes,
    and returns the values of each new column. Only the input columns are sent to Python. Spark
    broadcasts the function's closure, so each executor fetches a model only once.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for text_slice in text_slices(batch.field(0), slice_bytes):
                results = zip(
                    compute_fn(*batch[text_slice].flatten()), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(col.alias(f"argument{n}") for n, col in enumerate(input_columns))
    )
    temp_column = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    result_df = df.withColumn(
        temp_column, compute_udf.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in result_type.names}
    ).drop(temp_column)
