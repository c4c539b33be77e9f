"""Lossless CSV reads and writes: RFC 4180 quoting, UTF-8 and a header in every file.

Nulls are written as empty fields and empty strings as ``""``, so no null sentinel is reserved.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with this CSV dialect. It writes one file per task."""
    return df.write.format("csv").options(**_DIALECT)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV, overwriting any existing output."""
    csv_writer(df).mode("overwrite").save(folder)


def write_report_csv(report_df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a single CSV file. Only for small reports (one row per trial)."""
    write_csv(report_df.coalesce(1), folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, failing on a malformed record or an unexpected header."""
    # Spark reads any field equal to nullValue as null, even if quoted. A random sentinel that
    # never occurs in the data ensures that only missing fields become null.
    reader = spark.read.options(**_DIALECT, nullValue=uuid4().hex)
    return reader.csv(
        folder, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
