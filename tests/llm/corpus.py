"""Helpers for building small test corpora. All texts, pages and labels are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.sources.reports import create_report_df


def random_text(seed: int, num_words: int, vocabulary_size: int = 5000) -> str:
    """Generate reproducible text consisting of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(num_words))


# Covers null, blank, irregularly spaced, mixed-script and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "  a b\tc\nd  ",
    "Ärger ÉTÉ straße Ωμέγα 東京タワー 🙂 no\u00a0break e\u0301",
    "nul\x00byte \x00\x00 <s></s><unk> <0x41> a▁b ▁ \ufffd\ufeff",
    "x" * 3000 + " " * 70 + "y",
    random_text(0, 60_000),
]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_report_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with sequential ids, plus a duplicate row and a null-id row."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id here")]


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("theirs")))


def stored_rows(input_dir: str, table_name: str) -> list[dict]:
    return parquet.read_table(Path(input_dir, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages", "benchmark", "embeddings"):
            conn.read_parquet(str(Path(input_dir, f"{table_name}.parquet"))).to_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()
