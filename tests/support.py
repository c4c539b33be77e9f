"""Helpers for building small test inputs and comparing results. All rows are synthetic."""

import io
import itertools
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.reports import create_report_df
from tillhouse.sources.schemas import INPUTS

STORES = [
    {"store_id": 1, "store_name": "Лавка", "city": "Ильва", "region": "Север"},
    {"store_id": 2, "store_name": "Лавка", "city": "Ильва", "region": "Север"},
    {"store_id": 3, "store_name": "Склад", "city": "Ильва", "region": "Юг"},
    {"store_id": 4, "store_name": None, "city": None, "region": None},
]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_sale(sale_id: int, **overrides) -> dict:
    """Build a valid raw sale row, with optional field overrides."""
    return {
        "sale_id": sale_id,
        "store_id": 1,
        "item_id": 10,
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "sale_ts": utc("2024-03-10 12:00"),
        "customer_email": "ann@shop.example",
        "received_ts": utc("2024-03-10 12:01"),
    } | overrides


def make_correction(
    correction_id: int, sale_id: int, change_type="upsert", **overrides
) -> dict:
    """Build a correction row containing a valid sale, with optional field overrides."""
    change_metadata = {"correction_id": correction_id, "change_type": change_type}
    return (
        make_sale(sale_id)
        | change_metadata
        | {"changed_ts": utc("2024-03-11 09:00")}
        | overrides
    )


def make_order(order_id: int, **overrides) -> dict:
    """Build a valid exported order row, with optional field overrides."""
    return {
        "order_id": order_id,
        "store_id": 1,
        "region": "Север",
        "category": "Посуда",
        "price": 2.5,
        "qty": 2,
        "order_date": "2024-03-10 12:00:00",
        "is_promo": False,
    } | overrides


class InputFolder:
    """An input directory with one subdirectory per table, so tests can append files."""

    def __init__(self, path: Path):
        self.path = str(path)
        for table in INPUTS:
            self.add(**{table: STORES if table == "stores" else []})

    def add(self, **tables: list[dict]) -> str:
        """Append a Parquet file to each named table and return the input directory path."""
        for table, rows in tables.items():
            table_dir = Path(self.path, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUTS[table]))
            # Write, then rename atomically, so a running stream never reads a partial file.
            temp_path = table_dir / "_unfinished"
            parquet.write_table(arrow_table, temp_path)
            temp_path.rename(table_dir / f"{len(list(table_dir.iterdir())):04}.parquet")
        return self.path


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUTS:
            path = Path(input_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = records(result)
    by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match in any order, comparing floats to 10 digits."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert {f.name: f.type for f in actual_table.schema} == {
        f.name: f.type for f in expected_table.schema
    }
    assert actual_table.num_rows == expected_table.num_rows
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        if actual_table[name].equals(expected_table[name]):
            continue
        for row_index, (left, right) in enumerate(
            zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
        ):
            assert _values_match(left, right), [
                records(table.slice(row_index, 1))
                for table in (actual_table, expected_table)
            ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def visible_data_files(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden data file to its modification time."""
    files = {
        path.relative_to(directory): path
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def all_data_files(directory: str | Path) -> dict[Path, int]:
    """Map every Parquet and ORC file, including hidden ones, to its modification time."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.suffix in (".parquet", ".orc")
    )
    return {path: path.stat().st_mtime_ns for path in files}


def column(result: DataFrame | pa.Table, name: str) -> list:
    """Return a column's values in ascending order, nulls last."""
    values = [row[name] for row in records(result)]
    return sorted(values, key=lambda value: (value is None, value))


def create_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the declared schema of an input table."""
    return create_report_df(spark, rows, INPUTS[table])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_file_codecs(directory: str | Path) -> set[str]:
    """Read compression codecs from file metadata without Spark, skipping empty Parquet files."""
    codecs = set()
    for path in (Path(directory, name) for name in visible_data_files(directory)):
        if path.suffix == ".orc":
            codecs.add(orc.ORCFile(path).compression)
        elif (footer := parquet.read_metadata(path)).num_rows:
            codecs.add(footer.row_group(0).column(0).compression)
    return {codec.lower() for codec in codecs}


class Stopped(Exception):
    """Raised to simulate a process crash."""


def fail_on_call(target, name: str, call_number: int = 1, *, after: bool = False):
    """Return a patch that raises ``Stopped`` on a function's nth call, before or after it runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, name, wrapper)
