"""Tests that benchmarks measure real output that uses the reported layout and matches the source."""

import csv
from pathlib import Path

import pytest
from pyarrow import parquet

from tests.support import (
    rows_by_key,
    records,
    run_sql,
    make_sale,
    read_file_codecs,
    visible_data_files,
)
from tillhouse.benchmarks import advice, duckdb_sql, files, sorting, tables, trials
from tillhouse.benchmarks.questions import PRICE_PER_CATEGORY
from tillhouse.errors import InvalidArgument, UnsupportedLayout, VerificationFailed
from tillhouse.session import temporary_settings
from tillhouse.sources import catalog
from tillhouse.sources.inputs import read_input
from tillhouse.sources.layouts import ORC_ZSTD, Layout, parse_layouts


def get_query_totals(input_dir: str, query: str) -> tuple[int, int, float]:
    """Return the group count, total row count and total amount of an aggregate query."""
    sql = f"SELECT count(*), sum(n)::BIGINT, sum(s::DECIMAL(20, 2))::DOUBLE FROM ({query})"
    return tuple(records(run_sql(input_dir, sql))[0].values())


def stored_bytes(directory: str) -> int:
    return sum(
        Path(directory, name).stat().st_size for name in visible_data_files(directory)
    )


def read_saved_report(lake, name: str) -> list[dict]:
    (file,) = visible_data_files(lake.path("reports", name))
    with open(lake.path("reports", name, file), encoding="utf-8") as report:
        return list(csv.DictReader(report))


def test_format_benchmark_totals_match_across_layouts(spark, small_dir, lake, capsys):
    report_df = files.format_codec_benchmark(spark, small_dir, lake.root)
    report = rows_by_key(report_df, "file_format", "codec")
    expected = get_query_totals(small_dir, duckdb_sql.PAID_PER_STORE_SQL)
    assert len(report) == 6
    for (file_format, codec), row in report.items():
        output_dir = lake.path("benchmarks/format_codec", f"{file_format}_{codec}")
        assert (row["store_groups"], row["row_count"], row["net_paid"]) == expected
        assert read_file_codecs(output_dir) == {codec}
        assert row["size_mb"] == stored_bytes(output_dir) / 1e6
        assert min(row["write_s"], row["agg_first_s"], row["agg_next_s"]) > 0
    assert "agg_next_s" in capsys.readouterr().out


def test_compression_study_ranks_codecs(spark, medium_dir):
    report = rows_by_key(files.parquet_compression_study(spark, medium_dir), "codec")
    (source_totals,) = records(
        run_sql(medium_dir, "SELECT count(*) n, sum(qty) qty FROM store_orders")
    )
    levels = {codec: row["codec_level"] for codec, row in report.items()}
    assert levels == {"none": None, "snappy": None, "lz4": None, "zstd": 3, "gzip": 9}
    assert report["none"]["size_rank"] == 5
    for row in report.values():
        assert (row["row_count"], row["qty_total"]) == (
            source_totals["n"],
            source_totals["qty"],
        )
        assert row["ratio"] == pytest.approx(
            report["none"]["size_mb"] / row["size_mb"], abs=0.005
        )
        faster_trials = [
            other for other in report.values() if other["write_s"] < row["write_s"]
        ]
        assert row["write_rank"] == 1 + len(faster_trials)


def test_brotli_is_rejected_before_any_write(spark, small_dir, lake):
    with pytest.raises(UnsupportedLayout, match="brotli"):
        files.parquet_compression_study(spark, small_dir, lake.root, with_brotli=True)
    assert not visible_data_files(lake.root)


def test_read_write_benchmark_saves_report_and_file_list(spark, awkward_dir, lake):
    report = records(files.format_read_write_benchmark(spark, awkward_dir, lake.root))
    _, row_count, price_total = get_query_totals(
        awkward_dir, duckdb_sql.PRICE_PER_CATEGORY_SQL
    )
    assert [(row["row_count"], row["price_total"]) for row in report] == [
        (row_count, price_total)
    ] * 10
    saved_report = read_saved_report(lake, "read_write")
    assert [float(row["read_s"]) for row in saved_report] == [
        row["read_s"] for row in report
    ]
    listed_files = spark.read.csv(
        lake.path("reports/read_write_files"), header=True
    ).collect()
    assert sum(int(file.size_bytes) for file in listed_files) == stored_bytes(
        lake.path("benchmarks")
    )


def test_higher_compression_level_reduces_size(spark, medium_dir):
    layouts = [layout for layout in files.LEVEL_LAYOUTS if layout.level != 3]
    report = records(files.codec_level_sweep(spark, medium_dir, tried=layouts))
    assert len({(row["row_count"], row["quantity_total"]) for row in report}) == 1
    assert [row["size_vs_level1"] for row in report if row["codec_level"] == 1] == [
        1,
        1,
        1,
    ]
    assert all(row["size_vs_level1"] < 1 for row in report if row["codec_level"] == 9)


def test_sorted_output_preserves_totals_and_splits_duplicates_across_files(
    spark, inputs, lake
):
    sales = [make_sale(0)] * 30_000 + [
        make_sale(n, item_id=n * 7919 % 500) for n in range(1, 10_000)
    ]
    input_dir = inputs.add(raw_sales=sales)
    report_df = sorting.sort_order_study(
        spark, input_dir, lake.root, orders=["item_id"], writers=2
    )
    report = report_df.collect()
    assert [(row.sort_order, row.row_count, row.quantity_total) for row in report] == [
        ("unsorted", len(sales), len(sales)),
        ("item_id", len(sales), len(sales)),
    ]
    assert report[1].size_vs_unsorted == report[1].size_bytes / report[0].size_bytes
    output_dir = Path(lake.path("benchmarks/sort_orders/item_id"))
    parts = [
        parquet.read_table(output_dir / name).to_pandas()
        for name in visible_data_files(output_dir)
    ]
    assert len(parts) == report[0].file_count
    assert all(
        part.item_id.is_monotonic_increasing and 0 in set(part.sale_id)
        for part in parts
    )


def test_table_load_is_idempotent(spark, small_dir, lake):
    tables.lake_table_load(spark, small_dir, lake.root)
    (row,) = tables.lake_table_load(spark, small_dir, lake.root).collect()
    expected = get_query_totals(small_dir, duckdb_sql.PAID_PER_STORE_SQL)
    assert (row.store_groups, row.row_count, row.net_paid) == expected
    table_dir = catalog.get_table_location(spark, "lakehouse.store_sales").removeprefix(
        "file:"
    )
    assert (read_file_codecs(table_dir), stored_bytes(table_dir)) == (
        {"zstd"},
        row.size_bytes,
    )
    assert read_saved_report(lake, "table_load")[0]["source_rows"] == str(row.row_count)


def test_table_matrix_reports_requested_codec_names(spark, awkward_dir, lake):
    layouts = parse_layouts("parquet:none orc:gzip")
    report_df = tables.lake_table_codec_matrix(
        spark, awkward_dir, lake.root, tried=layouts
    )
    expected = get_query_totals(awkward_dir, duckdb_sql.PRICE_PER_CATEGORY_SQL)
    assert (
        report_df.select("category_groups", "row_count", "price_total").collect()
        == [expected] * 2
    )
    assert [row["codec"] for row in read_saved_report(lake, "table_codec_matrix")] == [
        "none",
        "gzip",
    ]
    table_dir = catalog.get_table_location(
        spark, "lakehouse.orders_orc_gzip"
    ).removeprefix("file:")
    assert read_file_codecs(table_dir) == {"zlib"}


def test_load_fails_on_row_count_mismatch(spark, small_dir, lake):
    orders_df = read_input(spark, small_dir, "store_orders")
    with pytest.raises(VerificationFailed, match="not 1$"):
        tables.run_load_trial(
            lake, "miscount.orders", ORC_ZSTD, orders_df, 1, PRICE_PER_CATEGORY
        )


@pytest.mark.parametrize(("writers", "splits"), [(None, 1), (3, 3)])
def test_cached_input_repartitions_by_block_only_on_request_and_unpersists(
    spark, writers, splits
):
    row_count = 100_000
    with trials.cached_write_input(
        spark.range(row_count, numPartitions=1), writers
    ) as cached_df:
        ids = cached_df.toArrow()["id"].to_pylist()
        assert trials.count_splits_and_rows(cached_df) == (splits, row_count)
    assert sorted(ids) == list(range(row_count))
    assert ids[: trials.SAMPLE_BLOCK_ROWS] == list(range(trials.SAMPLE_BLOCK_ROWS))
    assert not cached_df.is_cached


def test_recommended_layout_depends_on_workload_cost_weights():
    fastest, balanced, smallest = parse_layouts(
        "parquet:snappy parquet:zstd parquet:gzip"
    )
    metrics = {
        fastest: {"size_bytes": 200, "write_s": 1.0, "read_s": 1.0},
        balanced: {"size_bytes": 105, "write_s": 1.2, "read_s": 1.1},
        smallest: {"size_bytes": 100, "write_s": 6.0, "read_s": 1.5},
    }
    recommendations = {
        workload: advice.recommend_layout(metrics, weights)
        for workload, weights in advice.COST_WEIGHTS.items()
    }
    assert recommendations == {
        "hot": fastest,
        "balanced": balanced,
        "archive": smallest,
    }


def test_advisor_writes_full_tables_in_recommended_layouts(spark, medium_dir, lake):
    layouts = parse_layouts("parquet:none parquet:zstd")
    report_df = advice.codec_advisor(
        spark, medium_dir, lake.root, tried=layouts, trial_fraction=0.5
    )
    recommendations = rows_by_key(report_df, "dataset", "use")
    assert len(recommendations) == 9
    for (table, workload), row in recommendations.items():
        assert row["stored_rows"] == run_sql(medium_dir, f"FROM {table}").num_rows
        assert row["stored_bytes"] == stored_bytes(row["stored_at"])
        assert workload != "archive" or read_file_codecs(row["stored_at"]) == {"zstd"}


def test_recommended_layout_is_written_once_and_overwrites_previous_output(
    spark, small_dir, lake, monkeypatch
):
    orders_df = read_input(spark, small_dir, "store_orders")
    written_layouts = []
    original_write = Layout.write
    monkeypatch.setattr(
        Layout,
        "write",
        lambda *args: (written_layouts.append(args[0]), original_write(*args)),
    )
    layouts = parse_layouts("parquet:none parquet:zstd")
    recommendations = advice.write_recommended_layouts(
        lake, "orders", orders_df, layouts
    )
    assert written_layouts == list(layouts)
    output_dirs = {Path(row["stored_at"]) for row in recommendations}
    assert set(Path(lake.path("advised/orders")).iterdir()) == output_dirs
    for path in output_dirs:
        output_df = spark.read.parquet(str(path))
        assert (
            output_df.count() == orders_df.count()
            and orders_df.exceptAll(output_df).isEmpty()
        )
    subset_df = orders_df.where("order_id % 2 = 0")
    for row in advice.write_recommended_layouts(lake, "orders", subset_df, layouts):
        assert (
            spark.read.parquet(row["stored_at"]).count()
            == subset_df.count()
            < orders_df.count()
        )


def test_split_sizing_avoids_trailing_partial_task_wave(spark, lake):
    cores = spark.sparkContext.defaultParallelism
    path = lake.path("numbers")
    spark.range(1_000, numPartitions=2 * cores + 1).write.parquet(path)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5m"}):
        scan_df = spark.read.parquet(path)
        with trials.whole_waves(scan_df), trials.cached_write_input(
            scan_df
        ) as cached_df:
            splits, row_count = trials.count_splits_and_rows(cached_df)
        assert splits <= cores and row_count == 1_000
        assert trials.count_splits_and_rows(scan_df) == (cores + 1, 1_000)


def test_ten_percent_sample_estimates_size_within_ten_percent(spark, large_dir, lake):
    layouts = parse_layouts("parquet:snappy orc:zstd")
    sales_df = read_input(spark, large_dir, "raw_sales")
    estimates = advice.sampled_size_estimate(spark, large_dir, tried=layouts).collect()
    for layout, row in zip(layouts, estimates, strict=True):
        _, write_metrics = trials.write_copy(lake, "whole", sales_df, layout)
        assert row.sample_rows < 0.15 * row.total_rows
        assert row.estimated_bytes == pytest.approx(
            write_metrics["size_bytes"], rel=0.1
        )


@pytest.mark.parametrize(
    ("folder", "fraction"), [("small_dir", 0.1), ("large_dir", 0.005)]
)
def test_small_sample_fraction_is_respected_and_flagged_unreliable(
    spark, request, folder, fraction
):
    input_dir = request.getfixturevalue(folder)
    estimates_df = advice.sampled_size_estimate(
        spark, input_dir, tried=[ORC_ZSTD], fraction=fraction
    )
    row = estimates_df.first()
    assert row.sample_rows < 3 * fraction * row.total_rows
    assert not row.reliable and (row.estimated_bytes is None) == (row.sample_rows == 0)


def test_compression_level_does_not_leak_into_later_writes(spark, medium_dir, lake):
    sales_df = read_input(spark, medium_dir, "raw_sales")
    default_layouts = parse_layouts("parquet:zstd parquet:gzip")

    def measure_sizes() -> list[int]:
        return [
            trials.write_copy(lake, "plain", sales_df, layout)[1]["size_bytes"]
            for layout in default_layouts
        ]

    sizes_before = measure_sizes()
    files.codec_level_sweep(
        spark, medium_dir, tried=parse_layouts("parquet:zstd:9 parquet:gzip:1")
    )
    assert measure_sizes() == sizes_before


def test_table_load_uses_given_root_and_rejects_schema_located_outside_it(
    spark, inputs, lake
):
    for root in (lake.path("one"), lake.path("one more")):
        tables.lake_table_load(spark, inputs.path, root)
        assert catalog.get_table_location(spark, "lakehouse.store_sales").startswith(
            f"file:{root}/"
        )
    spark.sql("CREATE SCHEMA theirs")
    with pytest.raises(InvalidArgument, match="outside"):
        tables.lake_table_load(spark, inputs.path, lake.root, schema_name="theirs")
