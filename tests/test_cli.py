"""Tests that the CLI exposes every job and forwards its options."""

import inspect

import pytest

from tests.support import make_sale, visible_data_files, utc
from tillhouse.cli import PARAMETER_HELP, build_parser, main
from tillhouse.jobs import JOBS
from tillhouse.sources.layouts import Layout

pytestmark = pytest.mark.usefixtures("keep_time_zone")


def parse(command: str):
    return build_parser().parse_args(command.split())


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert [name for name in JOBS if f"  {name} " not in help_text] == []


def test_every_option_has_help_text():
    parameters = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert parameters - {"spark"} == PARAMETER_HELP.keys()


def test_options_are_parsed_by_parameter_type():
    sweep = parse("codec_level_sweep --input-dir in --tried orc:zstd:1 PARQUET:gzip")
    assert sweep.tried == [Layout("orc", "zstd", 1), Layout("parquet", "gzip")]
    assert parse("layer_reconciliation --input-dir in").rebuild is True
    assert parse("layer_reconciliation --input-dir in --no-rebuild").rebuild is False
    assert parse("sales_sample --input-dir in --fraction 0.5").fraction == 0.5
    refresh = parse(
        "refresh_daily_revenue --input-dir a --lake-root b --received-after 2024-05-01"
    )
    assert refresh.received_after == utc("2024-05-01")


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("silver_sales", "--input-dir"),
        (
            "format_migration --input-dir in --layout orc:brotli",
            "orc has no codec 'brotli'",
        ),
    ],
)
def test_invalid_arguments_are_reported_before_session_starts(
    capsys, command, complaint
):
    with pytest.raises(SystemExit):
        parse(command)
    assert complaint in capsys.readouterr().err


def test_job_writes_dataset_and_prints_result(inputs, lake, capsys):
    input_dir = inputs.add(raw_sales=[make_sale(1, unit_price=12.34)])
    assert (
        main(["gold_daily_revenue", "--input-dir", input_dir, "--lake-root", lake.root])
        == 0
    )
    assert "|2024-03-10|1     |12.34" in capsys.readouterr().out
    assert visible_data_files(lake.path("gold/daily_revenue"))


def test_existing_output_dir_is_rejected_before_job_runs(inputs, lake, capsys):
    job_args = ["bronze_landing", "--input-dir", inputs.path, "--lake-root", lake.root]
    assert main([*job_args, "--to-csv", inputs.path]) == 1
    assert "exists already" in capsys.readouterr().err
    assert not visible_data_files(lake.root)


def test_sql_can_query_input_tables(inputs, capsys):
    sql = "SELECT city FROM raw_sales JOIN stores USING (store_id)"
    assert (
        main(
            [
                "query_inputs",
                "--input-dir",
                inputs.add(raw_sales=[make_sale(1)]),
                "--sql",
                sql,
            ]
        )
        == 0
    )
    assert "|Ильва|" in capsys.readouterr().out


def test_generated_data_can_be_used_as_benchmark_input(tmp_path, capsys):
    generated_path = str(tmp_path / "store_sales.parquet")
    report_dir = tmp_path / "report"
    assert (
        main(["synthetic_store_sales", "--rows", "120", "--to-parquet", generated_path])
        == 0
    )
    input_args = ["--input-dir", str(tmp_path)]
    benchmark_args = ["--tried", "orc:zstd", "--to-csv", str(report_dir)]
    assert main(["format_codec_benchmark", *input_args, *benchmark_args]) == 0
    assert "\norc,zstd,120,12," in "".join(
        file.read_text() for file in report_dir.glob("*.csv")
    )

    assert main(["ticket_amount_audit", *input_args]) == 1
    assert "ss_ext_tax should be double but is missing" in capsys.readouterr().err
