"""Test the command-line interface of the corpus jobs."""

import inspect

from tests.llm.corpus import stored_rows
from tillhouse.cli import build_parser, main
from tillhouse.llm.jobs import CORPUS_PROGRAM


def test_help_covers_all_jobs_and_options():
    help_text = build_parser(CORPUS_PROGRAM).format_help()
    assert [name for name in CORPUS_PROGRAM.jobs if f"  {name} " not in help_text] == []
    signatures = map(inspect.signature, CORPUS_PROGRAM.jobs.values())
    parameters = {name for signature in signatures for name in signature.parameters}
    assert parameters - {"spark"} == CORPUS_PROGRAM.parameter_help.keys()


def test_sharding_job_respects_cli_options(keep_time_zone, small_dir, tmp_path, capsys):
    output_dir = tmp_path / "shards.parquet"
    command = [
        "sharded_documents",
        "--input-dir",
        small_dir,
        "--folder",
        str(output_dir),
    ]
    assert main([*command, "--shards", "3", "--seed", "7"], CORPUS_PROGRAM) == 0
    rows = stored_rows(str(tmp_path), "shards")
    assert {row["shard"] for row in rows} == {0, 1, 2}
    assert len(rows) == len(stored_rows(small_dir, "documents"))
    assert main(command, CORPUS_PROGRAM) == 1
    assert "not empty" in capsys.readouterr().err
