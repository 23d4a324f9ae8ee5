"""Tests for the CLI and job output directory resolution."""

from datetime import date
from types import SimpleNamespace

import pytest

from payrank import workspace
from payrank.catalog import JOBS
from payrank.cli import build_parser, main


def test_every_job_has_a_subcommand_with_typed_options():
    parser = build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "tables"]).job == name
    args = parser.parse_args(
        "model_scoring_job in --run-date 2020-02-29 --sizes 2 4".split()
    )
    assert (args.run_date, args.sizes, args.seed) == (date(2020, 2, 29), [2, 4], 1234)


def test_run_date_accepts_today():
    start_date = date.today()
    args = build_parser().parse_args("tier_scoring_job in --run-date today".split())
    assert start_date <= args.run_date <= date.today()


def test_command_writes_result_to_output_dir(spark, data, tmp_path):
    options = ["--output-dir", str(tmp_path), "--run-date", "2010-12-01"]
    main(["monthly_billing_calendar", data.path, *options])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 12


def test_output_dir_with_unrelated_files_is_not_overwritten(spark, data, tmp_path):
    (tmp_path / "persons").write_text("not ours")
    with pytest.raises(SystemExit, match="holds other files"):
        main(["person_json_export", data.path, "--output-dir", str(tmp_path)])
    assert (tmp_path / "persons").read_text() == "not ours"


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    folders = {workspace.resolve_output_folder(spark, None, "job") for _ in range(2)}
    assert len(folders) == 2
    assert all(spark.conf.get("spark.checkpoint.dir") in folder for folder in folders)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
