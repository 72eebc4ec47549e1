"""Tests for the command-line interface."""

import pytest

from riskloom.cli import main
from riskloom.jobs import JOBS


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_job_accepts_parameters_and_writes_output(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "multi_period_lookback_stats",
            small_dir,
            str(tmp_path),
            "--set",
            "periods=[2,9]",
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "multi_period_lookback_stats"))
    assert {row.period for row in output_df.collect()} == {2, 9}


def test_streaming_job_writes_tables_to_output_dir(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "stream_daily_delinquency",
            small_dir,
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert (tmp_path / "daily_delinquency" / "progress" / "commits" / "0").exists()


def test_rejects_unknown_parameter(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "status_roll_rates", small_dir, "--set", "period=3"])
    assert "has no parameter period" in capsys.readouterr().err


def test_build_fails_and_reports_missing_input_file(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["build", str(tmp_path), str(tmp_path / "out")])
    assert "bureau_balance.csv" in capsys.readouterr().err
