"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from toolcast.cli import build_parser, find_jobs, main


def test_job_discovery_includes_entry_points_and_excludes_readers():
    jobs = find_jobs()
    assert {
        "monthly_run_all_jobs",
        "stream_order_totals",
        "upgrade_horizon_scores",
    } <= jobs.keys()
    assert "read_ledger" not in jobs
    assert jobs.keys() <= set(build_parser().format_help().split())


def test_option_types_are_inferred_from_defaults():
    argv = "upgrade_model_grid_search --data-dir data --run-date 2024-01-05 --depths 3 6 --folds 5"
    options = build_parser().parse_args(argv.split())
    assert (options.run_date, options.depths, options.folds) == (
        date(2024, 1, 5),
        [3, 6],
        5,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["label_maturation_merge", "--data-dir", "data"])


def test_job_writes_output_and_fails_if_it_exists(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "calls")
    argv = [
        "upgrade_call_list",
        "--data-dir",
        small_dir,
        "--list-length",
        "1",
        "--output",
        output_path,
    ]
    argv += ["--run-date", "2023-06-15"]
    main(argv)
    assert spark.read.parquet(output_path).select("list_rank").distinct().collect() == [
        (1,)
    ]
    with pytest.raises(Exception, match="already exists"):
        main(argv)
