"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from linkmill import cli


def test_job_writes_output_and_prints_metadata(
    spark, odd_dir, store_dir, tmp_path, capsys
):
    cli.main(
        [
            "filings_csv_load",
            "--data",
            odd_dir,
            "--store",
            store_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"release": 1, "staged_rows": 6}
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert set(cli.get_jobs()) <= set(re.findall(r"`(\w+)`", readme))
