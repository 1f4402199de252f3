from __future__ import annotations

import re
from pathlib import Path

import pytest

from scoredesk.__main__ import get_available_jobs, main


def test_lists_all_jobs_with_descriptions(capsys):
    main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_available_jobs())
    assert all(line.endswith(".") for line in lines)


def test_catalogue_lists_all_jobs():
    catalogue = Path(__file__).parents[1].joinpath("JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", catalogue, re.MULTILINE) == list(
        get_available_jobs()
    )


def test_job_without_arguments_prints_help(capsys):
    main(["slowest_requests"])
    assert "--set limit=20" in capsys.readouterr().out


def test_job_runs_with_setting_overrides(spark, odd_dir, tmp_path):
    path = str(tmp_path / "result")
    main(["slowest_requests", odd_dir, "--set", "limit=2", "--save", path])
    assert {row.place for row in spark.read.parquet(path).collect()} == {1, 2}


@pytest.mark.parametrize(
    "argv",
    [
        ["no_such_job"],
        ["first_reply", "dir", "--set", "x=1"],
        ["first_reply", "--set", "x"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(argv):
    with pytest.raises(SystemExit):
        main(argv)
