"""Tests that every job is discoverable, has default options, and is documented."""

from __future__ import annotations

import inspect
from pathlib import Path

from starplay.catalog import PACKAGES, get_default_options, jobs
from starplay.cli import main

ROOT = Path(__file__).resolve().parents[1]


def test_every_option_has_a_default():
    assert all(
        inspect.Parameter.empty not in get_default_options(job).values()
        for job in jobs().values()
    )


def test_every_job_is_documented_in_readme():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_every_sql_file_matches_a_job_in_the_same_package():
    package_by_job = {
        name: job.__module__.split(".")[1] for name, job in jobs().items()
    }
    for package in PACKAGES:
        for path in ROOT.glob(f"starplay/{package}/sql/*.sql"):
            assert package_by_job[path.stem.removesuffix("_without_keys")] == package


def test_cli_lists_and_describes_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    assert main(["jobs", "data_tests"]) == 0
    assert "--set min_plays=  (default: 10)" in capsys.readouterr().out
