"""Tests for each job's command-line entry point."""

import pytest

from forecourt.jobs import adopt, backfill, report, stream
from forecourt.plans.catalog import all_plans
from tests.support import read_table


def bootstrap_lake(base_dir, input_dir):
    lake_args = ["--lake", f"{base_dir}/lake"]
    adopt.main(
        [
            *lake_args,
            "--cars",
            f"{input_dir}/silver_cars.parquet",
            "--state-table",
            input_dir,
        ]
    )
    return lake_args


def test_lists_each_report_with_its_description(capsys):
    report.main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: plan.__doc__ for name, plan in all_plans().items()}
