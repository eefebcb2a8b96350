"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from fractions import Fraction

import pytest

from fairway import cli
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("line", "options"),
    [
        (
            "pilotage-report d --ports A B --year 2024 --months 3",
            {"ports": ["A", "B"], "year": 2024, "months": [3]},
        ),
        (
            "pilotage-report d --months",
            {"months": [], "kinds": ("dn", "ln"), "output": None},
        ),
        ("relabel-csv report.csv", {"path": "report.csv", "data_dir": None}),
        (
            "report-snapshot-diff d --since 2024-02-01",
            {"since": datetime(2024, 2, 1, tzinfo=UTC)},
        ),
        (
            "order-volume-forecast d --first-month 2025-01-01",
            {"first_month": date(2025, 1, 1)},
        ),
        ("approx-shared-fleets d --threshold 0.6", {"threshold": Fraction(3, 5)}),
    ],
)
def test_parses_options_into_job_parameter_types(line, options):
    parsed = vars(cli.build_parser().parse_args(line.split()))

    assert {name: parsed[name] for name in options} == options


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()

    assert all(name in help_text for name in cli.discover_commands())


def test_previews_or_saves_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["relabel-counts", odd_dir])
    cli.main(["--save", str(tmp_path / "result"), "relabel-counts", odd_dir])

    assert "DROPPED" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql("relabel_counts", odd_dir).to_pylist(),
    )
