"""Tests for the CLI and the job list in the README."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

from forecourt import Goals
from forecourt.cli import build_parser, main
from forecourt.jobs import JOBS
from forecourt.report import daily_awards, sql
from forecourt.report.params import ReportParams
from tests.chains import ETHANOL, REGULAR
from tests.support import assert_matches_sql, to_sorted_rows


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    section = readme.partition("\n## Jobs")[2].partition("\n## ")[0]
    assert re.findall(r"^\| `(\w+)` \|", section, re.MULTILINE) == list(JOBS)


def test_every_job_has_subcommand_with_help():
    parser = build_parser()
    assert "incentive_report" in parser.format_help()
    assert [
        parser.parse_args([name, "--folder", "sales"]).job for name in JOBS
    ] == list(JOBS)


def test_cli_passes_options_to_job(spark, messy, tmp_path):
    options = f"""
        --company-id 2 --start-date 2024-01-16 --end-date 2024-03-10 --by-month
        --product-ids {ETHANOL} {REGULAR} --total-goal 99.5 --prize 2.50 --result-format csv
    """
    path_args = ["--folder", messy.location.path, "--result", str(tmp_path / "awards")]
    main(["daily_awards", *path_args, *options.split()])

    goals = Goals(total_goal=Decimal("99.5"), prize=Decimal("2.50"))
    period = (date(2024, 1, 16), date(2024, 3, 10))
    params = ReportParams(2, *period, [ETHANOL, REGULAR], goals, by_month=True)
    expected = daily_awards(spark, messy, params).fillna("")
    actual = spark.read.csv(
        str(tmp_path / "awards"), expected.schema, header=True
    ).fillna("")
    assert to_sorted_rows(actual) == to_sorted_rows(expected) != []


def test_cli_loads_and_queries_warehouse(spark, chain, tmp_path):
    chain.sell(400)
    source_path = str(chain.write(tmp_path / "in"))
    warehouse_path = str(tmp_path)
    result_path = f"{tmp_path}/grid"
    main(
        [
            "warehouse_load",
            "--folder",
            source_path,
            "--output",
            warehouse_path,
            "--sale-buckets",
            "2",
        ]
    )
    main(["incentive_report", "--warehouse", warehouse_path, "--result", result_path])
    assert (
        assert_matches_sql(
            spark.read.parquet(result_path), source_path, sql.INCENTIVE_REPORT
        )
        == 1
    )
