"""Publish the four stages of each company's monthly report and compute control totals."""

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, size

from forecourt.functions.amounts import litres, money
from forecourt.report.company import DETAIL_COLUMNS
from forecourt.report.grid import GRID_GOALS, build_calendar_grid
from forecourt.report.stages import awards_from_totals, totals_from_detail
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.lines import month_lines, raw_prize_lines, with_dimensions
from forecourt.sales.pricing import with_cost_and_net_amounts, with_unit_price
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import Output, resolve_output_folder
from forecourt.storage.versions import Version, VersionedTables

_REPORT_KEYS = ["company_id", "month_start"]
_ROW_KEYS = [*_REPORT_KEYS, "attendant"]


def report_pack_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    goals: Goals = STANDARD_GOALS,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Publish each company's monthly detail, totals, awards and grid, and return control totals.

    Each stage is built from the previous stage's stored table, and each control total is computed
    from the table it checks. As in the report, attendants with the same name are grouped together.
    A rerun overwrites all month partitions, or only those containing the dates in ``months``.

    The four tables are committed atomically as a new version (see :func:`open_report_packs`).
    Before the commit, or if the job fails, readers see the complete previous version.
    """
    tables = open_tables(spark, source).booked_in(months)
    lines = month_lines(tables, with_unit_price(raw_prize_lines(tables)))
    lines = with_dimensions(with_cost_and_net_amounts(lines, tables), tables)
    target_months = None if months is None else {day.replace(day=1) for day in months}

    with open_report_packs(
        spark, resolve_output_folder(spark, output).uri
    ).next_version() as pack:

        def write_stage(stage: str, df: DataFrame) -> DataFrame:
            return pack.write(stage, df, ["month_start"], target_months)

        detail = write_stage("detail", lines.select(*_REPORT_KEYS, *DETAIL_COLUMNS))
        totals = write_stage("totals", totals_from_detail(detail, _ROW_KEYS, goals))
        awards = write_stage("awards", awards_from_totals(totals, _ROW_KEYS, goals))
        write_stage("grids", build_calendar_grid(awards, _ROW_KEYS, mark_value=None))
    return compute_control_totals(pack)


def open_report_packs(
    spark: SparkSession, output: str | os.PathLike
) -> VersionedTables:
    """Open the versioned ``detail``, ``totals``, ``awards`` and ``grids`` tables in ``output``."""
    return VersionedTables(resolve_output_folder(spark, output) / "report_pack")


def compute_control_totals(pack: Version) -> DataFrame:
    """Compute the control totals that reconcile a pack's four stages, per company and month."""
    detail, totals, awards, grids = map(
        pack.read, ("detail", "totals", "awards", "grids")
    )
    row_count = count("*")
    prize_amount = money(F.sum(sum(col(f"{goal}_award") for goal in GRID_GOALS)))
    mark_count = F.sum(size(array_compact(array(grids.drop(*_ROW_KEYS).columns))))
    detail_volume = litres(F.sum("quantity"))
    totals_volume = litres(F.sum("total_volume"))
    return (
        _aggregate_per_report(
            detail, detail_lines=row_count, detail_volume=detail_volume
        )
        .join(
            _aggregate_per_report(
                totals, attendant_days=row_count, totals_volume=totals_volume
            ),
            _REPORT_KEYS,
            "full",
        )
        .join(
            _aggregate_per_report(awards, prize_amount=prize_amount),
            _REPORT_KEYS,
            "full",
        )
        .join(
            _aggregate_per_report(grids, grid_rows=row_count, grid_marks=mark_count),
            _REPORT_KEYS,
            "full",
        )
    )


def _aggregate_per_report(df: DataFrame, **metrics: Column) -> DataFrame:
    return df.groupBy(_REPORT_KEYS).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
