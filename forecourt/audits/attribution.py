"""Infer the likely attendant for lines that the report does not attribute to a real person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)

from forecourt.operators.ordering import (
    remaining_min,
    running_max,
    with_segmented_window_aggregates,
)
from forecourt.sales.lines import live_lines, with_attendant_flag
from forecourt.sales.stretches import sale_time_bucket, with_time_bucket_sizes
from forecourt.sources.tables import SalesTables, Source, open_tables


def unassigned_sales_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Propose an attendant for each live line with the shared login or no known attendant.

    The attendant comes from the assigned line nearest in time on the same receipt, falling back to
    the same till session. Ties are broken by the lowest ``line_id``. Lines without a timestamp get
    no proposal and are never used as candidates.

    Each session is shuffled once, then scanned forwards and backwards within its task.
    """
    tables = with_time_bucket_sizes(open_tables(spark, source), per="session_id")
    is_assigned = isnull("reason")

    def build_candidate(tie_breaker: Column) -> Column:
        candidate = struct(
            "sold_at", tie_breaker.alias("rank"), "line_id", "attendant_id"
        )
        return when(is_assigned & isnotnull("sold_at"), candidate)

    def key_by_time_gap(column: str) -> Column:
        gap = F.abs(col(f"{column}.sold_at") - col("sold_at")).alias("gap")
        return when(
            gap.isNotNull(), struct(gap, f"{column}.line_id", f"{column}.attendant_id")
        )

    # Candidates have a null reason, so they sort before unassigned lines with the same timestamp.
    prev_candidate = build_candidate(bitwise_not("line_id"))
    next_candidate = build_candidate(col("line_id"))
    unassigned_lines = with_segmented_window_aggregates(
        _with_unassigned_reason(tables),
        ["session_id"],
        ["sold_at", "reason", "line_id"],
        sale_time_bucket(),
        wanted=~is_assigned,
        like_rows=tables.receipt_lines,
        earlier=running_max(prev_candidate),
        later=remaining_min(next_candidate),
        earlier_on_receipt=running_max(prev_candidate, "sale_id"),
        later_on_receipt=remaining_min(next_candidate, "sale_id"),
    )
    nearest_match = coalesce(
        least(
            key_by_time_gap("earlier_on_receipt"), key_by_time_gap("later_on_receipt")
        ),
        least(key_by_time_gap("earlier"), key_by_time_gap("later")),
    )
    return unassigned_lines.select(
        "line_id",
        "company_id",
        "business_date",
        "reason",
        nearest_match["line_id"].alias("donor_line_id"),
        nearest_match["attendant_id"].alias("proposed_attendant_id"),
        nearest_match["gap"].cast("bigint").alias("gap_seconds"),
    )


def _with_unassigned_reason(tables: SalesTables) -> DataFrame:
    """Return live lines with the ``reason`` each is unassigned, or null for assigned lines."""
    reason = (
        when(col("attendant_id") == tables.codes.shared_login_id, "shared_login")
        .when(isnull("attendant_id"), "no_attendant")
        .when(~col("has_attendant"), "unknown_attendant")
    )
    lines = with_attendant_flag(live_lines(tables), tables)
    id_columns = ("line_id", "sale_id", "session_id", "company_id", "attendant_id")
    return lines.select(
        *id_columns,
        "business_date",
        "sold_at",
        "stretch_minutes",
        reason.alias("reason"),
    )
