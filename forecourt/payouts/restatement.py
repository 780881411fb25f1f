"""Restate payouts for closed months to account for late-arriving sale lines and returns."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnull, lead, lit, struct, when

from forecourt.functions.amounts import litres, money
from forecourt.functions.clock import truncate_to_month
from forecourt.functions.flags import holds
from forecourt.payouts.changed_days import refresh_days
from forecourt.rules import STANDARD_GOALS, Goals, Netting
from forecourt.sales.days import DAY_KEYS, Scorecard
from forecourt.sales.lines import raw_prize_lines, filter_registered
from forecourt.sales.returns import (
    transform_linked_lines,
    linked_returns,
    net,
    netting_terms,
    return_totals,
)
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import Output, resolve_output_folder
from forecourt.storage.tables import KeyedTable, PartitionedTable
from forecourt.storage.versions import VersionedTables

_KEYS = ["company_id", "attendant_id", "month_start"]
_KEY_SCHEMA = "company_id bigint, attendant_id bigint, month_start date"
_PAYOUTS_SCHEMA = (
    f"{_KEY_SCHEMA}, paid decimal(18,2), owed decimal(18,2), closed boolean"
)
_JOURNAL_SCHEMA = f"{_KEY_SCHEMA}, adjustment decimal(18,2), run_id string"


def late_change_adjustments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    through: date | None = None,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Compute clawbacks and additional payouts per company, attendant and closed month.

    ``<output>/payouts`` stores the amount ``paid`` at month end and the amount currently ``owed``.
    Only the unrecorded part of the difference is appended to ``<output>/journal``, so reruns are
    idempotent and later changes append only their delta.

    ``paid`` is derived from the load and return timestamps until the month is closed. ``through``
    restates and closes only the months up to and including that date's month. Their ``paid``
    amounts are then frozen, even if a sale is cancelled afterwards.

    ``<output>/restated_days`` stores the daily measures. A rerun uses checksums to detect station
    days with any changes, and rejoins only their lines and receipts.
    """
    output_dir = resolve_output_folder(spark, output)
    payouts = KeyedTable(
        output_dir / "payouts", _PAYOUTS_SCHEMA, _KEYS, "month_start", "company_id"
    )
    journal = PartitionedTable(output_dir / "journal", _JOURNAL_SCHEMA, "month_start")
    run_id = uuid.uuid4().hex

    measures_store = VersionedTables(output_dir / "restated_days")
    amounts = compute_paid_and_owed(open_tables(spark, source), goals, measures_store)
    _upsert_restated_payouts(payouts, amounts, through, run_id)
    differences = payouts.read().where("paid <> owed").drop("closed")
    adjustments = differences.withColumn("adjustment", money(col("owed") - col("paid")))
    _append_outstanding_adjustments(journal, adjustments, run_id)
    return adjustments


def compute_paid_and_owed(
    tables: SalesTables, goals: Goals, store: VersionedTables
) -> DataFrame:
    """Compute monthly payouts as of month end (``paid``) and from current data (``owed``).

    Both are derived from the daily measures in ``store``, which is refreshed first.
    """
    closing_scorecard = Scorecard(goals, "closing_")
    current_scorecard = Scorecard(goals)
    lines = _with_net_and_closing_quantities(raw_prize_lines(tables), tables).select(
        "sale_id",
        "product_id",
        "attendant_id",
        "sold_at",
        "line_cancelled",
        "net_quantity",
        "closing_quantity",
        (~_is_after_month_close(truncate_to_month("loaded_at"))).alias(
            "loaded_in_time"
        ),
    )
    measures = [
        *closing_scorecard.measures(col("loaded_in_time"), "closing_quantity"),
        *current_scorecard.measures(),
    ]
    config_fingerprint = repr((goals.min_line_quantity, dict(goals.tracked_products)))
    monthly_amounts = (
        refresh_days(store, tables, lines, measures, config_fingerprint)
        .read("days")
        .groupBy(*DAY_KEYS, "month_start")
        .agg(*closing_scorecard.pooled_measures(), *current_scorecard.pooled_measures())
        .groupBy(_KEYS)
        .agg(
            money(F.sum(closing_scorecard.goals_met()) * goals.prize).alias("paid"),
            money(F.sum(current_scorecard.goals_met()) * goals.prize).alias("owed"),
        )
    )
    return filter_registered(monthly_amounts, tables)


def _upsert_restated_payouts(
    payouts: KeyedTable, amounts: DataFrame, through: date | None, run_id: str
) -> None:
    """Upsert changed payouts, updating ``owed`` but preserving ``paid`` on rows already closed."""
    payouts.recover()
    existing = payouts.read().select(
        *_KEYS, struct("paid", "owed", "closed").alias("stored")
    )
    merged = amounts.join(existing, _KEYS, "full").fillna(0, ["paid", "owed"])
    if through is not None:
        merged = merged.where(col("month_start") <= through)
    was_closed = holds(col("stored.closed"))
    paid = when(was_closed, col("stored.paid")).otherwise(col("paid"))
    merged = merged.withColumns(
        {"paid": paid, "closed": was_closed | (through is not None)}
    )
    payouts.upsert(run_id, merged.where("NOT stored <=> struct(paid, owed, closed)"))


def _append_outstanding_adjustments(
    journal: PartitionedTable, adjustments: DataFrame, run_id: str
) -> None:
    """Append the deltas needed to reconcile the journal totals with ``adjustments``."""
    negated_entries = journal.read().select(
        *_KEYS, (-col("adjustment")).alias("adjustment")
    )
    outstanding = (
        adjustments.select(*_KEYS, "adjustment")
        .unionByName(negated_entries)
        .groupBy(_KEYS)
        .agg(F.sum("adjustment").alias("adjustment"))
        .where("adjustment <> 0")
    )
    journal.append(outstanding.withColumn("run_id", lit(run_id)))


def _is_after_month_close(event_month: Column) -> Column:
    """Return whether ``event_month`` is after the month of the sale. Nulls count as on time."""
    return holds(event_month > truncate_to_month("sold_at"))


def _with_net_and_closing_quantities(
    lines: DataFrame, tables: SalesTables
) -> DataFrame:
    """Add ``net_quantity`` (net of all returns) and ``closing_quantity`` (net as of month end).

    Each line's returns are aggregated into running totals with non-overlapping validity ranges,
    so the as-of join matches at most one row per line.
    """
    monthly_returns = (
        linked_returns(tables)
        .groupBy("line_id", truncate_to_month("returned_at").alias("known_from"))
        .agg(*netting_terms("quantity", "returned_quantity", Netting.PER_LINK))
    )
    line_window = Window.partitionBy("line_id").orderBy(asc_nulls_first("known_from"))
    running_totals = monthly_returns.select(
        col("line_id").alias("returned_line"),
        "known_from",
        lead("known_from").over(line_window).alias("outdated_from"),
        F.sum("net_quantity_times").over(line_window).alias("closing_quantity_times"),
        F.sum("net_quantity_back").over(line_window).alias("closing_quantity_back"),
    )
    as_of_condition = (
        (col("line_id") == col("returned_line"))
        & ~_is_after_month_close(col("known_from"))
        & (isnull("outdated_from") | _is_after_month_close(col("outdated_from")))
    )
    totals = return_totals(tables, net=Netting.PER_LINK)

    def join_return_totals(linked_lines: DataFrame) -> DataFrame:
        return linked_lines.join(running_totals, as_of_condition, "left").join(
            totals, "line_id", "left"
        )

    net_cols = {
        f"{prefix}_quantity": litres(net("quantity", prefix))
        for prefix in ("net", "closing")
    }
    return transform_linked_lines(lines, tables, join_return_totals).withColumns(
        net_cols
    )
