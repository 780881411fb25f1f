"""Rank attendant days by anomaly score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    sqrt,
    when,
)

from forecourt.functions.flags import holds, is_not_cancelled
from forecourt.operators.joins import attach, with_match_flag
from forecourt.operators.ordering import with_row_number
from forecourt.rules import NEAR_MINIMUM_MARGIN, STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS
from forecourt.sales.lines import station_lines
from forecourt.sales.returns import linked_returns
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import materialize_observed

SIGNALS = ("near_minimum", "cancelled", "discounted", "returned")

# Prior weight, in lines, of the chain-wide rate when smoothing a station's baseline rate.
_CHAIN_RATE_LINES = 500


def gaming_anomaly_scores(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Score and rank every attendant day for review using four signals of goal gaming.

    The signals are fills just above the minimum, cancellations, manual discounts and subsequent
    returns. Each station's baseline rates are estimated from its own days and shrunk towards the
    chain-wide rates. ``<signal>_score`` is the number of standard deviations by which a day's count
    exceeds the baseline, so a day with few lines needs a higher rate to reach the same score.
    ``anomaly_score`` is the L2 norm of the four scores, and ``main_signal`` names the largest.
    Orphaned return links and returns that are undated or predate the sale are treated as data
    quality issues and are not counted as returns.
    """
    chain_rate_exprs = {
        signal: (F.sum(f"{signal}_lines") + 1) / (F.sum(f"{signal}_chances") + 2)
        for signal in SIGNALS
    }
    counts = _count_signals(open_tables(spark, source), goals)
    days, chain_rates = materialize_observed(counts, **chain_rate_exprs)

    def baseline_rate(signal: str) -> Column:
        events = F.sum(f"{signal}_lines") + lit(chain_rates[signal]) * _CHAIN_RATE_LINES
        return (events / (F.sum(f"{signal}_chances") + _CHAIN_RATE_LINES)).alias(
            f"{signal}_rate"
        )

    station_rates = days.groupBy("company_id").agg(*map(baseline_rate, SIGNALS))
    scores = {f"{signal}_score": _excess_deviance_score(signal) for signal in SIGNALS}
    anomaly_score = sqrt(sum(col(name) ** 2 for name in scores))
    main_signal = coalesce(
        *[
            when(col(f"{signal}_score") == greatest(*scores), signal)
            for signal in SIGNALS
        ]
    )
    scored = attach(days, station_rates, ["company_id"]).withColumns(scores)
    scored = scored.select(
        *DAY_KEYS,
        "line_count",
        *[f"{signal}_lines" for signal in SIGNALS],
        *scores,
        anomaly_score.alias("anomaly_score"),
        when(anomaly_score > 0, main_signal).alias("main_signal"),
    )
    return with_row_number(scored, [desc("anomaly_score"), *DAY_KEYS], "review_rank")


def _count_signals(tables: SalesTables, goals: Goals) -> DataFrame:
    """Count the eligible and flagged lines for each signal per attendant day."""
    not_cancelled = holds(is_not_cancelled())
    min_quantity = goals.min_line_quantity
    is_qualifying = not_cancelled & col("fuel") & (col("quantity") >= min_quantity)
    conditions = {
        "near_minimum": (
            is_qualifying,
            col("quantity") <= min_quantity + NEAR_MINIMUM_MARGIN,
        ),
        "cancelled": (lit(True), ~not_cancelled),
        "discounted": (not_cancelled, col("discount_direct") > 0),
        "returned": (not_cancelled, col("returned_at") >= col("sold_at")),
    }
    counts = []
    for signal, (is_eligible, is_flagged) in conditions.items():
        counts.append(count_if(is_eligible).alias(f"{signal}_chances"))
        counts.append(count_if(is_eligible & is_flagged).alias(f"{signal}_lines"))
    latest_returned_at = F.max("returned_at").alias("returned_at")
    returns = linked_returns(tables).groupBy("line_id").agg(latest_returned_at)
    return (
        station_lines(tables, tables.receipt_lines.join(returns, "line_id", "left"))
        .dropna(subset=list(DAY_KEYS))
        .transform(with_match_flag, tables.fuel_products, "product_id", "fuel")
        .groupBy(*DAY_KEYS)
        .agg(count("*").alias("line_count"), *counts)
    )


def _excess_deviance_score(signal: str) -> Column:
    """Return the binomial deviance residual if the count is higher than expected, otherwise 0.

    Unlike a plain z-score, this does not overstate a single rare event in a small sample.
    """
    events = col(f"{signal}_lines")
    trials = col(f"{signal}_chances")
    expected = trials * col(f"{signal}_rate")

    def log_term(observed: Column, fitted: Column) -> Column:
        return when(observed > 0, observed * log(observed / fitted)).otherwise(0)

    deviance = 2 * (
        log_term(events, expected) + log_term(trials - events, trials - expected)
    )
    return when(events > expected, sqrt(greatest(deviance, lit(0)))).otherwise(0)
