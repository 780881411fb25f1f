"""Detect logins used concurrently at different stations."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    to_date,
    unix_date,
    when,
)

from forecourt.functions.clock import MINUTES_PER_DAY, duration, slot_number
from forecourt.functions.flags import holds
from forecourt.operators.joins import attach
from forecourt.sales.lines import live_lines
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize

_DATE_KEYS = ["attendant_id", "sale_date"]
_SLOT_KEYS = ["attendant_id", "slot"]


def concurrent_logins(
    spark: SparkSession, source: Source, minutes: int = 10
) -> DataFrame:
    """Find dates on which a login made sales at different companies at most ``minutes`` apart.

    To avoid pairwise comparisons, lines are bucketed into time slots of that length. Each line is
    checked against aggregates of its own slot and the two adjacent slots.
    """
    lines = materialize(
        live_lines(open_tables(spark, source))
        .dropna(subset=["attendant_id", "sold_at"])
        .select("attendant_id", "company_id", "sold_at")
    ).withColumns(
        {"sale_date": to_date("sold_at"), "slot": slot_number("sold_at", minutes)}
    )
    candidate_dates = materialize(
        _find_multi_company_dates(lines, math.ceil(minutes / MINUTES_PER_DAY))
    )
    lines = lines.join(candidate_dates, _DATE_KEYS, "left_semi")

    max_gap = duration(minutes=minutes)
    has_conflict = holds(
        col("mixed")
        | (col("sold_at") - col("elsewhere_before") <= max_gap)
        | (col("elsewhere_after") - col("sold_at") <= max_gap)
    )
    return (
        attach(lines, _find_conflict_slots(lines), _SLOT_KEYS)
        .groupBy(_DATE_KEYS)
        .agg(
            count("*").alias("line_count"),
            count_if(has_conflict).alias("clashing_lines"),
            count_distinct(when(has_conflict, col("company_id"))).alias(
                "company_count"
            ),
            F.min(when(has_conflict, col("sold_at"))).alias("first_clash_at"),
        )
        .where("clashing_lines > 0")
    )


def _find_multi_company_dates(lines: DataFrame, days: int) -> DataFrame:
    """Return the dates for which a login has sales at multiple companies within ``days``.

    Only these dates can have conflicts. The window runs over one row per login and date.
    """
    daily_bounds = lines.groupBy(_DATE_KEYS).agg(
        F.min("company_id").alias("lowest"), F.max("company_id").alias("highest")
    )
    attendant_window = Window.partitionBy("attendant_id").orderBy(
        unix_date("sale_date")
    )
    range_window = attendant_window.rangeBetween(-days, days)
    is_multi_company = F.min("lowest").over(range_window) != F.max("highest").over(
        range_window
    )
    return (
        daily_bounds.withColumn("roams", is_multi_company)
        .where("roams")
        .select(_DATE_KEYS)
    )


def _find_conflict_slots(lines: DataFrame) -> DataFrame:
    """Return each login's time slots that may contain conflicting lines.

    In a ``mixed`` (multi-company) slot, every line conflicts. A single-company slot gets the times
    of the login's last sale at another company in the previous slot and its first in the next slot.
    """
    company_slots = lines.groupBy(*_SLOT_KEYS, "company_id").agg(
        F.min("sold_at").alias("first_at"), F.max("sold_at").alias("last_at")
    )
    slots = company_slots.groupBy(_SLOT_KEYS).agg(
        (count("*") > 1).alias("mixed"), F.min("company_id").alias("only_company")
    )
    adjacent_slots = company_slots.selectExpr(
        "attendant_id",
        "company_id",
        "stack(2, slot + 1, last_at, NULL, slot - 1, NULL, first_at) AS (slot, before, after)",
    )
    adjacent_conflicts = (
        attach(adjacent_slots, slots.where("NOT mixed"), _SLOT_KEYS, "inner")
        .where("company_id <> only_company")
        .groupBy(*_SLOT_KEYS, "mixed")
        .agg(
            F.max("before").alias("elsewhere_before"),
            F.min("after").alias("elsewhere_after"),
        )
    )
    mixed_slots = slots.where("mixed").drop("only_company")
    return adjacent_conflicts.unionByName(mixed_slots, allowMissingColumns=True)
