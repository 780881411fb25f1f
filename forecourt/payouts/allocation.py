"""Allocation of prize costs to the sale lines that earned them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt.functions.amounts import from_cents, millilitres
from forecourt.operators.apportionment import apportion
from forecourt.operators.joins import attach
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS, Scorecard, netted_month_lines, explode_goals
from forecourt.sales.lines import filter_registered
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize, workspace


def prize_cost_allocation(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Allocate each prize in whole cents to the lines that earned it, pro rata by net quantity.

    Only lines with a positive net quantity are eligible: qualifying lines for the count goal, lines
    of each tracked product that meets the product goal, and all lines for the total goal. Leftover
    cents are assigned by the largest remainder method, with ties going to the lowest ``line_id``.
    """
    tables = open_tables(spark, source)
    scorecard = Scorecard(goals)
    net_quantity = col("net_quantity")
    product_volume = coalesce(
        *[
            when(col("product_id") == product_id, col(f"volume_{label}"))
            for label, product_id in goals.tracked_products.items()
        ],
        lit(None),
    )
    goal_met = scorecard.met()
    eligibility = {
        "count": goal_met["count"] & (net_quantity >= goals.min_line_quantity),
        "product": product_volume >= goals.product_goal,
        "total": goal_met["total"],
    }
    with workspace(spark) as persist_result:
        lines = netted_month_lines(tables).select(
            "line_id", *DAY_KEYS, "product_id", net_quantity
        )
        lines = materialize(lines)
        winning_days = (
            lines.groupBy(*DAY_KEYS)
            .agg(*scorecard.measures())
            .where(scorecard.goals_met() > 0)
        )
        eligible_lines = (
            attach(
                lines.where(net_quantity > 0),
                filter_registered(winning_days, tables),
                DAY_KEYS,
                "inner",
            )
            .select(
                "line_id",
                *DAY_KEYS,
                net_quantity,
                explode_goals(takes_part=eligibility),
            )
            .where("takes_part")
            .select(
                "line_id", "goal", *DAY_KEYS, millilitres(net_quantity).alias("weight")
            )
        )
        prize_cents = round(goals.prize * 100)
        allocations = apportion(
            eligible_lines, ["goal", *DAY_KEYS], "weight", "line_id", prize_cents
        )
        amount = from_cents(col("units")).alias("amount")
        return persist_result(allocations.select("line_id", "goal", *DAY_KEYS, amount))
