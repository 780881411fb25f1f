"""Estimate the effect of prizes and goals on fuel sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    struct,
)

from forecourt.functions.amounts import sum_litres
from forecourt.functions.clock import truncate_to_month
from forecourt.models.regression import fit_clustered_ols
from forecourt.operators.joins import attach, with_group_aggregates
from forecourt.plans.periods import distinct_plan_products, plan_days
from forecourt.rules import Netting
from forecourt.sales.days import DAY_KEYS
from forecourt.sales.lines import live_lines, raw_fuel_lines
from forecourt.sales.returns import with_net_amounts
from forecourt.sources.tables import SalesTables, Source, open_tables

# Maps each plan parameter to the multiplier that makes it 10% more generous.
LEVERS = {"prize": 1.1, "count_goal": 0.9, "product_goal": 0.9, "total_goal": 0.9}

_Z_95 = 1.96


def incentive_effect_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each plan parameter's effect on an attendant's daily fuel volume, net of returns.

    Uses difference-in-differences: a station's month-over-month change in volume is regressed on
    the change in its plans, after subtracting that month's chain-wide average change. The estimate
    is causal only if plans were not changed in anticipation of a station's sales.

    Returns one row per ``lever``. ``elasticity`` is the percent change in volume per 1% change in
    the lever. ``extra_volume`` is the additional litres per attendant day from multiplying the
    lever by ``factor``, with a 95% confidence interval based on standard errors clustered by
    station. Estimates are null where the plans vary too little to identify an effect.
    """
    changes = _compute_relative_changes(
        _aggregate_station_months(open_tables(spark, source))
    )
    slopes = fit_clustered_ols(changes, "volume", list(LEVERS), cluster="company_id")
    lever_structs = [
        struct(
            lit(lever).alias("lever"),
            lit(factor).alias("factor"),
            lit(slopes[lever].estimate).cast("double").alias("elasticity"),
            lit(slopes[lever].std_error).cast("double").alias("std_error"),
        )
        for lever, factor in LEVERS.items()
    ]
    sample_stats = changes.agg(
        count_distinct("company_id").alias("stations"),
        count("*").alias("comparisons"),
        avg("typical_volume").alias("typical_volume"),
    )

    def extra_volume(z_score: float) -> Column:
        elasticity = col("elasticity") + z_score * col("std_error")
        return col("typical_volume") * (F.pow("factor", elasticity) - 1)

    ci_bounds = (extra_volume(-_Z_95), extra_volume(_Z_95))
    return sample_stats.select(inline(array(*lever_structs)), "*").withColumns(
        {
            "extra_volume": extra_volume(0),
            "extra_volume_low": least(*ci_bounds),
            "extra_volume_high": greatest(*ci_bounds),
        }
    )


def _aggregate_station_months(tables: SalesTables) -> DataFrame:
    """Average the logs of attendants' daily volumes and of the levers per company and month.

    Overlapping plans all pay out, so each date uses the sum of their prizes and the minimum of each
    goal. Plans without fuel products are excluded.
    """
    plan_products = tables.goal_plans.select(
        "plan_id", explode(distinct_plan_products()).alias("product_id")
    )
    fuel_plans = plan_products.join(tables.fuel_products, "product_id", "left_semi")
    daily_levers = (
        plan_days(
            tables.replace(
                goal_plans=tables.goal_plans.join(fuel_plans, "plan_id", "semi")
            )
        )
        .dropna(subset=list(LEVERS))
        .where(least(*LEVERS) > 0)
        .groupBy("company_id", "business_date")
        .agg(
            *[
                (F.sum if name == "prize" else F.min)(name).alias(name)
                for name in LEVERS
            ]
        )
    )
    return (
        live_lines(
            tables, with_net_amounts(raw_fuel_lines(tables), tables, net=Netting.ONCE)
        )
        .dropna(subset="attendant_id")
        .groupBy(*DAY_KEYS)
        .agg(sum_litres("net_quantity").alias("volume"))
        .where("volume > 0")
        .transform(attach, daily_levers, ["company_id", "business_date"], "inner")
        .groupBy("company_id", truncate_to_month("business_date").alias("month_start"))
        .agg(
            avg(col("volume").cast("double")).alias("typical_volume"),
            *[avg(log(name)).alias(name) for name in (*LEVERS, "volume")],
        )
    )


def _compute_relative_changes(station_months: DataFrame) -> DataFrame:
    """Return each station's month-over-month changes minus the chain-wide average changes."""
    measures = (*LEVERS, "volume")
    window = Window.partitionBy("company_id").orderBy("month_start")
    changes = station_months.withColumns(
        {name: col(name) - lag(name).over(window) for name in measures}
        | {
            "follows_on": lag("month_start").over(window)
            == add_months("month_start", -1)
        }
    ).where("follows_on")
    chain_averages = {f"chain_{name}": avg(name) for name in measures}
    return with_group_aggregates(
        changes, ["month_start"], **chain_averages
    ).withColumns({name: col(name) - col(f"chain_{name}") for name in measures})
