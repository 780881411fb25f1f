"""Detect sales that may have been manipulated to win prizes, and sample lines for manual review."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    row_number,
    try_divide,
    xxhash64,
)

from forecourt.functions.amounts import price_per_unit, share, sum_litres
from forecourt.functions.flags import holds, is_not_cancelled
from forecourt.operators.joins import attach, with_group_aggregates
from forecourt.operators.quantiles import cumulative_histogram, is_quantile
from forecourt.rules import NEAR_MINIMUM_MARGIN, STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS, attendant_fuel_lines
from forecourt.sales.lines import fuel_lines, station_lines
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize


def split_fill_suspects(
    spark: SparkSession,
    source: Source,
    margin: Decimal = NEAR_MINIMUM_MARGIN,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Find fills split into several lines, each at most ``margin`` above the minimum quantity.

    Splitting inflates progress towards the count goal. ``day_extra_lines`` is the number of
    qualifying lines the attendant gained from all split fills that day.
    """
    min_quantity = goals.min_line_quantity
    split_fills = (
        attendant_fuel_lines(open_tables(spark, source))
        .where(col("quantity").between(min_quantity, min_quantity + margin))
        .groupBy("sale_id", "product_id", "attendant_id", "company_id", "business_date")
        .agg(count("*").alias("line_count"), sum_litres("quantity").alias("volume"))
        .where("line_count > 1")
    )
    return with_group_aggregates(
        split_fills, DAY_KEYS, day_extra_lines=F.sum(col("line_count") - 1)
    )


def price_outliers(
    spark: SparkSession,
    source: Source,
    tolerance: Decimal = Decimal("0.2"),
    min_peers: int = 5,
) -> DataFrame:
    """Find fuel lines whose unit price deviates from the median by more than ``tolerance``.

    The median is computed per station, fuel and month, and ``tolerance`` is a fraction of it.
    """
    group_keys = ["company_id", "product_id", "month_start"]
    lines = materialize(
        fuel_lines(open_tables(spark, source))
        .where("quantity > 0 AND gross IS NOT NULL")
        .select(
            "line_id",
            *group_keys,
            price_per_unit("gross", places=3).alias("pump_price"),
        )
    )
    medians = (
        cumulative_histogram(lines, group_keys, "pump_price")
        .where(is_quantile(Fraction(1, 2)))
        .selectExpr(
            *group_keys, "pump_price AS usual_price", "group_rows AS peer_count"
        )
        .where((col("peer_count") >= min_peers) & (col("usual_price") > 0))
    )
    return (
        lines.join(medians, group_keys)
        .where(
            F.abs(col("pump_price") - col("usual_price"))
            > col("usual_price") * tolerance
        )
        .select(
            "line_id",
            "company_id",
            "product_id",
            "pump_price",
            "usual_price",
            "peer_count",
        )
    )


def cancellation_outliers(
    spark: SparkSession, source: Source, min_lines: int = 30, min_z_score: float = 3.0
) -> DataFrame:
    """Find attendants whose cancellation rate is significantly higher than their station's."""
    attendant_counts = (
        station_lines(open_tables(spark, source))
        .dropna(subset="attendant_id")
        .groupBy("company_id", "attendant_id")
        .agg(
            count("*").alias("line_count"),
            count_if(~holds(is_not_cancelled())).alias("cancelled_lines"),
        )
    )
    with_station_totals = with_group_aggregates(
        attendant_counts,
        ["company_id"],
        all_lines=F.sum("line_count").cast("double"),
        all_cancelled=F.sum("cancelled_lines").cast("double"),
    )
    # Binomial z-score, rearranged to divide only once so a score at the threshold stays exact.
    numerator = expr("cancelled_lines * all_lines - line_count * all_cancelled")
    denominator = expr("sqrt(line_count * all_cancelled * (all_lines - all_cancelled))")
    scores = with_station_totals.select(
        *attendant_counts.columns,
        share("all_cancelled", "all_lines").alias("company_rate"),
        try_divide(numerator, denominator).alias("z_score"),
    )
    return scores.where(
        (col("line_count") >= min_lines) & (col("z_score") >= min_z_score)
    )


def qualifying_line_sample(
    spark: SparkSession,
    source: Source,
    size: int = 20,
    seed: int = 0,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Uniformly sample ``size`` qualifying fuel lines per company and month, with sampling weights.

    Taking the lines with the lowest seeded hashes makes the sample deterministic for a given seed.
    Spark pushes the row number filter below the shuffle, so even a large stratum shuffles few rows.
    """
    stratum_keys = ["company_id", "month_start"]
    qualifying_lines = materialize(
        fuel_lines(open_tables(spark, source))
        .where(col("quantity") >= goals.min_line_quantity)
        .select("line_id", *stratum_keys)
    )
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        xxhash64(lit(seed), "line_id"), "line_id"
    )
    sample = qualifying_lines.withColumn(
        "turn", row_number().over(sample_window)
    ).where(col("turn") <= size)
    stratum_sizes = qualifying_lines.groupBy(stratum_keys).agg(
        count("*").alias("stratum_lines")
    )
    weight = share("stratum_lines", least("stratum_lines", lit(size)))
    return attach(sample.drop("turn"), stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )
