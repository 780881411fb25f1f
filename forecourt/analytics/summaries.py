"""Chain-wide summaries built on mergeable aggregates, so no task has to collect a whole group."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from forecourt.functions.amounts import litres
from forecourt.sales.lines import fuel_lines, live_lines, standing_lines
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import Output, materialize, resolve_output_folder
from forecourt.storage.tables import publish_months

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A HyperLogLog sketch with 2^14 registers uses at most 16 KiB and has about 0.8% relative error.
_SKETCH_BITS = 14


def approx_fill_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate fill size percentiles per fuel, by month and across all months (a null month).

    The rank error is at most about ``1 / accuracy`` of the group's line count.
    """
    keys = ["product_id", "month_start"]
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = (
        fuel_lines(open_tables(spark, source))
        .groupingSets([keys, ["product_id"]], *keys)
        .agg(
            count("*").alias("line_count"),
            percentile_approx("quantity", probabilities, accuracy).alias("estimates"),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    estimates = aggregated.select(
        "*", explode(percentile_map).alias("percent_point", "quantity")
    )
    return estimates.select(*keys, "percent_point", "line_count", litres("quantity"))


def approx_product_reach(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Estimate distinct receipt and attendant counts by product and month, with all subtotals.

    One pair of sketches per product and month is stored in ``<output>/product_reach``, and all
    estimates are computed from that table. If ``months`` is given, only the sketches for the months
    containing those dates are refreshed.
    """
    sketches = (
        live_lines(open_tables(spark, source).booked_in(months))
        .dropna(subset="product_id")
        .groupBy("product_id", "month_start")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("sale_id", _SKETCH_BITS).alias("receipts"),
            hll_sketch_agg("attendant_id", _SKETCH_BITS).alias("attendants"),
        )
    )
    stored = publish_months(
        sketches, resolve_output_folder(spark, output) / "product_reach", months
    )
    return estimate_reach_from_sketches(stored)


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into the estimates of :func:`approx_product_reach`."""
    return sketches.cube("product_id", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("receipts")).alias("receipt_count"),
        hll_sketch_estimate(hll_union_agg("attendants")).alias("attendant_count"),
    )


def approx_heavy_sellers(
    spark: SparkSession, source: Source, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find heavy hitters: attendant-product pairs with at least ``min_share`` of all lines.

    Counts are exact. The more frequent a pair, the more partial aggregation reduces its rows before
    the shuffle.
    """
    keys = ["attendant_id", "product_id"]
    lines = standing_lines(open_tables(spark, source)).dropna(subset=keys)
    counts = materialize(lines.groupBy(keys).agg(count("*").alias("estimated_lines")))
    total = counts.select(F.sum("estimated_lines")).scalar()
    is_heavy_hitter = (
        col("estimated_lines") * min_share.denominator >= total * min_share.numerator
    )
    return counts.where(is_heavy_hitter).withColumn("total_lines", total)
