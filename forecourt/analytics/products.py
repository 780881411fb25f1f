"""Price history, volume growth and ABC classification per station and product, before returns."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from forecourt.functions.amounts import price_per_unit, share, sum_litres, sum_money
from forecourt.functions.flags import first_matching_label
from forecourt.operators.ordering import (
    desc_nulls_last,
    group_sum,
    running_count,
    running_sum,
    with_window_aggregates,
)
from forecourt.sales.lines import fuel_lines, live_lines
from forecourt.sources.tables import Source, open_tables

_STATION_PRODUCT_KEYS = ("company_id", "product_id")


def fuel_price_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build the pump price history per station and fuel as contiguous validity periods.

    The daily price is the mode of that day's line prices, with ties broken by the lowest price.
    Each window partition has at most one row per date.
    """
    price = price_per_unit("gross", places=2).alias("price")
    daily_prices = (
        fuel_lines(open_tables(spark, source))
        .where("quantity > 0 AND gross > 0")
        .groupBy(*_STATION_PRODUCT_KEYS, "business_date", price)
        .count()
        .groupBy(*_STATION_PRODUCT_KEYS, "business_date")
        .agg(min_by("price", struct(-col("count"), "price")).alias("price"))
    )
    product_window = Window.partitionBy(*_STATION_PRODUCT_KEYS)
    date_window = product_window.orderBy("business_date")
    periods = (
        daily_prices.withColumn(
            "changed", col("price") != lag("price").over(date_window)
        )
        .withColumn("period", count_if("changed").over(date_window))
        .groupBy(*_STATION_PRODUCT_KEYS, "period", "price")
        .agg(
            F.min("business_date").alias("valid_from"), count("*").alias("selling_days")
        )
    )
    valid_to = (
        lead("valid_from").over(product_window.orderBy("valid_from")).alias("valid_to")
    )
    return periods.select(
        *_STATION_PRODUCT_KEYS, "valid_from", valid_to, "price", "selling_days"
    )


def monthly_volume_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly volume, month-over-month growth and volume share per station and fuel.

    Window partitions have at most one row per month (growth) or per fuel in the catalogue (share).
    """
    volumes = (
        fuel_lines(open_tables(spark, source))
        .groupBy(*_STATION_PRODUCT_KEYS, "month_start")
        .agg(sum_litres("quantity").alias("volume"))
    )
    window = Window.partitionBy(*_STATION_PRODUCT_KEYS).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    previous = col("previous_volume")
    total_volume = F.sum("volume").over(Window.partitionBy("company_id", "month_start"))
    return (
        volumes.withColumn(
            "previous_volume", when(is_consecutive, lag("volume").over(window))
        )
        .withColumn(
            "growth", when(previous > 0, share(col("volume") - previous, previous))
        )
        .withColumn("fuel_share", share("volume", total_volume))
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank each company's products by revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenues = (
        live_lines(open_tables(spark, source))
        .dropna(subset="product_id")
        .groupBy(*_STATION_PRODUCT_KEYS)
        .agg(sum_money("gross").alias("revenue"))
        .where("revenue > 0")
    )
    ranked = with_window_aggregates(
        revenues,
        ["company_id"],
        [desc_nulls_last("revenue"), "product_id"],
        place=running_count(),
        so_far=running_sum("revenue"),
        total=group_sum("revenue"),
    )
    revenue_above = col("so_far") - col("revenue")
    abc_class = first_matching_label(
        A=revenue_above < col("total") * a_share,
        B=revenue_above < col("total") * b_share,
        otherwise="C",
    )
    return ranked.select(
        *revenues.columns,
        col("place").cast("int"),
        share("so_far", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
