"""Attendant sales metrics, before returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, when

from forecourt.functions.amounts import litres, share, sum_litres
from forecourt.operators.joins import with_group_aggregates
from forecourt.rules import TRACKED_PRODUCTS
from forecourt.sales.days import attendant_fuel_lines
from forecourt.sales.lines import live_lines
from forecourt.sources.tables import Source, open_tables


def rolling_attendant_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily fuel volume per attendant, with rolling sums and a personal-best flag.

    Volumes are summed across stations. Each window partition has at most one row per date, even
    for a login shared by the whole chain.
    """
    daily_volumes = (
        attendant_fuel_lines(open_tables(spark, source))
        .groupBy("attendant_id", "business_date")
        .agg(sum_litres("quantity").alias("volume"))
        .withColumn("day_number", unix_date("business_date"))
    )
    attendant_window = Window.partitionBy("attendant_id").orderBy("day_number")
    last_7d = attendant_window.rangeBetween(-6, 0)
    last_28d = attendant_window.rangeBetween(-27, 0)
    prev_best = F.max("volume").over(
        attendant_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_volumes.select(
        "attendant_id",
        "business_date",
        "volume",
        litres(F.sum("volume").over(last_7d)).alias("volume_7d"),
        litres(F.sum("volume").over(last_28d)).alias("volume_28d"),
        count("*").over(last_28d).alias("days_28d"),
        coalesce(col("volume") > prev_best, lit(True)).alias("personal_best"),
    )


def tracked_fuel_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each attendant's monthly additive share of petrol volume with their peers' share."""
    lines = live_lines(open_tables(spark, source)).where(
        col("product_id").isin(*TRACKED_PRODUCTS.values())
        & col("attendant_id").isNotNull()
        & (col("quantity") > 0)
    )

    def sum_volume(product_id: int) -> Column:
        return sum_litres(when(col("product_id") == product_id, col("quantity")))

    fuel_mix = lines.groupBy("company_id", "attendant_id", "month_start").agg(
        *[
            sum_volume(product).alias(f"volume_{label}")
            for label, product in TRACKED_PRODUCTS.items()
        ]
    )
    additive = col("volume_gca")
    petrol = additive + col("volume_gc")
    with_station_totals = with_group_aggregates(
        fuel_mix,
        ["company_id", "month_start"],
        all_additive=F.sum(additive),
        all_petrol=F.sum(petrol),
    )
    return with_station_totals.select(
        *fuel_mix.columns,
        share(additive, petrol).alias("additive_share"),
        share(col("all_additive") - additive, col("all_petrol") - petrol).alias(
            "peer_share"
        ),
    )
