"""Forecast each station's daily fuel volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    sequence,
    when,
)

from forecourt.functions.amounts import share, sum_litres
from forecourt.sales.lines import fuel_lines
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize

_KEYS = ["company_id", "business_date"]
_WEEK = 7
# Prior weight of the chain-wide weekday seasonality, in recent weeks of a station's own history.
_CHAIN_PATTERN_WEEKS = 8
# Weighted medians need integer weights. These decay from this value at ``last_known`` down to 1.
_FULL_WEIGHT = 1_000_000


def volume_forecast(
    spark: SparkSession,
    source: Source,
    last_known: date = date(2024, 3, 17),
    horizon_days: int = 14,
    half_life_days: float = 21.0,
) -> DataFrame:
    """Forecast each company's daily fuel volume after ``last_known`` from history up to that date.

    The forecast is the station's level times a weekday seasonal index, weighted mostly towards the
    chain's. All history is used, with weights that halve every ``half_life_days``. Levels and
    indices are medians, so they are robust to outliers such as a mistyped quantity or a closed day.
    The output also has the actual volume and a seasonal naive forecast that repeats the last known
    week.
    """
    day = col("business_date")
    is_history = day <= last_known
    weekday = F.weekday(day)
    decay = F.pow(0.5, datediff(lit(last_known), day) / half_life_days)
    weight = when(is_history & (day >= col("opened")), floor(_FULL_WEIGHT * decay) + 1)

    daily = fuel_lines(open_tables(spark, source)).groupBy(_KEYS)
    volumes = materialize(daily.agg(sum_litres("quantity").alias("volume")))
    days = _build_daily_series(volumes, last_known, horizon_days).withColumns(
        {"weight": coalesce(weight, lit(0)), "sold": greatest("volume", lit(0))}
    )
    seasonal_index = lit(_compute_chain_seasonality(days))[weekday]

    # Window partitions contain one row per date in the history and the forecast horizon.
    station_window = Window.partitionBy("company_id")
    weekday_window = Window.partitionBy("company_id", weekday)
    level = percentile(share("sold", seasonal_index), 0.5, col("weight"))
    effective_weeks = F.sum("weight").over(weekday_window) / _FULL_WEIGHT
    weekday_level = coalesce(level.over(weekday_window), lit(0))
    station_level = coalesce(level.over(station_window), lit(0))
    weighted_sum = (
        effective_weeks * weekday_level + _CHAIN_PATTERN_WEEKS * station_level
    )
    is_last_week = is_history & (day > last_known - timedelta(days=_WEEK))
    forecasts = days.select(
        *_KEYS,
        col("volume").alias("actual_volume"),
        F.max(when(is_last_week, col("volume")))
        .over(weekday_window)
        .alias("naive_volume"),
        (
            weighted_sum / (effective_weeks + _CHAIN_PATTERN_WEEKS) * seasonal_index
        ).alias("forecast_volume"),
    )
    return forecasts.where(~is_history)


def _build_daily_series(
    volumes: DataFrame, last_known: date, horizon_days: int
) -> DataFrame:
    """Build a zero-filled daily volume series for each company ``opened`` by ``last_known``.

    The series covers past dates with sales anywhere in the chain, the last known week and the
    forecast horizon.
    """
    history = volumes.where(col("business_date") <= last_known)
    start, end = (
        last_known + timedelta(days=offset) for offset in (1 - _WEEK, horizon_days)
    )
    dates = array_union(collect_set("business_date"), sequence(lit(start), lit(end)))
    return (
        history.groupBy("company_id")
        .agg(F.min("business_date").alias("opened"))
        .withColumn("dates", history.agg(dates).scalar())
        .select("company_id", "opened", explode("dates").alias("business_date"))
        .join(volumes, _KEYS, "left")
        .fillna(0, ["volume"])
    )


def _compute_chain_seasonality(days: DataFrame) -> list[float]:
    """Return the chain-wide seasonal index for each weekday.

    A station's index is its weighted median volume for the weekday divided by the mean of its
    weekday medians. The chain-wide index is the median across stations.
    """
    median = percentile("sold", 0.5, col("weight")).alias("usual")
    weekdays = days.groupBy(
        "company_id", F.weekday("business_date").alias("weekday")
    ).agg(median)
    station_index = share("usual", avg("usual").over(Window.partitionBy("company_id")))
    # Indices lie between 0 and 7, so rounding bounds the distinct values an exact median stores.
    indices = weekdays.select(
        "weekday", F.round(station_index, 3).alias("share")
    ).dropna()
    chain_indices = dict(indices.groupBy("weekday").agg(F.median("share")).collect())
    return [chain_indices.get(weekday, 1.0) for weekday in range(_WEEK)]
