"""Predict before a shift whether the attendant will meet the total-volume goal."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    weekday,
)

from forecourt.models.logistic import fit_logistic_regression
from forecourt.operators.joins import attach
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS, gross_day_volumes
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize

_FEATURES = (
    "weekday_level",
    "own_level",
    "own_form",
    "own_hit_rate",
    "station_weekday_level",
)
# Number of zero-valued pseudo-observations that shrink short-history averages towards 0.
_PRIOR_DAYS = 1
_RECENT_WINDOW_DAYS = 10


def goal_attainment_scores(
    spark: SparkSession,
    source: Source,
    score_from: date = date(2024, 3, 1),
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Return the goal attainment probability and outcome per attendant day from ``score_from`` on.

    A logistic regression is trained on the days before ``score_from``. Its features are the
    weekday's mean log volume and the attendant's and station's performance on strictly earlier
    dates. Returns are ignored because they are not known at prediction time.
    """
    is_train = col("business_date") < score_from
    days = materialize(
        gross_day_volumes(open_tables(spark, source)).select(
            *DAY_KEYS,
            weekday("business_date").alias("weekday"),
            (col("volume") >= goals.total_goal).alias("met"),
            log1p(greatest("volume", lit(0))).alias("level"),
        )
    )
    baselines = (
        days.where(is_train).groupBy("weekday").agg(avg("level").alias("weekday_level"))
    )
    # Safe to broadcast: the lookup has at most seven rows.
    days = days.join(broadcast(baselines), "weekday", "left").fillna(
        0, ["weekday_level"]
    )
    days = materialize(
        _with_history_features(days.withColumn("excess", expr("level - weekday_level")))
    )
    probability = fit_logistic_regression(
        days.where(is_train), _FEATURES, "met", step=0.05
    )
    return days.where(~is_train).select(
        *DAY_KEYS, "met", probability.alias("probability")
    )


def _with_history_features(days: DataFrame) -> DataFrame:
    """Add averages over strictly earlier dates. Each window contains at most one row per date."""

    def trailing_mean(
        value: Column | str, *keys: str, lookback: int | None = None
    ) -> Column:
        start = Window.unboundedPreceding if lookback is None else -lookback
        window = (
            Window.partitionBy(*keys).orderBy("business_date").rowsBetween(start, -1)
        )
        total = coalesce(F.sum(value).over(window), lit(0))
        return total / (count(value).over(window) + _PRIOR_DAYS)

    station_date_keys = ["company_id", "business_date"]
    station_features = (
        days.groupBy(*station_date_keys, "weekday")
        .agg(avg("excess").alias("excess"))
        .withColumn(
            "station_weekday_level", trailing_mean("excess", "company_id", "weekday")
        )
        .drop("weekday", "excess")
    )
    attendant_keys = ("company_id", "attendant_id")
    attendant_features = {
        "own_level": trailing_mean("excess", *attendant_keys),
        "own_form": trailing_mean(
            "excess", *attendant_keys, lookback=_RECENT_WINDOW_DAYS
        ),
        "own_hit_rate": trailing_mean(col("met").cast("int"), *attendant_keys),
    }
    features_df = attach(
        days.withColumns(attendant_features), station_features, station_date_keys
    )
    return features_df.select(*DAY_KEYS, "met", *_FEATURES)
