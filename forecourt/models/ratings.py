"""Rate attendants, controlling for station and weekday traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log, struct, weekday

from forecourt.models.two_way import fit_two_way_effects
from forecourt.sales.days import gross_day_volumes
from forecourt.sources.tables import Source, open_tables


def attendant_ratings(
    spark: SparkSession, source: Source, penalty: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each attendant's daily fuel volume as a multiple of a typical attendant's.

    Log daily volume is decomposed into an attendant effect and a station-weekday effect. Each
    effect is shrunk towards 0 as if it had ``penalty`` additional days with no effect. Every log
    rating is within ``tolerance`` of the exact solution.
    """
    days = gross_day_volumes(open_tables(spark, source)).where("volume > 0")
    observations = days.select(
        col("attendant_id").alias("subject"),
        struct("company_id", weekday("business_date").alias("weekday")).alias(
            "setting"
        ),
        log("volume").alias("outcome"),
    )
    effects = fit_two_way_effects(observations, penalty, tolerance)
    return effects.selectExpr(
        "subject AS attendant_id", "n AS day_count", "exp(effect) AS rating"
    )
