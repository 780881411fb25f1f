"""Segment attendants by sales profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from forecourt.operators.joins import with_match_flag
from forecourt.rules import LARGE_FILL_QUANTITY, STANDARD_GOALS, Goals
from forecourt.sales.lines import live_lines
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import materialize

SHARE_FEATURES = ("fuel_share", "qualifying_share", "large_share", "tracked_share")


def attendant_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 4,
    min_lines: int = 20,
    seed: int = 0,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Cluster attendants by k-means on their shares of fuel, qualifying, large and tracked lines.

    Segments are numbered from 0 by ascending fuel share, so the most shop-focused one comes first.
    """
    profiles = materialize(
        _build_attendant_profiles(open_tables(spark, source), min_lines, goals)
    )
    centroids = _fit_centroids(profiles, segments, seed)
    if not centroids:
        return profiles.withColumn("segment", lit(0))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - mean) ** 2 for name, mean in zip(SHARE_FEATURES, centroid)
        )

    distances = array(*map(squared_distance, sorted(centroids)))
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the k-means centroids, or the distinct profiles if there are at most ``k``."""
    distinct_profiles = profiles.select(*SHARE_FEATURES).distinct().take(k + 1)
    if len(distinct_profiles) <= k:
        return [list(profile) for profile in distinct_profiles]
    vectors = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _build_attendant_profiles(
    tables: SalesTables, min_lines: int, goals: Goals
) -> DataFrame:
    is_fuel = col("fuel")
    quantity = col("quantity")
    flags = (
        is_fuel,
        is_fuel & (quantity >= goals.min_line_quantity),
        is_fuel & (quantity >= LARGE_FILL_QUANTITY),
        col("product_id").isin(list(goals.tracked_products.values())),
    )
    shares = [
        (count_if(flag) / count("*")).alias(name)
        for name, flag in zip(SHARE_FEATURES, flags)
    ]
    return (
        with_match_flag(live_lines(tables), tables.fuel_products, "product_id", "fuel")
        .dropna(subset="attendant_id")
        .groupBy("attendant_id")
        .agg(count("*").alias("lines"), *shares)
        .where(col("lines") >= min_lines)
        .drop("lines")
        # Initial centroids are sampled by row position, so sort to make seeded runs reproducible.
        .sortWithinPartitions("attendant_id")
    )
