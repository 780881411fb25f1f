"""Find the stations with the most similar product mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from forecourt.functions.amounts import cents
from forecourt.operators.neighbours import nearest_neighbours
from forecourt.sales.lines import live_lines
from forecourt.sources.tables import Source, open_tables


def comparable_stations(
    spark: SparkSession, source: Source, peers: int = 5, slack: float = 1.1
) -> DataFrame:
    """Return each station's nearest neighbours by product mix, as benchmarks for its goals.

    The mix is each product's share of the station's gross, so it is independent of station size. It
    is computed before returns, from live lines with a positive gross. ``distance`` is Euclidean and
    at most ``slack`` times the distance to the exact neighbour at the same rank (``place``).
    """
    lines = live_lines(open_tables(spark, source)).where(
        "product_id IS NOT NULL AND gross > 0"
    )
    gross_by_product = map_from_entries(collect_list(struct("product_id", "cents")))
    mix_vectors = (
        lines.groupBy("company_id", "product_id")
        .agg(F.sum(cents("gross")).alias("cents"))
        .groupBy(col("company_id").alias("id"))
        .agg(gross_by_product.alias("takings"), F.sum("cents").alias("total"))
        .selectExpr(
            "id",
            "transform_values(takings, (product, cents) -> cents / total) AS vector",
        )
    )
    neighbours = nearest_neighbours(mix_vectors, peers, slack)
    return neighbours.toDF("company_id", "place", "peer_company_id", "distance")
