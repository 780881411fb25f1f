"""Allocate integer units in proportion to weights while preserving the total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from forecourt.functions.flags import holds
from forecourt.operators.joins import attach, with_group_aggregates
from forecourt.storage.scratch import materialize


def apportion(
    df: DataFrame, keys: Sequence[str], weight: str, tie_break: str, units: int
) -> DataFrame:
    """Allocate ``units`` across the rows of each group using the largest remainder method.

    Weights must be positive integers. Equal remainders are ordered by ascending ``tie_break``,
    which must be unique within a group. At most ``units`` rows per group can receive a leftover
    unit, and Spark applies this limit before the shuffle, so no single task sorts an entire group.
    """
    numerator = f"CAST({weight} AS decimal(19,0)) * {units}"
    quotas = materialize(
        with_group_aggregates(df, keys, _total=F.sum(weight)).selectExpr(
            "*",
            f"{numerator} div _total AS _whole",
            f"bigint({numerator} % _total) AS _remainder",
        )
    )
    sort_key = struct((-col("_remainder")).alias("rest"), tie_break)
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("_remainder"), tie_break)
    )
    candidates = quotas.withColumn("_turn", rank).where(col("_turn") <= units)
    leftover_units = quotas.groupBy(*keys).agg(
        (units - F.sum("_whole")).alias("_spare")
    )
    cutoffs = attach(candidates, leftover_units, keys).where("_turn = _spare")
    with_cutoff = attach(
        quotas, cutoffs.select(*keys, sort_key.alias("_last_claim")), keys
    )
    allocation = col("_whole") + holds(sort_key <= col("_last_claim")).cast("int")
    return with_cutoff.select(*df.columns, allocation.alias("units"))
