"""Incremental load of the daily attendant volumes table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    last_day,
    lit,
    sort_array,
    struct,
    to_date,
)

from forecourt.functions.clock import truncate_to_month
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS, attendant_fuel_lines
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import (
    Output,
    materialize_observed,
    resolve_output_folder,
    workspace,
)
from forecourt.storage.tables import KeyedTable

# Batch id for lines with no upload timestamp. It sorts after all monthly batch ids.
UNDATED_BATCH = "undated"

_KEYS = (*DAY_KEYS, "month_start")
_MEASURES = ("line_count", "qualifying_lines", "volume")
_MEASURE_TYPES = "line_count bigint, qualifying_lines bigint, volume decimal(18,3)"
_SCHEMA = f"""
    company_id bigint, attendant_id bigint, business_date date, month_start date,
    {_MEASURE_TYPES}, batches int, shares array<struct<batch string, {_MEASURE_TYPES}>>
"""


def daily_volume_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    through: date | None = None,
    since: date | None = None,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Upsert monthly upload batches, oldest first, into ``<output>/daily_volumes`` and return it.

    Sales returns are ignored. Each row tracks the contribution of every batch, so reprocessing a
    batch applies only the delta since its last load, which is often empty.

    ``since`` and ``through`` limit the scan to an inclusive range of upload months. Lines with no
    upload timestamp form a final batch, which is skipped when ``through`` is set.
    """
    folder = resolve_output_folder(spark, output) / "daily_volumes"
    table = KeyedTable(folder, _SCHEMA, _KEYS, "month_start", "company_id")
    applied = [name.partition("+")[0] for name in table.applied_batches()]

    in_window = _is_in_load_window(col("loaded_at"), since, through)
    lines = attendant_fuel_lines(
        open_tables(spark, source).where(receipt_lines=in_window)
    )
    batch = coalesce(truncate_to_month("loaded_at").cast("string"), lit(UNDATED_BATCH))
    incoming = lines.groupBy(*_KEYS, batch.alias("batch")).agg(
        count("*").alias("line_count"),
        count_if(col("quantity") >= goals.min_line_quantity).alias("qualifying_lines"),
        F.sum("quantity").alias("volume"),
    )
    existing = _explode_contributions(table.read()).where(
        _is_in_load_window(col("batch").try_cast("date"), since, through)
    )
    deltas = _merge_contributions(
        incoming, existing.withColumns({name: -col(name) for name in _MEASURES})
    )
    with workspace(spark):
        deltas, metrics = materialize_observed(deltas, batches=collect_set("batch"))
        for name in sorted(metrics["batches"]):
            revision = f"{name}+{applied.count(name)}" if name in applied else name
            table.merge(revision, deltas.where(col("batch") == name), _apply_deltas)
    return table.read().drop("month_start", "shares")


def _is_in_load_window(
    loaded_at: Column, since: date | None, through: date | None
) -> Column:
    meets_lower_bound = (
        lit(True) if since is None else to_date(loaded_at) >= since.replace(day=1)
    )
    if through is None:
        return meets_lower_bound | loaded_at.isNull()
    return meets_lower_bound & (to_date(loaded_at) <= last_day(lit(through)))


def _explode_contributions(stored: DataFrame) -> DataFrame:
    return stored.select(*_KEYS, inline("shares"))


def _merge_contributions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum the measures by daily key and batch, dropping rows where all of them net to zero."""
    totals = left.unionByName(right).groupBy(*_KEYS, "batch").agg(*_sum_measures())
    return totals.where(" OR ".join(f"{name} <> 0" for name in _MEASURES))


def _apply_deltas(stored: DataFrame, news: DataFrame) -> DataFrame:
    contributions = sort_array(collect_list(struct("batch", *_MEASURES))).alias(
        "shares"
    )
    by_day = _merge_contributions(_explode_contributions(stored), news).groupBy(*_KEYS)
    return by_day.agg(*_sum_measures(), count("*").alias("batches"), contributions)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]
