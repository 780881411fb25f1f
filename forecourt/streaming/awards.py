"""Streaming jobs that track attendants' progress towards their daily goals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import (
    DAY_KEYS,
    Scorecard,
    attendant_days,
    attendant_fuel_lines,
)
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import Output, cached, resolve_output_folder
from forecourt.storage.tables import KeyedTable, PartitionedTable
from forecourt.streaming.pace import CATCH_UP_TRIGGER, TriggerConfig

_DAY_SCHEMA = "company_id bigint, attendant_id bigint, business_date date"
_COUNTS_SCHEMA = f"{_DAY_SCHEMA}, counted bigint"
_ALERTS_SCHEMA = f"{_DAY_SCHEMA}, line_id bigint, sold_at timestamp_ntz, batch string"


def stream_daily_awards(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Maintain daily totals and payouts per attendant in ``<output>/daily_awards``."""
    tables = open_tables(spark, source).with_fixed_fuels()
    job_dir = resolve_output_folder(spark, output) / "daily_awards"
    scorecard = Scorecard(goals)
    schema = f"{_DAY_SCHEMA}, {scorecard.schema}, payout decimal(18,2)"
    awards_table = KeyedTable(
        job_dir / "board", schema, DAY_KEYS, "business_date", "company_id"
    )

    def recompute_awards(existing: DataFrame, updates: DataFrame) -> DataFrame:
        partial_totals = existing.drop("payout").unionByName(updates)
        daily_totals = partial_totals.groupBy(*DAY_KEYS).agg(
            *scorecard.pooled_measures()
        )
        return daily_totals.withColumn("payout", scorecard.goals_met() * goals.prize)

    def process_batch(batch_id: str, batch_tables: SalesTables) -> None:
        awards_table.merge(
            batch_id, attendant_days(batch_tables, scorecard), recompute_awards
        )

    columns = ["attendant_id", "product_id", "quantity"]
    pace.for_each_batch_of_lines(tables, columns, job_dir, process_batch)
    return awards_table.read().select(
        *DAY_KEYS, "qualifying_lines", "total_volume", "payout"
    )


def stream_count_goal_alerts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Log the line that reaches each daily count goal to ``<output>/count_goal_alerts``.

    Returns are ignored. Lines are counted in arrival order: by micro-batch, then by ID. Each batch
    logs its alerts before updating the counts, so a replay produces the same alerts.
    """
    if goals.count_goal < 1:
        raise ValueError(
            "a line can only set off an alert for a count goal of 1 or more"
        )
    tables = open_tables(spark, source).with_fixed_fuels()
    job_dir = resolve_output_folder(spark, output) / "count_goal_alerts"
    counts_table = KeyedTable(
        job_dir / "counts", _COUNTS_SCHEMA, DAY_KEYS, "business_date", "company_id"
    )
    alerts_table = PartitionedTable(job_dir / "log", _ALERTS_SCHEMA, "batch")
    keys = list(DAY_KEYS)

    def process_batch(batch_id: str, batch_tables: SalesTables) -> None:
        if counts_table.has_applied(batch_id):
            return
        qualifying = attendant_fuel_lines(batch_tables).where(
            col("quantity") >= goals.min_line_quantity
        )
        qualifying = qualifying.select(*keys, "line_id", "sold_at")
        # Only a batch's first count_goal lines per key can trigger an alert, and Spark drops the
        # rest before the shuffle.
        row_num = row_number().over(Window.partitionBy(keys).orderBy("line_id"))
        candidates = qualifying.withColumn("turn", row_num).where(
            col("turn") <= goals.count_goal
        )
        with cached(qualifying):
            alerts = (
                candidates.join(counts_table.read_touched_by(qualifying), keys, "left")
                .where(coalesce("counted", lit(0)) + col("turn") == goals.count_goal)
                .join(alerts_table.read_partition(batch_id), keys, "left_anti")
            )
            alerts_table.append(alerts.withColumn("batch", lit(batch_id)))
            counts_table.add(
                batch_id, qualifying.groupBy(keys).agg(count("*").alias("counted"))
            )

    columns = ["attendant_id", "product_id", "quantity"]
    pace.for_each_batch_of_lines(tables, columns, job_dir, process_batch)
    return alerts_table.read().drop("batch")
