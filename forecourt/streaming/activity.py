"""Streaming event-time aggregations of sales and attendant activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    to_date,
    when,
)

from forecourt.functions.amounts import sum_litres, sum_money
from forecourt.functions.clock import duration, truncate_to_month, slot_start
from forecourt.functions.flags import holds
from forecourt.rules import CANCELLED_FLAG
from forecourt.sales.lines import raw_fuel_lines, standing_lines, station_lines
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import (
    Output,
    cached,
    materialize,
    materialize_observed,
    resolve_output_folder,
)
from forecourt.storage.tables import KeyedTable, PartitionedTable
from forecourt.streaming.pace import CATCH_UP_TRIGGER, TriggerConfig

_HOUR_KEYS = ("product_id", "hour_start", "month_start")
_HOURS_SCHEMA = """
    product_id bigint, hour_start timestamp_ntz, month_start date,
    line_count bigint, volume decimal(18,3), gross decimal(18,2), late_lines bigint
"""
_LATE_LINES_SCHEMA = """
    line_id bigint, sale_id bigint, product_id bigint, sold_at timestamp_ntz,
    loaded_at timestamp_ntz, quantity decimal(15,3), gross decimal(15,2), batch string
"""

_ATTENDANT_KEYS = ("company_id", "attendant_id")
_SLOT_KEYS = (*_ATTENDANT_KEYS, "slot_start", "slot_date")
_SPELL_KEYS = (*_ATTENDANT_KEYS, "started_at", "end_date")
_BURST_KEYS = (*_ATTENDANT_KEYS, "window_start", "slot_date")
_ATTENDANT_SCHEMA = "company_id bigint, attendant_id bigint"
_COUNTS_SCHEMA = "slot_date date, line_count bigint, cancelled_lines bigint"
_QUARTERS_SCHEMA = f"{_ATTENDANT_SCHEMA}, slot_start timestamp_ntz, {_COUNTS_SCHEMA}"
_BURSTS_SCHEMA = f"{_ATTENDANT_SCHEMA}, window_start timestamp_ntz, {_COUNTS_SCHEMA}"
_SPELLS_SCHEMA = f"""
    {_ATTENDANT_SCHEMA}, started_at timestamp_ntz, ended_at timestamp_ntz, end_date date,
    line_count bigint, gross decimal(18,2)
"""

_QUARTER_MINUTES = 15
_QUARTERS_PER_HOUR = 4


def stream_hourly_volume(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    late_after_hours: int = 24,
) -> DataFrame:
    """Maintain hourly sales per fuel, before returns, in ``<output>/hourly_volume/hours``.

    A line loaded more than ``late_after_hours`` after its sale only adds to the late count, and is
    written to ``<output>/hourly_volume/late_lines``. Lateness does not depend on processing time.
    """
    tables = open_tables(spark, source).with_fixed_fuels()
    job_dir = resolve_output_folder(spark, output) / "hourly_volume"
    hourly_table = KeyedTable(
        job_dir / "hours", _HOURS_SCHEMA, _HOUR_KEYS, "month_start"
    )
    late_lines_table = PartitionedTable(
        job_dir / "late_lines", _LATE_LINES_SCHEMA, "batch"
    )
    is_late = holds(
        col("loaded_at") - col("sold_at") > duration(hours=late_after_hours)
    )
    time_cols = {
        "hour_start": slot_start("sold_at", 60),
        "month_start": truncate_to_month("sold_at"),
    }

    def process_batch(batch_id: str, batch_tables: SalesTables) -> None:
        lines = standing_lines(batch_tables, raw_fuel_lines(batch_tables)).dropna(
            subset="sold_at"
        )
        lines = late_lines_table.conform(lines.withColumn("batch", lit(batch_id)))
        with cached(lines):
            late_lines_table.replace_partitions(lines.where(is_late))
            by_hour = lines.withColumns(time_cols).groupBy(*_HOUR_KEYS)
            totals = by_hour.agg(
                count_if(~is_late).alias("line_count"),
                sum_litres(when(~is_late, col("quantity"))).alias("volume"),
                sum_money(when(~is_late, col("gross"))).alias("gross"),
                count_if(is_late).alias("late_lines"),
            )
            hourly_table.add(batch_id, totals)

    columns = ["product_id", "loaded_at", "quantity", "gross"]
    pace.for_each_batch_of_lines(tables, columns, job_dir, process_batch)
    return hourly_table.read().drop("month_start")


def stream_work_spells(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    gap_minutes: int = 90,
) -> DataFrame:
    """Sessionize lines by company and attendant into work spells with no gap over ``gap_minutes``.

    Each batch updates ``<output>/work_spells/spells`` by merging its lines with only the nearby
    stored spells, so a late line can merge two spells into one.
    """
    tables = open_tables(spark, source)
    job_dir = resolve_output_folder(spark, output) / "work_spells"
    spells_table = KeyedTable(
        job_dir / "spells", _SPELLS_SCHEMA, _SPELL_KEYS, "end_date", "company_id"
    )
    gap = duration(minutes=gap_minutes)

    def process_batch(batch_id: str, batch_tables: SalesTables) -> None:
        if spells_table.has_applied(batch_id):
            return
        # Pre-aggregating by slot is safe: a slot is too short to contain a gap that ends a spell.
        events = _get_lines_with_time_slots(batch_tables, gap_minutes).selectExpr(
            *_SLOT_KEYS,
            "sold_at AS started_at",
            "sold_at AS ended_at",
            "1 AS line_count",
            "gross",
        )
        earliest = F.min("started_at") - gap
        latest = F.max("ended_at") + gap
        intervals = _aggregate_intervals(events, *_ATTENDANT_KEYS, "slot_start").drop(
            "slot_start"
        )
        intervals, metrics = materialize_observed(
            intervals, first_date=to_date(earliest)
        )
        bounds = intervals.groupBy(*_ATTENDANT_KEYS).agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
        affected = (
            spells_table.read()
            .where(col("end_date") >= metrics["first_date"])
            .join(bounds, list(_ATTENDANT_KEYS))
            .where("ended_at >= earliest AND started_at <= latest")
        )
        spells_table.revise(
            batch_id,
            affected,
            _sessionize_intervals(
                intervals.union(affected.select(intervals.columns)), gap
            ),
        )

    pace.for_each_batch_of_lines(
        tables, ["attendant_id", "gross"], job_dir, process_batch
    )
    return spells_table.read().drop("end_date")


def stream_cancel_bursts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    min_cancelled: int = 3,
) -> DataFrame:
    """Detect one-hour windows (15-minute slide) where an attendant cancelled most of their lines.

    ``<output>/cancel_bursts/quarters`` stores counts per 15-minute slot, a quarter of what sliding
    windows would store. Each batch uses them to recompute ``<output>/cancel_bursts/bursts`` for the
    affected attendants and dates, so a late line can retract a burst.
    """
    tables = open_tables(spark, source)
    job_dir = resolve_output_folder(spark, output) / "cancel_bursts"
    layout_cols = ("slot_date", "company_id")
    slots_table = KeyedTable(
        job_dir / "quarters", _QUARTERS_SCHEMA, _SLOT_KEYS, *layout_cols
    )
    bursts_table = KeyedTable(
        job_dir / "bursts", _BURSTS_SCHEMA, _BURST_KEYS, *layout_cols
    )

    def recompute_bursts(_: DataFrame, affected_dates: DataFrame) -> DataFrame:
        # A window can cross midnight, so also read the next day's counts.
        date_and_next = explode(array("slot_date", date_add("slot_date", 1)))
        counts = slots_table.read_touched_by(
            affected_dates.withColumn("slot_date", date_and_next)
        )
        bursts = _detect_cancel_bursts(counts, min_cancelled)
        bursts = bursts.withColumn("slot_date", to_date("window_start"))
        return bursts.join(affected_dates, affected_dates.columns, "left_semi")

    def process_batch(batch_id: str, batch_tables: SalesTables) -> None:
        lines = _get_lines_with_time_slots(batch_tables, _QUARTER_MINUTES)
        counts = materialize(
            lines.groupBy(*_SLOT_KEYS).agg(
                count("*").alias("line_count"),
                count_if(col("line_cancelled") == CANCELLED_FLAG).alias(
                    "cancelled_lines"
                ),
            )
        )
        slots_table.add(batch_id, counts)
        affected_dates = counts.select(
            *_ATTENDANT_KEYS,
            _explode_quarter_hours("slot_start", -1).alias("slot_date"),
        )
        bursts_table.merge(
            batch_id,
            affected_dates.withColumn("slot_date", to_date("slot_date")).distinct(),
            recompute_bursts,
        )

    pace.for_each_batch_of_lines(tables, ["attendant_id"], job_dir, process_batch)
    return bursts_table.read().drop("slot_date")


def _get_lines_with_time_slots(tables: SalesTables, slot_minutes: int) -> DataFrame:
    """Return attendants' lines, including cancelled ones, with the time slot of each sale."""
    lines = station_lines(tables).dropna(subset=["attendant_id", "sold_at"])
    with_slots = lines.withColumn("slot_start", slot_start("sold_at", slot_minutes))
    return with_slots.withColumn("slot_date", to_date("slot_start"))


def _aggregate_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate work intervals into a single interval per key."""
    return intervals.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("line_count").alias("line_count"),
        sum_money("gross").alias("gross"),
    )


def _sessionize_intervals(intervals: DataFrame, gap: Column) -> DataFrame:
    """Merge possibly overlapping intervals into spells. A window holds up to two rows per slot."""
    window = Window.partitionBy(*_ATTENDANT_KEYS).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_break", col("started_at") - max_prior_end > gap
    )
    numbered = flagged.withColumn("spell", count_if("after_break").over(window))
    return _aggregate_intervals(numbered, *_ATTENDANT_KEYS, "spell").withColumn(
        "end_date", to_date("ended_at")
    )


def _explode_quarter_hours(start_col: str, direction: int) -> Column:
    offsets = [
        direction * step * _QUARTER_MINUTES for step in range(_QUARTERS_PER_HOUR)
    ]
    return explode(
        array(*[col(start_col) + duration(minutes=offset) for offset in offsets])
    )


def _detect_cancel_bursts(slot_counts: DataFrame, min_cancelled: int) -> DataFrame:
    window_keys = [*_ATTENDANT_KEYS, "window_start"]
    return (
        slot_counts.where("cancelled_lines > 0")
        .withColumn("window_start", _explode_quarter_hours("slot_start", -1))
        .groupBy(window_keys)
        .agg(F.sum("cancelled_lines").alias("cancelled_lines"))
        .where(col("cancelled_lines") >= min_cancelled)
        .withColumn("slot_start", _explode_quarter_hours("window_start", 1))
        .join(slot_counts.drop("cancelled_lines"), [*_ATTENDANT_KEYS, "slot_start"])
        .groupBy(*window_keys, "cancelled_lines")
        .agg(F.sum("line_count").alias("line_count"))
        .where("2 * cancelled_lines > line_count")
        .select(*window_keys, "line_count", "cancelled_lines")
    )
