"""Structured Streaming jobs that incrementally update stored results.

Each job stores its tables and checkpoints under ``output``. Restarting with the same ``output``
resumes from the checkpoint without losing or double-counting rows.

Arbitrarily late lines must still be counted, so no watermark could ever evict a running total.
Totals are therefore stored in date-partitioned Parquet tables instead of the state store, and each
micro-batch rewrites only the affected partitions. This also keeps adaptive query execution enabled
for the joins.
"""

from forecourt.streaming.activity import (
    stream_cancel_bursts,
    stream_hourly_volume,
    stream_work_spells,
)
from forecourt.streaming.awards import stream_count_goal_alerts, stream_daily_awards
from forecourt.streaming.links import stream_link_dedup, stream_return_matching

__all__ = [
    "stream_cancel_bursts",
    "stream_count_goal_alerts",
    "stream_daily_awards",
    "stream_hourly_volume",
    "stream_link_dedup",
    "stream_return_matching",
    "stream_work_spells",
]
