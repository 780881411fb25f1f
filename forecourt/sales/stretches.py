"""Split the history of high-volume companies into time buckets that a single task can sort."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, size, when

from forecourt.functions.clock import MINUTES_PER_DAY, slot_number
from forecourt.operators.joins import attach
from forecourt.sources.tables import SalesTables
from forecourt.storage.scratch import materialize

RECEIPTS_PER_STRETCH = 100_000


def with_time_bucket_sizes(tables: SalesTables, per: str = "company_id") -> SalesTables:
    """Add the bucket size ``stretch_minutes`` to till sessions with a hot company or session id."""
    receipt_counts = tables.receipts.groupBy("session_id").count()
    total_minutes = size(collect_set("business_date")) * MINUTES_PER_DAY
    num_buckets = F.sum("count") / RECEIPTS_PER_STRETCH
    bucket_sizes = (
        tables.till_sessions.join(receipt_counts, "session_id")
        .groupBy(per)
        .agg(
            when(num_buckets > 1, floor(total_minutes / num_buckets) + 1).alias(
                "stretch_minutes"
            )
        )
    )
    hot_keys = materialize(bucket_sizes.dropna())
    return tables.replace(till_sessions=attach(tables.till_sessions, hot_keys, [per]))


def sale_time_bucket() -> Column:
    """Return a line's time bucket index, or null if its company's history is not bucketed."""
    return slot_number("sold_at", col("stretch_minutes"))
