"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from forecourt.rules import RETURN_LINK_TYPE
from forecourt.sales.sql import GOALS_MET, WITH_SALES

STREAM_DAILY_AWARDS = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, qualifying_lines,
       total_volume::DECIMAL(18,3) AS total_volume, (3 * {GOALS_MET})::DECIMAL(18,2) AS payout
FROM days
"""

# Assumes that lines arrive in ID order, or all in one micro-batch.
STREAM_COUNT_GOAL_ALERTS = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, line_id, sold_at
FROM fuel WHERE attendant_id IS NOT NULL AND quantity >= 20
WINDOW arrival AS (PARTITION BY company_id, attendant_id, business_date ORDER BY line_id)
QUALIFY row_number() OVER arrival = 8
"""

STREAM_HOURLY_VOLUME = f"""{WITH_SALES},
kept AS (
    SELECT *, (loaded_at > sold_at + INTERVAL 24 HOURS) IS TRUE AS late
    FROM rung_up SEMI JOIN fuels USING (product_id) WHERE standing AND sold_at IS NOT NULL
)
SELECT product_id, date_trunc('hour', sold_at) AS hour_start,
       count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(quantity) FILTER (NOT late), 0)::DECIMAL(18,3) AS volume,
       coalesce(sum(gross) FILTER (NOT late), 0)::DECIMAL(18,2) AS gross,
       count(*) FILTER (late) AS late_lines
FROM kept GROUP BY ALL
"""

STREAM_WORK_SPELLS = f"""{WITH_SALES},
gaps AS (
    SELECT *, (sold_at > lag(sold_at) OVER career + INTERVAL 90 MINUTES) IS TRUE AS starts
    FROM booked WHERE attendant_id IS NOT NULL AND sold_at IS NOT NULL
    WINDOW career AS (PARTITION BY company_id, attendant_id ORDER BY sold_at)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER career AS spell FROM gaps
    WINDOW career AS (PARTITION BY company_id, attendant_id ORDER BY sold_at)
)
SELECT company_id, attendant_id, min(sold_at) AS started_at, max(sold_at) AS ended_at,
       count(*) AS line_count, coalesce(sum(gross), 0)::DECIMAL(18,2) AS gross
FROM numbered GROUP BY company_id, attendant_id, spell
"""

STREAM_CANCEL_BURSTS = f"""{WITH_SALES}
SELECT company_id, attendant_id,
       time_bucket(INTERVAL 15 MINUTES, sold_at) - to_minutes(back) AS window_start,
       count(*) AS line_count, count(*) FILTER (line_cancelled = 'S') AS cancelled_lines
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM booked)
WHERE attendant_id IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL HAVING cancelled_lines >= 3 AND 2 * cancelled_lines > line_count
"""

STREAM_LINK_DEDUP = f"""
SELECT DISTINCT *, link_type = '{RETURN_LINK_TYPE}' AS is_return FROM record_links
WHERE source_id IS NOT NULL AND target_id IS NOT NULL AND link_type IS NOT NULL
"""

STREAM_RETURN_MATCHING = f"""{WITH_SALES}
SELECT DISTINCT line_id, return_line_id, attendant_id, product_id,
       returned_quantity::DECIMAL(18,3) AS returned_quantity,
       (returned_at::DATE - sold_at::DATE)::INT AS days_later
FROM links JOIN receipt_lines ON line_id = source_id WHERE return_line_id IS NOT NULL
"""
