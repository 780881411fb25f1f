"""DuckDB reference queries for the exact audits, using their default parameters."""

from forecourt.audits.source_data import FOREIGN_KEYS
from forecourt.sales.sql import (
    COUNT_MET,
    DAY_MEASURES,
    GOALS_MET,
    PRODUCT_MET,
    TOTAL_MET,
    WITH_SALES,
    rounded_quotient,
)
from forecourt.sources.schemas import SCHEMAS


def _build_orphan_query(foreign_key: str, referenced_table: str) -> str:
    table, column = foreign_key.replace("record_links", "links").split(".")
    is_orphan = (
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {referenced_table})"
    )
    return f"""
    SELECT '{foreign_key}' AS reference, count(*) AS checked_rows,
           count(*) - count({column}) AS null_rows, count(*) FILTER ({is_orphan}) AS orphan_rows,
           count(DISTINCT {column}) FILTER ({is_orphan}) AS missing_ids
    FROM {table}
    """


SOURCE_TABLE_AUDIT = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table, schema in SCHEMAS.items() for column in schema.names)

ORPHAN_REFERENCES = WITH_SALES + "UNION ALL".join(
    _build_orphan_query(*reference) for reference in FOREIGN_KEYS.items()
)

LATE_ARRIVAL_PROFILE = f"""{WITH_SALES},
delays AS (
    SELECT company_id, trunc((epoch_us(loaded_at) - epoch_us(sold_at)) / 1e6)::BIGINT AS delay
    FROM booked WHERE delay IS NOT NULL
)
SELECT company_id, count(*) AS line_count, count(*) FILTER (delay > 86400) AS late_lines,
       count(*) FILTER (delay < 0) AS early_lines,
       list(delay ORDER BY delay)[(line_count + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(line_count * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays GROUP BY company_id
"""

NAMESAKE_POOLING_AUDIT = f"""{WITH_SALES},
pooled_days AS (
    SELECT company_id, month_start, attendant, business_date, {DAY_MEASURES}
    FROM eligible GROUP BY ALL
)
SELECT company_id, month_start, attendant, count(DISTINCT attendant_id) AS person_count,
       sum(apart)::BIGINT AS separate_goals, sum(pooled)::BIGINT AS pooled_goals
FROM (
    SELECT *, {GOALS_MET} AS apart FROM days
    UNION ALL BY NAME SELECT *, {GOALS_MET} AS pooled FROM pooled_days
)
GROUP BY ALL HAVING person_count >= 2
"""

NETTING_AWARD_CHANGES = f"""{WITH_SALES},
once_days AS (
    SELECT company_id, attendant_id, business_date, {DAY_MEASURES}
    FROM (SELECT * REPLACE (once_quantity AS net) FROM eligible) GROUP BY ALL
)
SELECT company_id, attendant_id, business_date, goal, met AS met_per_link,
       CASE goal WHEN 'count' THEN {COUNT_MET} WHEN 'product' THEN {PRODUCT_MET}
            ELSE {TOTAL_MET} END AS met_once
FROM (SELECT company_id, attendant_id, business_date, goal, met FROM day_goals)
JOIN once_days USING (company_id, attendant_id, business_date)
WHERE met_per_link <> met_once
"""

PERIOD_CUTOFF_LOSSES = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, count(*) FILTER (NOT in_month) AS lost_lines,
       coalesce(sum(net) FILTER (NOT in_month), 0)::DECIMAL(18,3) AS lost_volume,
       coalesce(sum(net) FILTER (in_month), 0)::DECIMAL(18,3) AS kept_volume,
       kept_volume < 400 AND kept_volume + lost_volume >= 400 AS total_goal_lost
FROM named WHERE issued_at IS NOT NULL AND sold_at IS NOT NULL
GROUP BY company_id, attendant_id, business_date HAVING lost_lines > 0
"""

RETURN_LINK_AUDIT = f"""{WITH_SALES}
SELECT source_id, target_id, copies, line_id IS NULL AS source_missing,
       return_line_id IS NULL AS target_missing,
       target_id IS NOT NULL AND count(source_id) OVER (PARTITION BY target_id) > 1
           AS target_shared,
       (sum(returned_quantity) OVER (PARTITION BY source_id) > quantity) IS TRUE AS over_returned,
       (returned_at < sold_at) IS TRUE AS before_sale
FROM (SELECT *, count(*) AS copies FROM links GROUP BY ALL)
LEFT JOIN receipt_lines ON line_id = source_id
"""

RETURN_RATES = f"""{WITH_SALES},
waits AS (
    SELECT *, (epoch_us(returned_at) - epoch_us(sold_at)) / 3600e6 AS hours
    FROM live LEFT JOIN (SELECT DISTINCT * FROM links WHERE return_line_id IS NOT NULL)
        ON source_id = line_id
)
SELECT product_id, month_start, count(DISTINCT line_id) AS line_count,
       count(DISTINCT source_id) AS returned_lines, returned_lines / line_count AS return_rate,
       count(DISTINCT line_id) FILTER (hours BETWEEN 0 AND 24) AS within_1d,
       count(DISTINCT line_id) FILTER (hours BETWEEN 0 AND 168) AS within_7d,
       count(DISTINCT line_id) FILTER (hours BETWEEN 0 AND 720) AS within_30d,
       coalesce(sum(returned_amount), 0)::DECIMAL(18,2) AS returned_amount
FROM waits GROUP BY product_id, month_start
"""

DOUBLE_POSTED_RECEIPTS = """
WITH contents AS (
    SELECT sale_id, session_id, issued_at, count(*) AS line_count, sum(gross) AS amount,
           list_sort(list((product_id, quantity, gross))) AS items
    FROM receipts JOIN receipt_lines USING (sale_id)
    WHERE sale_cancelled = 'N' AND session_id IS NOT NULL AND issued_at IS NOT NULL GROUP BY ALL
)
SELECT sale_id, min(sale_id) OVER (PARTITION BY session_id, issued_at, items) AS original_sale_id,
       session_id, line_count, coalesce(amount, 0)::DECIMAL(18,2) AS gross
FROM contents QUALIFY original_sale_id < sale_id
"""

SPLIT_FILL_SUSPECTS = f"""{WITH_SALES}
SELECT *, sum(line_count - 1) OVER (PARTITION BY company_id, attendant_id, business_date)::BIGINT
    AS day_extra_lines
FROM (
    SELECT sale_id, product_id, attendant_id, company_id, business_date, count(*) AS line_count,
           sum(quantity)::DECIMAL(18,3) AS volume
    FROM fuel WHERE attendant_id IS NOT NULL AND quantity BETWEEN 20 AND 22
    GROUP BY ALL HAVING line_count >= 2
)
"""

PRICE_OUTLIERS = f"""{WITH_SALES},
priced AS (
    SELECT *, {rounded_quotient("gross", "quantity", 3)} AS pump_price
    FROM fuel WHERE quantity > 0 AND gross IS NOT NULL
),
usual AS (
    SELECT company_id, product_id, month_start, count(*) AS peer_count,
           list(pump_price ORDER BY pump_price)[(count(*) + 1) // 2] AS usual_price
    FROM priced GROUP BY ALL
)
SELECT line_id, company_id, product_id, pump_price, usual_price, peer_count
FROM priced JOIN usual USING (company_id, product_id, month_start)
WHERE peer_count >= 5 AND usual_price > 0 AND 5 * abs(pump_price - usual_price) > usual_price
"""

CANCELLATION_OUTLIERS = f"""{WITH_SALES},
counts AS (
    SELECT company_id, attendant_id, count(*) AS n, count(*) FILTER (NOT standing) AS c,
           sum(c) OVER station / sum(n) OVER station AS p
    FROM booked WHERE attendant_id IS NOT NULL GROUP BY company_id, attendant_id
    WINDOW station AS (PARTITION BY company_id)
)
SELECT company_id, attendant_id, n AS line_count, c AS cancelled_lines, p AS company_rate,
       (c - n * p) / sqrt(nullif(n * p * (1 - p), 0)) AS z_score
FROM counts WHERE n >= 30 AND z_score >= 3
"""

CONCURRENT_LOGINS = f"""{WITH_SALES},
flagged AS (
    SELECT attendant_id, company_id, sold_at,
           min(company_id) OVER nearby <> max(company_id) OVER nearby AS clashes
    FROM live WHERE attendant_id IS NOT NULL AND sold_at IS NOT NULL
    WINDOW nearby AS (
        PARTITION BY attendant_id ORDER BY sold_at
        RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 10 MINUTES FOLLOWING
    )
)
SELECT attendant_id, sold_at::DATE AS sale_date, count(*) AS line_count,
       count(*) FILTER (clashes) AS clashing_lines,
       count(DISTINCT company_id) FILTER (clashes) AS company_count,
       min(sold_at) FILTER (clashes) AS first_clash_at
FROM flagged GROUP BY ALL HAVING clashing_lines > 0
"""

STOCK_COST_RECONCILIATION = f"""{WITH_SALES}
SELECT stock_movement_id, m.stock_value::DECIMAL(18,2) AS stock_value, count(line_id) AS line_count,
       count(*) FILTER (stands AND NOT returned) AS charged_lines,
       (m.stock_value * (1 - charged_lines))::DECIMAL(18,2) AS uncharged_value,
       CASE WHEN count(m.stock_movement_id) = 0 THEN 'no_movement'
            WHEN line_count = 0 THEN 'no_line'
            WHEN count(*) FILTER (stands) = 0 THEN 'cancelled'
            WHEN charged_lines = 0 THEN 'returned'
            WHEN charged_lines > 1 THEN 'shared'
            WHEN m.stock_value IS NULL THEN 'no_value'
            ELSE 'matched' END AS verdict
FROM (
    SELECT *, line_cancelled = 'N' AND sale_cancelled = 'N' AS stands
    FROM lines LEFT JOIN receipts USING (sale_id) WHERE stock_movement_id IS NOT NULL
) FULL JOIN stock_movements m USING (stock_movement_id)
GROUP BY stock_movement_id, m.stock_value
"""

UNASSIGNED_SALES_ATTRIBUTION = f"""{WITH_SALES},
judged AS (
    SELECT *, CASE WHEN attendant_id = 1 THEN 'shared_login'
                   WHEN attendant_id IS NULL THEN 'no_attendant'
                   WHEN person_id IS NULL THEN 'unknown_attendant' END AS reason
    FROM live LEFT JOIN people ON person_id = attendant_id
)
SELECT u.line_id, u.company_id, u.business_date, u.reason, c.line_id AS donor_line_id,
       c.attendant_id AS proposed_attendant_id,
       abs(epoch_us(c.sold_at) - epoch_us(u.sold_at)) // 1000000 AS gap_seconds
FROM judged u
LEFT JOIN (FROM judged WHERE reason IS NULL AND sold_at IS NOT NULL) c
    ON c.session_id = if(u.sold_at IS NULL, NULL, u.session_id)
WHERE u.reason IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY u.line_id
    ORDER BY c.sale_id <> u.sale_id, abs(epoch_us(c.sold_at) - epoch_us(u.sold_at)), c.line_id
) = 1
"""
