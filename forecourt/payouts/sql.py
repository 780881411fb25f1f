"""DuckDB reference queries for the payout jobs with their default parameters."""

from forecourt.report.sql import AWARDS
from forecourt.sales.sql import (
    COUNT_MET,
    DAY_MEASURES,
    GOALS_MET,
    PRODUCT_MET,
    TOTAL_MET,
    WITH_SALES,
)

AWARD_LEDGER = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, attendant, {AWARDS},
       row_number() OVER (
           PARTITION BY company_id ORDER BY attendant NULLS LAST, business_date, attendant_id
       ) AS row_no
FROM days
"""

MONTHLY_PAYOUTS = f"""{WITH_SALES}
SELECT company_id, attendant_id, month_start, attendant, count(*) AS days_worked,
       count(*) FILTER ({COUNT_MET}) AS count_days,
       count(*) FILTER ({PRODUCT_MET}) AS product_days,
       count(*) FILTER ({TOTAL_MET}) AS total_days,
       (3 * sum({GOALS_MET}))::DECIMAL(18,2) AS payout
FROM days GROUP BY ALL
"""

LATE_CHANGE_ADJUSTMENTS = f"""{WITH_SALES},
known_lines AS (
    SELECT company_id, attendant_id, business_date, month_start, product_id,
           if(count(source_id) = 0, quantity, sum(quantity - returned_quantity)) AS net
    FROM eligible LEFT JOIN links ON source_id = line_id
        AND (returned_at IS NULL OR returned_at::DATE <= last_day(month_start))
    WHERE loaded_at IS NULL OR loaded_at::DATE <= last_day(month_start)
    GROUP BY line_id, company_id, attendant_id, business_date, month_start, product_id, quantity
),
known_days AS (
    SELECT company_id, attendant_id, business_date, month_start, {DAY_MEASURES}
    FROM known_lines GROUP BY ALL
),
amounts AS (
    SELECT company_id, attendant_id, month_start, 3 * {GOALS_MET} AS was, 0 AS now FROM known_days
    UNION ALL
    SELECT company_id, attendant_id, month_start, 0, 3 * {GOALS_MET} FROM days
)
SELECT company_id, attendant_id, month_start, sum(was)::DECIMAL(18,2) AS paid,
       sum(now)::DECIMAL(18,2) AS owed, sum(now - was)::DECIMAL(18,2) AS adjustment
FROM amounts GROUP BY ALL HAVING adjustment <> 0
"""

PRIZE_COST_CUBE = f"""{WITH_SALES}
SELECT company_id, month_start, goal, count(*) AS prizes, (3 * count(*))::DECIMAL(18,2) AS cost,
       count(DISTINCT attendant_id) AS winners
FROM day_goals WHERE met GROUP BY CUBE (company_id, month_start, goal) HAVING prizes > 0
"""

GOAL_SENSITIVITY = f"""{WITH_SALES}
SELECT company_id, level::INT AS total_goal, count(*) AS attendant_days,
       count(*) FILTER (total_volume >= level) AS days_met,
       count(DISTINCT attendant_id) FILTER (total_volume >= level) AS winners,
       (3 * days_met)::DECIMAL(18,2) AS cost
FROM (SELECT *, unnest(range(50, 1001, 50)) AS level FROM days) GROUP BY company_id, level
"""

GOAL_CALIBRATION = f"""{WITH_SALES}
SELECT company_id, goal, count(*) OVER station AS attendant_days,
       achieved::DECIMAL(18,3) AS suggested_goal,
       count(*) OVER (station ORDER BY achieved DESC) AS days_met
FROM day_goals WHERE achieved IS NOT NULL
WINDOW station AS (PARTITION BY company_id, goal)
QUALIFY row_number() OVER (station ORDER BY achieved DESC) = (attendant_days + 3) // 4
"""

ATTENDANT_LEADERBOARD = f"""{WITH_SALES}
SELECT *, rank() OVER (PARTITION BY company_id, month_start ORDER BY volume DESC)::INT AS place,
       rank() OVER (PARTITION BY month_start ORDER BY volume DESC) AS chain_place
FROM (
    SELECT company_id, month_start, attendant_id, attendant, sum(net)::DECIMAL(18,3) AS volume
    FROM eligible GROUP BY ALL
)
WHERE volume IS NOT NULL QUALIFY place <= 3
"""

AWARD_STREAKS = f"""{WITH_SALES},
numbered AS (
    SELECT *, {GOALS_MET} AS won,
           row_number() OVER (PARTITION BY company_id, attendant_id ORDER BY business_date) AS nth
    FROM days
),
wins AS (
    SELECT *, nth - row_number() OVER (PARTITION BY company_id, attendant_id ORDER BY nth) AS run
    FROM numbered WHERE won > 0
)
SELECT company_id, attendant_id, min(business_date) AS first_date, max(business_date) AS last_date,
       count(*) AS streak_days, sum(won)::BIGINT AS goals_met
FROM wins GROUP BY company_id, attendant_id, run HAVING streak_days >= 3
"""

NEAR_MISS_DAYS = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, goal, achieved::DECIMAL(18,3) AS achieved,
       (target - achieved)::DECIMAL(18,3) AS shortfall
FROM day_goals WHERE achieved < target AND achieved * 100 >= target * 85
"""

GOAL_REACHED_TIMES = f"""{WITH_SALES}
SELECT DISTINCT ON (company_id, attendant_id, business_date) * FROM (
    SELECT company_id, attendant_id, business_date, line_id, sold_at AS reached_at,
           sum(net) OVER (day ORDER BY sold_at, line_id)::DECIMAL(18,3) AS running_volume,
           row_number() OVER (day ORDER BY sold_at, line_id) AS lines_needed,
           sum(net) OVER day >= 400 AS kept
    FROM eligible WINDOW day AS (PARTITION BY company_id, attendant_id, business_date)
)
WHERE running_volume >= 400 ORDER BY lines_needed
"""

PRIZE_COST_ALLOCATION = f"""
{WITH_SALES},
measured AS (
    SELECT *, count(*) FILTER (net >= 20) OVER day AS fills, sum(net) OVER day AS volume,
           sum(net) OVER (PARTITION BY company_id, attendant_id, business_date, product_id) AS own
    FROM eligible WINDOW day AS (PARTITION BY company_id, attendant_id, business_date)
),
sharing AS (
    SELECT *, 'count' AS goal FROM measured WHERE fills >= 8 AND net >= 20
    UNION ALL SELECT *, 'product' FROM measured
    WHERE product_id IN (12576, 12577, 12578) AND own >= 120 AND net > 0
    UNION ALL SELECT *, 'total' FROM measured WHERE volume >= 400 AND net > 0
),
shares AS (
    SELECT *, 300 * (net * 1000)::HUGEINT AS exact, sum((net * 1000)::HUGEINT) OVER prize AS total
    FROM sharing WINDOW prize AS (PARTITION BY company_id, attendant_id, business_date, goal)
)
SELECT line_id, goal, company_id, attendant_id, business_date,
       ((exact // total + (row_number() OVER (prize ORDER BY exact % total DESC, line_id)
                           <= 300 - sum(exact // total) OVER prize)::INT)::BIGINT * 0.01)
           ::DECIMAL(18,2) AS amount
FROM shares WINDOW prize AS (PARTITION BY company_id, attendant_id, business_date, goal)
"""
