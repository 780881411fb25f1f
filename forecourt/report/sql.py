"""DuckDB reference queries for the report jobs with their default parameters."""

from forecourt.sales.sql import (
    COUNT_MET,
    DAY_MEASURES,
    DISCOUNT,
    GOALS_MET,
    PRICED_COLUMNS,
    PRODUCT_MET,
    SURCHARGE,
    TOTAL_MET,
    UNIT_PRICE,
    WITH_SALES,
)

AWARDS = f"""
    if({COUNT_MET}, 3, 0)::DECIMAL(18,2) AS count_award,
    if({PRODUCT_MET}, 3, 0)::DECIMAL(18,2) AS product_award,
    if({TOTAL_MET}, 3, 0)::DECIMAL(18,2) AS total_award
"""

GRID_CELLS = ", ".join(
    f"max('X') FILTER (day = {day} AND {goal}_award = 3) AS {goal}_{day:02}"
    for goal in ("total", "count", "product")
    for day in range(1, 32)
)


def _run_lines_sql(first: str, last: str) -> str:
    return f"""(
        SELECT * FROM named
        WHERE company_id = 1 AND product_id BETWEEN 12576 AND 12582
          AND issued_at IS NOT NULL AND sold_at IS NOT NULL
          AND least(business_date, issued_at::DATE, sold_at::DATE) >= DATE '{first}'
          AND greatest(business_date, issued_at::DATE, sold_at::DATE) <= DATE '{last}'
    )"""


def _run_totals_sql(first: str, last: str) -> str:
    return f"""(
        SELECT attendant, day(business_date)::INT AS day, company_name, {DAY_MEASURES}
        FROM {_run_lines_sql(first, last)} GROUP BY ALL
    )"""


def _goal_award_sql(goal: str) -> str:
    return f"""{WITH_SALES}
    SELECT company_id, attendant_id, business_date, achieved::DECIMAL(18,3) AS achieved,
           if(met, 3, 0)::DECIMAL(18,2) AS award
    FROM day_goals WHERE goal = '{goal}'
    """


SALES_DETAIL = f"""{WITH_SALES}
SELECT company_name, category_name, product_id, product_code, product_name, unit, attendant,
       attendant_id, business_date, {PRICED_COLUMNS}, line_id
FROM {_run_lines_sql("2024-01-01", "2024-01-31")}
"""

DAILY_TOTALS = f"""{WITH_SALES}
SELECT attendant, day, company_name, qualifying_lines, volume_gca::DECIMAL(18,3) AS volume_gca,
       volume_gc::DECIMAL(18,3) AS volume_gc, volume_et::DECIMAL(18,3) AS volume_et,
       total_volume::DECIMAL(18,3) AS total_volume
FROM {_run_totals_sql("2024-01-16", "2024-02-20")}
"""

DAILY_AWARDS = f"""{WITH_SALES}
SELECT attendant, company_name, day, {AWARDS}, qualifying_lines
FROM {_run_totals_sql("2024-02-01", "2024-02-29")}
"""

INCENTIVE_REPORT = f"""{WITH_SALES}
SELECT attendant, {GRID_CELLS}
FROM (SELECT attendant, day, {AWARDS} FROM {_run_totals_sql("2024-01-01", "2024-01-31")})
GROUP BY attendant
"""

AWARD_GRID = f"""{WITH_SALES}
SELECT company_id, month_start, attendant_id, attendant, {GRID_CELLS}
FROM (SELECT *, day(business_date) AS day, {AWARDS} FROM days) GROUP BY ALL
"""

COUNT_GOAL_AWARD = _goal_award_sql("count")
PRODUCT_GOAL_AWARD = _goal_award_sql("product")
TOTAL_GOAL_AWARD = _goal_award_sql("total")

SORTED_SALES_LISTING = f"""{WITH_SALES}
SELECT row_number() OVER (
           ORDER BY company_name NULLS LAST, attendant NULLS LAST, category_name NULLS LAST,
                    product_name NULLS LAST, line_id
       ) AS row_no,
       line_id, company_name, attendant, category_name, product_name
FROM eligible
"""

ELIGIBLE_LINES = f"""{WITH_SALES}
SELECT line_id, sale_id, company_id, attendant_id, business_date, product_id, quantity, gross
FROM eligible
"""

LINE_ELIGIBILITY = f"""{WITH_SALES}
SELECT line_id, s.company_id, business_date,
       CASE WHEN s.session_id IS NULL THEN 'no_session'
            WHEN c.company_id IS NULL THEN 'no_company'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN p.product_id NOT IN (SELECT product_id FROM fuels) THEN 'not_fuel'
            WHEN u.unit_id IS NULL THEN 'no_unit'
            WHEN person_id IS NULL THEN 'no_attendant'
            WHEN line_cancelled IS DISTINCT FROM 'N' OR sale_cancelled IS DISTINCT FROM 'N'
                THEN 'cancelled'
            WHEN business_date IS NULL OR issued_at IS NULL OR sold_at IS NULL THEN 'no_date'
            WHEN last_day(issued_at) <> last_day(business_date)
                OR last_day(sold_at) <> last_day(business_date) THEN 'outside_month'
            ELSE 'eligible' END AS verdict
FROM receipt_lines l
LEFT JOIN receipts r ON r.sale_id = l.sale_id
LEFT JOIN till_sessions s ON s.session_id = r.session_id
LEFT JOIN companies c ON c.company_id = s.company_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN measure_units u ON u.unit_id = p.unit_id
LEFT JOIN people ON person_id = attendant_id
"""

NET_OF_RETURNS = f"""{WITH_SALES}
SELECT line_id, coalesce(return_links, 0) AS return_links, net::DECIMAL(18,3) AS net_quantity,
       net_gross::DECIMAL(18,2) AS net_gross, once_quantity::DECIMAL(18,3) AS once_quantity,
       once_gross::DECIMAL(18,2) AS once_gross
FROM lines
"""

LINE_ADJUSTMENTS = f"""{WITH_SALES}
SELECT line_id, returned, if(returned, 0, {DISCOUNT})::DECIMAL(18,2) AS discount,
       if(returned, 0, {SURCHARGE})::DECIMAL(18,2) AS surcharge
FROM lines
"""

NET_UNIT_PRICE = f"""{WITH_SALES}
SELECT line_id, returned, if(returned, 0, {UNIT_PRICE})::DECIMAL(18,3) AS unit_price FROM lines
"""

LINE_COST = f"""{WITH_SALES}
SELECT line_id, returned, if(returned, 0, stock_value)::DECIMAL(18,2) AS cost FROM lines
"""

REPORT_PACK_PUBLISH = f"""{WITH_SALES}
SELECT company_id, month_start, sum(day_lines)::BIGINT AS detail_lines,
       sum(total_volume)::DECIMAL(18,3) AS detail_volume, count(*) AS attendant_days,
       detail_volume AS totals_volume, (3 * sum({GOALS_MET}))::DECIMAL(18,2) AS prize_amount,
       count(DISTINCT [attendant]) AS grid_rows, sum({GOALS_MET})::BIGINT AS grid_marks
FROM (
    SELECT company_id, month_start, business_date, attendant, count(*) AS day_lines, {DAY_MEASURES}
    FROM eligible GROUP BY ALL
)
GROUP BY company_id, month_start
"""
