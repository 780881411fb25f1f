"""DuckDB reference SQL for this package's sale line filters.

Each job package's ``sql`` module builds its reference queries on these common table expressions,
favouring clarity over scalability. Tests compare the job output against those queries.
"""

from forecourt.rules import RETURN_LINK_TYPE
from forecourt.sources.schemas import DISCOUNTS, SURCHARGES

DISCOUNT = f"({' + '.join(DISCOUNTS)})"
SURCHARGE = f"({' + '.join(SURCHARGES)})"
REVENUE = f"(gross - {DISCOUNT} + {SURCHARGE})"

DAY_MEASURES = """
    count(*) FILTER (net >= 20) AS qualifying_lines,
    sum(if(product_id = 12577, net, 0)) AS volume_gca,
    sum(if(product_id = 12578, net, 0)) AS volume_gc,
    sum(if(product_id = 12576, net, 0)) AS volume_et,
    sum(net) AS total_volume
"""
COUNT_MET = "(qualifying_lines >= 8)"
PRODUCT_MET = "((volume_gca >= 120 OR volume_gc >= 120 OR volume_et >= 120) IS TRUE)"
TOTAL_MET = "((total_volume >= 400) IS TRUE)"
GOALS_MET = f"({COUNT_MET}::INT + {PRODUCT_MET}::INT + {TOTAL_MET}::INT)"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for exact division, rounding half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    numerator = f"(({dividend})::DECIMAL(30,5) * 100000)::HUGEINT"
    denominator = f"nullif((({divisor})::DECIMAL(30,5) * 100000)::HUGEINT, 0)"
    magnitude = f"(2 * {10**scale} * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    signed = f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(30,0)"
    return f"TRY_CAST({signed} * {10**-scale:.{scale}f} AS DECIMAL(18,{scale}))"


UNIT_PRICE = rounded_quotient(REVENUE, "quantity", 3)

PRICED_COLUMNS = f"""
    if(returned, 0, {UNIT_PRICE})::DECIMAL(18,3) AS unit_price,
    net::DECIMAL(18,3) AS quantity,
    net_gross::DECIMAL(18,2) AS gross,
    if(returned, 0, {DISCOUNT})::DECIMAL(18,2) AS discount,
    if(returned, 0, {SURCHARGE})::DECIMAL(18,2) AS surcharge,
    if(returned, 0, stock_value)::DECIMAL(18,2) AS cost
"""

WITH_SALES = f"""
WITH RECURSIVE fuel_categories AS (
    SELECT category_id FROM categories WHERE category_id = 399
    UNION
    SELECT c.category_id FROM fuel_categories f JOIN categories c ON c.parent_id = f.category_id
),
fuels AS (SELECT * FROM products SEMI JOIN fuel_categories USING (category_id)),
links AS (
    SELECT * FROM record_links LEFT JOIN return_lines ON target_id = return_line_id
    WHERE link_type = '{RETURN_LINK_TYPE}'
),
nets AS (
    SELECT line_id, count(*) AS return_links, sum(quantity - returned_quantity) AS left_quantity,
           sum(gross - returned_amount) AS left_gross
    FROM receipt_lines JOIN links ON source_id = line_id GROUP BY line_id
),
once AS (
    SELECT source_id AS line_id, sum(returned_quantity) AS back_quantity,
           sum(returned_amount) AS back_gross
    FROM (SELECT DISTINCT * FROM links) GROUP BY source_id
),
lines AS (
    SELECT *, return_links IS NOT NULL AS returned,
           if(returned, left_quantity, quantity) AS net,
           if(returned, left_gross, gross) AS net_gross,
           if(returned, quantity - back_quantity, quantity) AS once_quantity,
           if(returned, gross - back_gross, gross) AS once_gross
    FROM receipt_lines LEFT JOIN nets USING (line_id) LEFT JOIN once USING (line_id)
    LEFT JOIN stock_movements USING (stock_movement_id)
),
rung_up AS (
    SELECT *, (line_cancelled = 'N' AND sale_cancelled = 'N') IS TRUE AS standing
    FROM lines JOIN receipts USING (sale_id)
),
booked AS (
    SELECT *, date_trunc('month', business_date)::DATE AS month_start,
           date_trunc('month', issued_at) = month_start
               AND date_trunc('month', sold_at) = month_start AS in_month
    FROM rung_up JOIN till_sessions USING (session_id) WHERE company_id IS NOT NULL
),
live AS MATERIALIZED (SELECT * FROM booked WHERE standing AND business_date IS NOT NULL),
fuel AS (SELECT * FROM live SEMI JOIN fuels USING (product_id) WHERE quantity IS NOT NULL),
named AS (
    SELECT *, person_name AS attendant
    FROM live JOIN fuels USING (product_id) JOIN categories USING (category_id)
    JOIN measure_units USING (unit_id) JOIN companies USING (company_id)
    JOIN people ON person_id = attendant_id
),
eligible AS (SELECT * FROM named WHERE in_month),
days AS (
    SELECT company_id, attendant_id, attendant, business_date, month_start, {DAY_MEASURES}
    FROM eligible GROUP BY ALL
),
day_goals AS (
    SELECT *, (achieved >= target) IS TRUE AS met FROM (
        SELECT *, 'count' AS goal, qualifying_lines AS achieved, 8 AS target FROM days
        UNION ALL SELECT *, 'product', greatest(volume_gca, volume_gc, volume_et), 120 FROM days
        UNION ALL SELECT *, 'total', total_volume, 400 FROM days
    )
)
"""
