"""DuckDB reference queries for the exact analytics jobs, using their default parameters."""

from forecourt.sales.sql import REVENUE, WITH_SALES, rounded_quotient
from forecourt.sources.schemas import ADJUSTMENTS

_ANCESTRY_CTE = """
ancestry AS (
    SELECT category_id, category_id AS ancestor_id, parent_id FROM categories
    UNION
    SELECT a.category_id, c.category_id, c.parent_id
    FROM ancestry a JOIN categories c ON c.category_id = a.parent_id
)
"""

CATEGORY_SUBTREE = """
WITH RECURSIVE levels AS (
    SELECT category_id, parent_id, 1 AS depth FROM categories WHERE category_id = 399
    UNION
    SELECT child.category_id, child.parent_id, depth + 1
    FROM levels JOIN categories child ON child.parent_id = levels.category_id
    WHERE child.category_id <> 399
)
SELECT * FROM levels
"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {_ANCESTRY_CTE},
paths AS (
    SELECT category_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS ending,
           category_id AS top_id, 1 AS depth, coalesce(category_name, '') AS path
    FROM categories WHERE parent_id IS NULL OR parent_id NOT IN (SELECT category_id FROM categories)
    UNION ALL
    SELECT c.category_id, ending, top_id, depth + 1, concat(path, ' > ', category_name)
    FROM paths p JOIN categories c ON c.parent_id = p.category_id
)
SELECT category_id,
       CASE WHEN ending IS NOT NULL THEN ending
            WHEN category_id IN (SELECT category_id FROM ancestry WHERE parent_id = category_id)
                THEN 'in_cycle'
            ELSE 'under_cycle' END AS verdict,
       top_id, depth, path
FROM categories LEFT JOIN paths USING (category_id)
"""

CATEGORY_SALES_ROLLUP = f"""{WITH_SALES}, {_ANCESTRY_CTE}
SELECT company_id, ancestor_id AS category_id,
       count(*) FILTER (p.category_id = ancestor_id) AS own_lines, count(*) AS subtree_lines,
       count(DISTINCT sale_id) AS subtree_receipts,
       coalesce(sum(gross), 0)::DECIMAL(18,2) AS subtree_gross
FROM live JOIN products p USING (product_id) JOIN ancestry a ON a.category_id = p.category_id
GROUP BY company_id, ancestor_id
"""

ROLLING_ATTENDANT_VOLUME = f"""{WITH_SALES},
volumes AS (
    SELECT attendant_id, business_date, sum(quantity)::DECIMAL(18,3) AS volume
    FROM fuel WHERE attendant_id IS NOT NULL GROUP BY ALL
)
SELECT attendant_id, d.business_date, d.volume,
       sum(e.volume) FILTER (d.business_date - e.business_date < 7)::DECIMAL(18,3) AS volume_7d,
       sum(e.volume) FILTER (d.business_date - e.business_date < 28)::DECIMAL(18,3) AS volume_28d,
       count(*) FILTER (d.business_date - e.business_date < 28) AS days_28d,
       count(*) FILTER (e.volume >= d.volume) = 1 AS personal_best
FROM volumes d JOIN volumes e USING (attendant_id) WHERE e.business_date <= d.business_date
GROUP BY attendant_id, d.business_date, d.volume
"""

TRACKED_FUEL_MIX = f"""{WITH_SALES},
mix AS (
    SELECT company_id, attendant_id, month_start,
           sum(if(product_id = 12577, quantity, 0))::DECIMAL(18,3) AS volume_gca,
           sum(if(product_id = 12578, quantity, 0))::DECIMAL(18,3) AS volume_gc,
           sum(if(product_id = 12576, quantity, 0))::DECIMAL(18,3) AS volume_et
    FROM live
    WHERE product_id IN (12576, 12577, 12578) AND attendant_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT *, volume_gca / nullif(volume_gca + volume_gc, 0) AS additive_share,
       sum(volume_gca) OVER peers / nullif(sum(volume_gca + volume_gc) OVER peers, 0) AS peer_share
FROM mix WINDOW peers AS (
    PARTITION BY company_id, month_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""

FREQUENT_BASKETS = f"""{WITH_SALES},
contents AS (
    SELECT DISTINCT sale_id, product_id FROM rung_up WHERE standing AND product_id IS NOT NULL
),
items AS (
    SELECT *, count(DISTINCT sale_id) OVER () AS n,
           count(*) OVER (PARTITION BY product_id) AS receipts, receipts / n AS own
    FROM contents QUALIFY receipts * 2000 >= n
),
pairs AS (
    SELECT sale_id, a.n, a.product_id AS product_a, b.product_id AS product_b,
           a.own * b.own AS chance
    FROM items a JOIN items b USING (sale_id) WHERE product_a < product_b
),
sets AS (
    SELECT n, product_a, product_b, NULL::BIGINT AS product_c, chance FROM pairs
    UNION ALL
    SELECT p.n, product_a, product_b, product_id, chance * own
    FROM pairs p JOIN items USING (sale_id) WHERE product_b < product_id
)
SELECT product_a, product_b, product_c, count(*) AS baskets, baskets / n AS support,
       support / chance AS lift
FROM sets GROUP BY product_a, product_b, product_c, n, chance
HAVING baskets * 2000 >= n AND baskets >= 3
"""

PRODUCT_MARGINS = f"""{WITH_SALES}
SELECT company_id, product_id, month_start, count(*) AS line_count,
       count(paid - stock_value) AS costed_lines,
       coalesce(sum(paid) FILTER (stock_value IS NOT NULL), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(stock_value) FILTER (paid IS NOT NULL), 0)::DECIMAL(18,2) AS cost,
       (revenue - cost)::DECIMAL(18,2) AS margin, margin / nullif(revenue, 0) AS margin_rate
FROM (SELECT *, {REVENUE} AS paid FROM live WHERE NOT returned)
GROUP BY company_id, product_id, month_start
"""

ADJUSTMENT_BREAKDOWN = f"""{WITH_SALES}
SELECT company_id, month_start, component,
       coalesce(sum(part) FILTER (NOT returned), 0)::DECIMAL(18,2) AS amount,
       count(*) FILTER (NOT returned AND part <> 0) AS adjusted_lines,
       count(*) FILTER (NOT returned AND part IS NULL) AS null_lines
FROM live UNPIVOT INCLUDE NULLS (part FOR component IN ({", ".join(ADJUSTMENTS)}))
GROUP BY ALL
"""

CARRIED_FORWARD_COSTS = f"""{WITH_SALES},
used AS (SELECT * FROM live WHERE product_id IS NOT NULL AND sold_at IS NOT NULL AND quantity > 0),
donors AS (
    SELECT * FROM used WHERE stock_value IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY company_id, product_id, sold_at)
)
SELECT u.line_id, u.company_id, u.product_id, d.line_id AS donor_line_id,
       {rounded_quotient("u.quantity::DECIMAL(20,3) * d.stock_value", "d.quantity", 2)}
           AS estimated_cost
FROM used u ASOF LEFT JOIN donors d
    ON u.company_id = d.company_id AND u.product_id = d.product_id AND u.sold_at >= d.sold_at
WHERE u.stock_value IS NULL
"""

FUEL_PRICE_PERIODS = f"""{WITH_SALES},
tallies AS (
    SELECT company_id, product_id, business_date,
           {rounded_quotient("gross", "quantity", 2)} AS price, count(*) AS n
    FROM fuel WHERE quantity > 0 AND gross > 0 GROUP BY ALL
),
daily AS (
    SELECT company_id, product_id, business_date, first(price ORDER BY n DESC, price) AS price
    FROM tallies GROUP BY ALL
),
changes AS (
    SELECT *, row_number() OVER (history ORDER BY business_date) AS nth, count(*) OVER history AS n
    FROM daily WINDOW history AS (PARTITION BY company_id, product_id)
    QUALIFY price IS DISTINCT FROM lag(price) OVER (history ORDER BY business_date)
)
SELECT company_id, product_id, business_date AS valid_from,
       lead(business_date) OVER history AS valid_to, price,
       coalesce(lead(nth) OVER history, n + 1) - nth AS selling_days
FROM changes WINDOW history AS (PARTITION BY company_id, product_id ORDER BY business_date)
"""

MONTHLY_VOLUME_GROWTH = f"""{WITH_SALES},
volumes AS (
    SELECT company_id, product_id, month_start, sum(quantity)::DECIMAL(18,3) AS volume
    FROM fuel GROUP BY ALL
)
SELECT v.*, p.volume AS previous_volume,
       if(p.volume > 0, (v.volume - p.volume) / nullif(p.volume, 0), NULL) AS growth,
       v.volume / nullif(sum(v.volume) OVER (PARTITION BY v.company_id, v.month_start), 0)
           AS fuel_share
FROM volumes v LEFT JOIN volumes p ON p.company_id = v.company_id AND p.product_id = v.product_id
    AND p.month_start + INTERVAL 1 MONTH = v.month_start
"""

PRODUCT_ABC_CLASSES = f"""{WITH_SALES},
revenues AS (
    SELECT company_id, product_id, sum(gross)::DECIMAL(18,2) AS revenue
    FROM live WHERE product_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best::INT AS place, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER (PARTITION BY company_id) AS total
    FROM revenues WINDOW best AS (PARTITION BY company_id ORDER BY revenue DESC, product_id)
)
SELECT company_id, product_id, revenue, place, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

HOURLY_DEMAND_PROFILE = f"""{WITH_SALES}
SELECT company_id, isodow(sold_at)::INT AS day_of_week, hour(sold_at)::INT AS hour_of_day,
       count(*) AS line_count, count(*) FILTER (quantity >= 20) AS qualifying_lines,
       sum(quantity)::DECIMAL(18,3) AS volume,
       count(DISTINCT (attendant_id, sold_at::DATE)) FILTER (attendant_id IS NOT NULL)
           AS attendant_hours,
       volume / nullif(attendant_hours, 0) AS volume_per_attendant_hour
FROM fuel WHERE sold_at IS NOT NULL GROUP BY company_id, day_of_week, hour_of_day
"""

SESSION_CLOSING_TOTALS = f"""
SELECT s.session_id, company_id, business_date, count(DISTINCT r.sale_id) AS receipt_count,
       count(DISTINCT r.sale_id) FILTER (sale_cancelled IS DISTINCT FROM 'N') AS void_receipts,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at,
       count(line_id) AS line_count, count(DISTINCT attendant_id) AS attendants,
       coalesce(sum({REVENUE}), 0)::DECIMAL(18,2) AS takings,
       count(line_id) - count({REVENUE}) AS unpriced_lines
FROM till_sessions s LEFT JOIN receipts r ON r.session_id = s.session_id
LEFT JOIN (SELECT * FROM receipt_lines WHERE line_cancelled = 'N') l
    ON l.sale_id = r.sale_id AND line_cancelled = sale_cancelled
GROUP BY ALL
"""

COMPANY_SALES_CALENDAR = f"""{WITH_SALES},
calendar AS (
    SELECT company_id, unnest((
        SELECT generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)
        FROM till_sessions
    ))::DATE AS business_date
    FROM companies
),
opened AS (SELECT company_id, business_date, count(*) AS sessions FROM till_sessions GROUP BY ALL),
sold AS (SELECT company_id, business_date, count(*) AS n, sum(quantity) AS q FROM fuel GROUP BY ALL)
SELECT company_id, business_date, coalesce(sessions, 0) AS session_count,
       coalesce(n, 0) AS line_count, coalesce(q, 0)::DECIMAL(18,3) AS volume,
       (SELECT min(c.business_date - e.business_date)::INT FROM sold e
        WHERE e.company_id = c.company_id AND e.business_date <= c.business_date) AS idle_days
FROM calendar c LEFT JOIN opened USING (company_id, business_date)
LEFT JOIN sold USING (company_id, business_date)
"""

STAFF_SHARING_GROUPS = f"""{WITH_SALES},
staff AS (
    SELECT company_id, attendant_id FROM live WHERE attendant_id <> 1
    GROUP BY ALL HAVING count(*) >= 10
),
reached AS (
    SELECT DISTINCT company_id, company_id AS other_id FROM staff
    UNION
    SELECT r.company_id, b.company_id
    FROM reached r JOIN staff a ON a.company_id = other_id JOIN staff b USING (attendant_id)
)
SELECT r.company_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_companies,
       count(DISTINCT attendant_id) AS group_attendants
FROM reached r JOIN staff s ON s.company_id = other_id GROUP BY r.company_id
"""

APPROX_HEAVY_SELLERS = f"""{WITH_SALES}
SELECT attendant_id, product_id, count(*) AS estimated_lines,
       sum(count(*)) OVER ()::BIGINT AS total_lines
FROM rung_up WHERE standing AND attendant_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY attendant_id, product_id QUALIFY estimated_lines * 1000 >= total_lines
"""

ATTENDANT_RETENTION_CURVES = f"""
{WITH_SALES},
volumes AS (
    SELECT attendant_id, business_date, sum(quantity) AS volume,
           min(business_date) OVER (PARTITION BY attendant_id) AS first_date
    FROM fuel WHERE attendant_id <> 1 GROUP BY attendant_id, company_id, business_date
),
careers AS (
    SELECT bool_or(volume >= 400 AND business_date <= first_date + 6) AS early_winner,
           (least(max(business_date), DATE '2024-03-17') - first_date)::INT AS tenure_days,
           max(business_date) <= DATE '2024-03-17' AS has_left
    FROM volumes GROUP BY attendant_id, first_date HAVING tenure_days >= 7
),
steps AS (
    SELECT s.early_winner, s.tenure_days, count(*) AS at_risk,
           count(*) FILTER (c.tenure_days = s.tenure_days AND has_left) AS leavers,
           count(*) FILTER (c.tenure_days = s.tenure_days AND NOT has_left) AS stayers
    FROM (SELECT DISTINCT early_winner, tenure_days FROM careers) s
    JOIN careers c ON c.early_winner = s.early_winner AND c.tenure_days >= s.tenure_days
    GROUP BY s.early_winner, s.tenure_days
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY early_winner ORDER BY tenure_days)
              AS retention
FROM steps
"""
