"""DuckDB reference queries for the goal plan jobs."""

from forecourt.report.sql import GRID_CELLS
from forecourt.sales.sql import WITH_SALES


def _plan_days_sql(attendant_col: str, day_expr: str) -> str:
    return f"""(
        SELECT plan_id, prize, count_goal, product_goal, total_goal, {attendant_col}, {day_expr} AS day,
               (count(*) FILTER (net >= min_line_quantity) >= count_goal) IS TRUE AS count_met,
               (sum(if(product_id = 12576, net, 0)) >= product_goal
                OR sum(if(product_id = 12577, net, 0)) >= product_goal
                OR sum(if(product_id = 12578, net, 0)) >= product_goal) IS TRUE AS product_met,
               (sum(net) >= total_goal) IS TRUE AS total_met
        FROM named JOIN (SELECT DISTINCT * FROM goal_plans) USING (company_id)
        WHERE list_contains(product_ids, product_id)
          AND business_date BETWEEN start_date AND end_date
          AND issued_at::DATE BETWEEN start_date AND end_date
          AND sold_at::DATE BETWEEN start_date AND end_date
        GROUP BY plan_id, prize, count_goal, product_goal, total_goal, {attendant_col}, {day_expr}
    )"""


PLAN_PAYOUTS = f"""{WITH_SALES}
SELECT plan_id, attendant_id,
       sum(count_met::INT + product_met::INT + total_met::INT)::BIGINT AS goals_met,
       (goals_met * prize)::DECIMAL(18,2) AS payout
FROM {_plan_days_sql("attendant_id", "business_date")} GROUP BY plan_id, attendant_id, prize
"""

PLAN_AWARD_GRIDS = f"""{WITH_SALES}
SELECT plan_id, attendant, {GRID_CELLS}
FROM (
    SELECT *, if(count_met, prize, 0) AS count_award, if(product_met, prize, 0) AS product_award,
           if(total_met, prize, 0) AS total_award
    FROM {_plan_days_sql("attendant", "day(business_date)")}
)
GROUP BY plan_id, attendant
"""

PLAN_VALIDATION = """
WITH plans AS (SELECT *, count(*) AS copies FROM goal_plans GROUP BY ALL),
entries AS (SELECT plan_id, unnest(list_distinct(product_ids)) AS product_id FROM plans),
dates AS (
    SELECT plan_id, start_date + unnest(range(least(end_date - start_date, 99) + 1))::INT AS d
    FROM plans
)
SELECT plan_id, copies, coalesce(len(list_distinct(product_ids)), 0)::INT AS product_count,
       CASE WHEN company_id IS NULL OR start_date IS NULL OR end_date IS NULL
                OR product_ids IS NULL OR min_line_quantity IS NULL OR count_goal IS NULL
                OR product_goal IS NULL OR total_goal IS NULL OR prize IS NULL THEN 'missing_value'
            WHEN start_date > end_date THEN 'reversed_dates'
            WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
            WHEN product_count = 0 THEN 'no_products'
            WHEN plan_id IN (SELECT plan_id FROM entries ANTI JOIN products USING (product_id))
                THEN 'unknown_product'
            WHEN min_line_quantity <= 0 OR count_goal <= 0 OR product_goal <= 0 OR total_goal <= 0
                OR prize <= 0 THEN 'bad_amount'
            WHEN plan_id IN (SELECT plan_id FROM dates GROUP BY plan_id, day(d) HAVING count(*) > 1)
                THEN 'days_collide'
            WHEN prize <> 3 THEN 'blank_grid'
            ELSE 'ok' END AS verdict
FROM plans
"""

PLAN_OVERLAPS = """
WITH plans AS (SELECT DISTINCT * FROM goal_plans WHERE start_date <= end_date)
SELECT a.plan_id AS plan_a, b.plan_id AS plan_b, company_id,
       greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.end_date, b.end_date) AS overlap_end,
       len(list_distinct(list_intersect(a.product_ids, b.product_ids)))::INT AS shared_products
FROM plans a JOIN plans b USING (company_id)
WHERE plan_a < plan_b AND overlap_start <= overlap_end AND shared_products > 0
"""
