"""DuckDB reference queries for the expected output of each load after a full run."""

from forecourt.rules import RETURN_LINK_TYPE
from forecourt.sales.sql import PRICED_COLUMNS, REVENUE, WITH_SALES

VALIDATED_LINE_LOAD = f"""
SELECT line_id,
       CASE WHEN r.sale_id IS NULL THEN 'no_receipt'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN line_cancelled IS NULL OR line_cancelled NOT IN ('N', 'S') THEN 'bad_flag'
            WHEN sold_at IS NULL THEN 'no_time'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN {REVENUE} IS NULL THEN 'missing_amount'
            WHEN {REVENUE} < 0 THEN 'negative_total'
            ELSE 'accepted' END AS verdict,
       quantity::DECIMAL(18,3) AS quantity, gross::DECIMAL(18,2) AS gross
FROM receipt_lines l
LEFT JOIN receipts r ON r.sale_id = l.sale_id LEFT JOIN products p ON p.product_id = l.product_id
"""

SALES_MART_PUBLISH = f"""{WITH_SALES}
SELECT line_id, month_start, company_id, business_date, product_id, attendant_id, {PRICED_COLUMNS}
FROM live
"""

DAILY_VOLUME_UPSERT = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, count(*) AS line_count,
       count(*) FILTER (quantity >= 20) AS qualifying_lines, sum(quantity)::DECIMAL(18,3) AS volume,
       count(DISTINCT coalesce(strftime(loaded_at, '%Y-%m'), 'none'))::INT AS batches
FROM fuel WHERE attendant_id IS NOT NULL GROUP BY ALL
"""

WAREHOUSE_LOAD = """
SELECT company_id, date_trunc('month', business_date)::DATE AS month_start,
       count(*) AS line_count, coalesce(sum(gross), 0)::DECIMAL(18,2) AS gross
FROM receipt_lines LEFT JOIN receipts USING (sale_id) LEFT JOIN till_sessions USING (session_id)
GROUP BY ALL
"""

COMPANY_EXTRACT_PUBLISH = f"""
WITH RECURSIVE own_sessions AS (SELECT * FROM till_sessions SEMI JOIN companies USING (company_id)),
own_receipts AS (SELECT * FROM receipts JOIN own_sessions USING (session_id)),
own_lines AS (SELECT * FROM receipt_lines JOIN own_receipts USING (sale_id)),
own_products AS (SELECT DISTINCT company_id, p.* FROM own_lines JOIN products p USING (product_id)),
own_categories AS (
    SELECT company_id, category_id, parent_id FROM own_products JOIN categories USING (category_id)
    UNION
    SELECT company_id, c.category_id, c.parent_id
    FROM own_categories o JOIN categories c ON c.category_id = o.parent_id
),
own_links AS (
    SELECT * FROM record_links JOIN own_lines ON source_id = line_id
    WHERE link_type = '{RETURN_LINK_TYPE}'
),
stored (company_id, table_name, id) AS (
    SELECT company_id, 'companies', company_id FROM companies
    UNION SELECT company_id, 'till_sessions', session_id FROM own_sessions
    UNION SELECT company_id, 'receipts', sale_id FROM own_receipts
    UNION SELECT company_id, 'receipt_lines', line_id FROM own_lines
    UNION SELECT company_id, 'products', product_id FROM own_products
    UNION SELECT company_id, 'categories', category_id FROM own_categories
    UNION SELECT company_id, 'measure_units', unit_id
    FROM own_products JOIN measure_units USING (unit_id)
    UNION SELECT company_id, 'people', person_id
    FROM own_lines JOIN people ON person_id = attendant_id
    UNION SELECT company_id, 'stock_movements', stock_movement_id
    FROM own_lines JOIN stock_movements USING (stock_movement_id)
    UNION SELECT company_id, 'return_lines', return_line_id
    FROM own_links JOIN return_lines ON return_line_id = target_id
    UNION ALL SELECT company_id, 'record_links', source_id FROM own_links
),
listed AS (
    SELECT company_id, unnest([
        'companies', 'till_sessions', 'receipts', 'receipt_lines', 'products', 'categories',
        'measure_units', 'people', 'stock_movements', 'return_lines', 'record_links'
    ]) AS table_name
    FROM companies
)
SELECT company_id, table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM listed LEFT JOIN stored USING (company_id, table_name) GROUP BY ALL
"""
