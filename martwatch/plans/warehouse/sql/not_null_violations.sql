-- The nulls in every column of the sources.
WITH cells AS (
    SELECT 'src_customers' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM src_customers) ON *)
    UNION ALL SELECT 'src_products', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM src_products) ON *)
    UNION ALL SELECT 'src_orders', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM src_orders) ON *)
    UNION ALL SELECT 'src_order_items', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM src_order_items) ON *)
    UNION ALL SELECT 'src_payments', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM src_payments) ON *)
)
SELECT table_name, name AS column_name, count(*) AS row_count, count(*) FILTER (value) AS null_rows,
       if(null_rows = 0, 'pass', 'fail') AS status
FROM cells
GROUP BY table_name, name
