-- The number of rows in each of the nine models.
SELECT 'stg_customers' AS model, 'staging' AS layer, count(*) AS row_count FROM src_customers
WHERE extract_date = (SELECT max(extract_date) FROM src_customers)
UNION ALL SELECT 'stg_products', 'staging', count(*) FROM src_products
WHERE extract_date = (SELECT max(extract_date) FROM src_products)
UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM src_orders
UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM src_order_items
UNION ALL SELECT 'stg_payments', 'staging', count(*) FROM src_payments
UNION ALL SELECT 'dim_customers', 'dimension', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', 'dimension', count(*) FROM dim_products
UNION ALL SELECT 'fact_orders', 'fact', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', 'fact', count(*) FROM fact_order_items
