-- What each source table holds after one delivery.
WITH delivered AS (
    SELECT 'customers' AS table_name, customer_id AS id, created_at FROM src_customers
    UNION ALL SELECT 'products', product_id, created_at FROM src_products
    UNION ALL SELECT 'orders', order_id, created_at FROM src_orders
    UNION ALL SELECT 'order_items', order_item_id, created_at FROM src_order_items
    UNION ALL SELECT 'payments', payment_id, created_at FROM src_payments
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_keys,
       timezone('UTC', min(created_at)) AS first_created, timezone('UTC', max(created_at)) AS last_created
FROM (VALUES ('customers'), ('products'), ('orders'), ('order_items'), ('payments')) t(table_name)
LEFT JOIN delivered USING (table_name)
GROUP BY table_name
