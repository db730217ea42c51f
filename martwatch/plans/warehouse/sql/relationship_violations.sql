-- The ids that a source uses and its parent lacks.
SELECT table_name, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'src_orders' AS table_name, 'customer_id' AS column_name, customer_id AS value
    FROM src_orders ANTI JOIN src_customers USING (customer_id)
    UNION ALL SELECT 'src_order_items', 'order_id', order_id
    FROM src_order_items ANTI JOIN src_orders USING (order_id)
    UNION ALL SELECT 'src_order_items', 'product_id', product_id
    FROM src_order_items ANTI JOIN src_products USING (product_id)
    UNION ALL SELECT 'src_payments', 'order_id', order_id
    FROM src_payments ANTI JOIN src_orders USING (order_id)
)
WHERE value IS NOT NULL
GROUP BY ALL
