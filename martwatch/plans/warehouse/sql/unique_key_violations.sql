-- The natural keys that occur more than once; of extracts, only the newest counts.
SELECT table_name, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'src_customers' AS table_name, 'customer_id' AS column_name, customer_id AS value FROM src_customers
    WHERE extract_date = (SELECT max(extract_date) FROM src_customers)
    UNION ALL SELECT 'src_products', 'product_id', product_id FROM src_products
    WHERE extract_date = (SELECT max(extract_date) FROM src_products)
    UNION ALL SELECT 'src_orders', 'order_id', order_id FROM src_orders
    UNION ALL SELECT 'src_order_items', 'order_item_id', order_item_id FROM src_order_items
    UNION ALL SELECT 'src_payments', 'payment_id', payment_id FROM src_payments
)
GROUP BY ALL
HAVING count(value) > 1
