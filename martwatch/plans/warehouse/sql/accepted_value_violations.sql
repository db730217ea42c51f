-- The source values outside their accepted sets.
SELECT table_name, column_name, value, count(*) AS occurrences
FROM (
    SELECT 'src_customers' AS table_name, 'status' AS column_name, status AS value FROM src_customers
    WHERE status NOT IN ('active', 'inactive')
    UNION ALL SELECT 'src_products', 'status', status FROM src_products
    WHERE status NOT IN ('active', 'discontinued')
    UNION ALL SELECT 'src_orders', 'order_status', order_status FROM src_orders
    WHERE order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
    UNION ALL SELECT 'src_payments', 'payment_method', payment_method FROM src_payments
    WHERE payment_method NOT IN ('credit_card', 'debit_card', 'paypal', 'bank_transfer')
    UNION ALL SELECT 'src_payments', 'payment_status', payment_status FROM src_payments
    WHERE payment_status NOT IN ('completed', 'failed', 'refunded')
)
GROUP BY ALL
