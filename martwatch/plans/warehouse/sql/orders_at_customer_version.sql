-- Each order row with the version of its customer that was valid on its UTC date.
SELECT order_id, timezone('UTC', o.order_date) AS order_date, total_amount, o.customer_id,
       effective_date AS customer_effective_date, city, state, status
FROM src_orders o
LEFT JOIN dim_customers c ON c.customer_id = o.customer_id AND effective_date <= timezone('UTC', o.order_date)
    AND (end_date IS NULL OR timezone('UTC', o.order_date) < end_date)
