-- Each order row with its item count and the date of its customer's current version.
SELECT o.order_id, c.effective_date AS customer_effective_date, timezone('UTC', o.order_date) AS order_date,
       o.order_status, o.total_amount,
       (SELECT count(*) FROM src_order_items i WHERE i.order_id = o.order_id) AS total_items,
       o.shipping_city, o.shipping_state, timezone('UTC', o.created_at) AS created_at
FROM src_orders o
LEFT JOIN dim_customers c ON c.customer_id = o.customer_id AND c.is_current = 'Y'
