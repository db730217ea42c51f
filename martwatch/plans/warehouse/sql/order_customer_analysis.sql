-- The order rows of known customers, under the customer's current name.
SELECT o.order_id, c.first_name, c.last_name, timezone('UTC', o.order_date) AS order_date, o.total_amount,
       (SELECT count(*) FROM src_order_items i WHERE i.order_id = o.order_id) AS total_items
FROM src_orders o
JOIN dim_customers c ON c.customer_id = o.customer_id AND c.is_current = 'Y'
