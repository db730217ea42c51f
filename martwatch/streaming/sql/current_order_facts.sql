-- The standing row of each order, with its item count and the date of its customer's current version.
SELECT order_id, o.customer_id, c.effective_date AS customer_effective_date, timezone('UTC', order_date) AS order_date,
       order_status, total_amount, timezone('UTC', o.updated_at) AS updated_at,
       (SELECT count(*) FROM src_order_items i WHERE i.order_id = o.order_id) AS total_items
FROM src_orders o
LEFT JOIN dim_customers c ON c.customer_id = o.customer_id AND c.is_current = 'Y'
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY o.updated_at DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
             o.order_date DESC NULLS LAST, o.customer_id DESC NULLS LAST) = 1
