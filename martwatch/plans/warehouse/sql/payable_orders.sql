-- The order rows due for payment, with their payments.
SELECT order_id, timezone('UTC', order_date) AS order_date, total_amount AS amount,
       (SELECT count(*) FROM src_payments p WHERE p.order_id = o.order_id) AS payment_count,
       (SELECT coalesce(sum(p.amount), 0) FROM src_payments p
        WHERE p.order_id = o.order_id AND p.payment_status = 'completed')::DECIMAL(20, 2) AS paid_amount
FROM src_orders o
WHERE coalesce(order_status, '') NOT IN ('cancelled', 'pending')
