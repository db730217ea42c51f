-- Each order row's stated total against the sum of its items.
SELECT order_id, o.total_amount AS previous_amount, t.amount::DECIMAL(20, 2) AS total_amount,
       o.total_amount IS DISTINCT FROM t.amount AS changed
FROM src_orders o
LEFT JOIN (SELECT order_id, sum(line_total) AS amount FROM src_order_items GROUP BY order_id) t USING (order_id)
