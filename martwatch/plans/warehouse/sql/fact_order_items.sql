-- Each item row, once per row of its order, with the date of its product's current version.
SELECT p.effective_date AS product_effective_date, i.* REPLACE (timezone('UTC', i.created_at) AS created_at)
FROM src_order_items i
LEFT JOIN src_orders o ON o.order_id = i.order_id
LEFT JOIN dim_products p ON p.product_id = i.product_id AND p.is_current = 'Y'
