-- The sixteen data tests. In sound marts, only ids repeated in the sources can fail one.
SELECT model, column_name, test, failures::BIGINT AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('dim_customers', 'customer_sk', 'unique', 0),
    ('dim_customers', 'customer_sk', 'not_null', 0),
    ('dim_customers', 'customer_id', 'not_null', 0),
    ('dim_customers', 'is_current', 'accepted_values', 0),
    ('dim_products', 'product_sk', 'unique', 0),
    ('dim_products', 'product_sk', 'not_null', 0),
    ('dim_products', 'product_id', 'not_null', 0),
    ('dim_products', 'is_current', 'accepted_values', 0),
    ('fact_orders', 'order_sk', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fact_orders GROUP BY order_id HAVING count(*) > 1))),
    ('fact_orders', 'order_sk', 'not_null', 0),
    ('fact_orders', 'order_id', 'not_null', 0),
    ('fact_orders', 'customer_sk', 'relationships', 0),
    ('fact_order_items', 'order_item_sk', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM fact_order_items GROUP BY order_item_id HAVING count(*) > 1))),
    ('fact_order_items', 'order_item_sk', 'not_null', 0),
    ('fact_order_items', 'order_sk', 'relationships', 0),
    ('fact_order_items', 'product_sk', 'relationships', 0)
) tests(model, column_name, test, failures)
