-- The product versions that begin or end on the newest extract's date.
SELECT CASE WHEN is_current = 'N' THEN 'expired'
            WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'changed' ELSE 'new' END AS change_kind, *
FROM dim_products
QUALIFY (SELECT max(extract_date) FROM src_products) IN (effective_date, end_date)
