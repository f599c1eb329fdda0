WITH kept AS MATERIALIZED {surviving_orders}
SELECT order_id, customer_id, region AS customer_region,
    if(usual_region IS NULL, 'global', 'customer') AS region_source, coalesce(supporting_orders, 0) AS supporting_orders
FROM {filled_regions} f
WHERE f.customer_region IS NULL
