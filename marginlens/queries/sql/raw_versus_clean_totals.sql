SELECT stage, count(*) AS row_count, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
    min(order_date) AS first_date, max(order_date) AS last_date,
    coalesce(sum(quantity * unit_price * (1 - discount_pct / 100)), 0) AS gross_revenue,
    100 * avg(returned::INT) AS return_rate_pct
FROM (SELECT 'raw' AS stage, * FROM {typed_orders} UNION ALL BY NAME SELECT 'cleaned' AS stage, * FROM {clean_orders})
GROUP BY stage
