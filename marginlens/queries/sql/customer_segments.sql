SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order, count(*) AS n_orders,
    sum(net)::DOUBLE AS monetary, (max(last_order) OVER () - last_order)::INT AS recency_days,
    (max(last_order) OVER () - first_order)::INT AS tenure_days,
    CASE WHEN n_orders >= 5 AND recency_days <= 30 THEN 'Champion' WHEN tenure_days <= 30 THEN 'New'
        WHEN n_orders >= 3 AND recency_days <= 90 THEN 'Loyal' WHEN recency_days > 90 THEN 'At Risk'
        ELSE 'Occasional' END AS customer_segment
FROM {amounts} GROUP BY customer_id
