WITH states AS (
    SELECT month_end, customer_id, least(month_end, data_end) - max(order_date) AS recency,
        CASE WHEN count(*) >= 5 AND recency <= 30 THEN 'Champion'
            WHEN least(month_end, data_end) - min(order_date) <= 30 THEN 'New'
            WHEN count(*) >= 3 AND recency <= 90 THEN 'Loyal' WHEN recency > 90 THEN 'At Risk'
            ELSE 'Occasional' END AS to_segment
    FROM {month_ends} JOIN booked_orders ON order_date <= month_end GROUP BY month_end, data_end, customer_id
)
SELECT strftime(month_end, '%Y-%m') AS snapshot_month, from_segment, to_segment, count(*) AS customers
FROM (SELECT *, lag(to_segment, 1, 'None') OVER (PARTITION BY customer_id ORDER BY month_end) AS from_segment
    FROM states)
GROUP BY ALL
