SELECT month_end AS cutoff_date, count(*) FILTER (lapsed) AS lapsed_customers,
    count(*) FILTER (lapsed AND back) AS reactivated_customers,
    100 * reactivated_customers / nullif(lapsed_customers, 0) AS reactivation_rate_pct
FROM (
    SELECT month_end, month_end - max(order_date) FILTER (order_date <= month_end) > 90 AS lapsed,
        max(order_date) > month_end AS back
    FROM {month_ends} JOIN booked_orders ON order_date <= month_end + 30
    WHERE month_end + 30 <= data_end GROUP BY month_end, customer_id
)
GROUP BY month_end
