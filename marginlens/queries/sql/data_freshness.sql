SELECT dataset, channel, row_count, first_order_date, last_order_date,
    (max(last_order_date) OVER () - last_order_date)::INT AS days_behind, last_received_at, max_delay_days
FROM (
    SELECT 'raw_orders' AS dataset, coalesce(sales_channel, 'unknown') AS channel, count(*) AS row_count,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date, max(received_at) AS last_received_at,
        max(received_at::DATE - order_date)::INT AS max_delay_days
    FROM {typed_orders} GROUP BY ALL
    UNION ALL SELECT 'booked_orders', 'all', count(*), min(order_date), max(order_date), NULL, NULL FROM booked_orders
)
