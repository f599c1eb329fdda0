SELECT option_kind, row_number() OVER (PARTITION BY option_kind ORDER BY option_value)::INT AS option_rank, option_value
FROM (
    SELECT 'region' AS option_kind, customer_region AS option_value FROM booked_orders
    UNION SELECT 'category', category FROM booked_orders
    UNION SELECT 'first_date', min(order_date)::VARCHAR FROM booked_orders
    UNION SELECT 'last_date', max(order_date)::VARCHAR FROM booked_orders
)
WHERE option_value IS NOT NULL
