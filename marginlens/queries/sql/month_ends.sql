-- The last day of each calendar month of the order history, and the history's own last day.
SELECT last_day(unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)))
    AS month_end,
    max(order_date) AS data_end
FROM booked_orders
