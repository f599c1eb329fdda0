SELECT filter_id, order_id, order_date, customer_region, category
FROM saved_filters JOIN booked_orders
    ON (coalesce(start_date, end_date) IS NULL OR order_date IN (start_date, end_date)
        OR order_date BETWEEN start_date AND end_date OR order_date BETWEEN end_date AND start_date)
    AND (coalesce(len(regions), 0) = 0 OR list_contains(regions, customer_region))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
