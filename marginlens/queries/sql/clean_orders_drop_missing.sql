SELECT * EXCLUDE (product_name, category, unit_cost) FROM {clean_orders}
WHERE line_no IN (SELECT line_no FROM {surviving_orders} WHERE unit_price IS NOT NULL AND customer_region IS NOT NULL)
