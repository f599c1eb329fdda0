SELECT order_id, p.product_id IS NOT NULL AS product_known, c.customer_id IS NOT NULL AS customer_known,
    p.product_name AS catalog_name, p.category AS catalog_category, p.unit_price::DOUBLE AS catalog_price,
    p.unit_cost::DOUBLE AS catalog_cost, home_region, coalesce(o.category != p.category, false) AS category_differs,
    coalesce(o.unit_price != p.unit_price, false) AS price_differs,
    coalesce(customer_region != home_region, false) AS region_differs
FROM booked_orders o
LEFT JOIN product_catalog p ON p.product_id = o.product_id
LEFT JOIN customer_master c ON c.customer_id = o.customer_id
