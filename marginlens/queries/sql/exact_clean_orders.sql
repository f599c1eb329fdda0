-- The cleaned orders with decimal numbers, so that amounts come out exact.
SELECT * REPLACE (
    unit_price::DECIMAL(13, 6) AS unit_price, unit_cost::DECIMAL(15, 6) AS unit_cost,
    discount_pct::DECIMAL(7, 4) AS discount_pct
)
FROM {clean_orders}
