-- The booked orders with their derived columns and segment.
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost,
    discount_pct::DOUBLE AS discount_pct)
FROM booked_orders
JOIN {order_features} USING (order_id)
JOIN (SELECT customer_id, customer_segment FROM {customer_segments}) USING (customer_id)
