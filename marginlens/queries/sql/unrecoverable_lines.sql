-- Export rows that lack an essential value, or whose amounts are too large to be held.
SELECT line_no FROM {typed_orders}
WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_cost IS NULL
    OR greatest(abs(quantity), 1)
        * greatest(if(unit_price BETWEEN 0.01 AND 100000, unit_price, 100000), abs(unit_cost), 1) >= 1e15
