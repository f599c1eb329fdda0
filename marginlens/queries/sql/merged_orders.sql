-- The booked orders with the cleaned export merged in.
WITH updates AS MATERIALIZED {exact_clean_orders}
SELECT *, if(order_id IN (SELECT order_id FROM booked_orders), 'updated', 'inserted') AS change_kind FROM updates
UNION ALL BY NAME SELECT *, 'kept' AS change_kind FROM booked_orders ANTI JOIN updates USING (order_id)
