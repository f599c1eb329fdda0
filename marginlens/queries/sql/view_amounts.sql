-- The amounts of each order, once for every saved view that it lies in.
SELECT * FROM (SELECT filter_id, order_id FROM {filtered_orders}) JOIN {amounts} USING (order_id)
