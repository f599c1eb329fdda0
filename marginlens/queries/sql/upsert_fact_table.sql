WITH merged AS MATERIALIZED {merged_orders}
SELECT order_id, change_kind, order_date, customer_id, product_id, quantity, returned, net_revenue, sku_return_rate,
    customer_segment
FROM (WITH booked_orders AS (FROM merged) FROM {fact_rows})
