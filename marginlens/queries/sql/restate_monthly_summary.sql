WITH merged AS MATERIALIZED {merged_orders}, sides AS (
    SELECT order_id, order_year_month, returned, net, false AS later FROM {amounts}
    UNION ALL
    SELECT order_id, order_year_month, returned, net, true FROM (WITH booked_orders AS (FROM merged) FROM {amounts})
)
SELECT order_year_month, count(*) FILTER (NOT later) AS orders_before, count(*) FILTER (later) AS orders_after,
    count(*) FILTER (returned AND NOT later) AS returned_before, count(*) FILTER (returned AND later) AS returned_after,
    sum(if(later, 0, net))::DOUBLE AS net_before, sum(if(later, net, 0))::DOUBLE AS net_after
FROM sides JOIN (SELECT order_id, change_kind FROM merged) USING (order_id)
GROUP BY order_year_month HAVING bool_or(change_kind != 'kept')
