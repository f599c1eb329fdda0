SELECT customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS orders, sum(net)::DOUBLE AS net_revenue,
    100 * orders / sum(orders) OVER () AS order_share_pct,
    100 * net_revenue / nullif(sum(sum(net)) OVER (), 0) AS net_revenue_share_pct
FROM {amounts} JOIN {customer_segments} USING (customer_id) GROUP BY customer_segment
