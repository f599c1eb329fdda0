SELECT filter_id, customer_segment, count(DISTINCT customer_id) AS customers, count(*) AS orders,
    sum(net)::DOUBLE AS net_revenue,
    100 * net_revenue / nullif(sum(sum(net)) OVER (PARTITION BY filter_id), 0) AS net_revenue_share_pct
FROM {view_amounts} JOIN {customer_segments} USING (customer_id) GROUP BY filter_id, customer_segment
