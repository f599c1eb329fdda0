SELECT customer_region, count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(net)::DOUBLE AS net_revenue,
    count(*) FILTER (returned) AS returned_orders,
    100 * net_revenue / nullif(sum(sum(net)) OVER (), 0) AS net_revenue_share_pct,
    100 * returned_orders / orders AS return_rate_pct,
    if(sum(count(h2)) OVER () > 0, 100 * sum(h1) / nullif(sum(sum(h1)) OVER (), 0), NULL) AS share_h1_pct,
    if(sum(count(h1)) OVER () > 0, 100 * sum(h2) / nullif(sum(sum(h2)) OVER (), 0), NULL) AS share_h2_pct,
    share_h2_pct - share_h1_pct AS share_change_pp
FROM (SELECT *, if(month(order_date) <= 6, net, NULL) AS h1, if(month(order_date) > 6, net, NULL) AS h2 FROM {amounts})
GROUP BY customer_region
