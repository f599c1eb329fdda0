SELECT order_year_month, strftime(min(order_date), '%b %y') AS month_label, count(*) AS orders,
    sum(gross)::DOUBLE AS gross_revenue, sum(net)::DOUBLE AS net_revenue, sum(profit)::DOUBLE AS net_profit,
    count(*) FILTER (returned) AS returned_orders, avg(discount_pct) AS avg_discount_pct,
    100 * returned_orders / orders AS return_rate_pct,
    lag(net_revenue) OVER (ORDER BY order_year_month) AS prev_net_revenue,
    lag(orders) OVER (ORDER BY order_year_month) AS prev_orders,
    100 * (net_revenue / nullif(prev_net_revenue, 0) - 1) AS mom_net_pct
FROM {amounts} GROUP BY order_year_month
