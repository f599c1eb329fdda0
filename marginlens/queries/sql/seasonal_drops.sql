SELECT order_year_month, month_label, 'seasonal_drop::' || order_year_month AS insight_key,
    row_number() OVER (ORDER BY round(net_revenue - prev_net_revenue, 2), order_year_month)::INT AS drop_rank,
    drop_rank <= 2 AS fires, round(prev_net_revenue - net_revenue, 2) AS impact_usd, mom_net_pct AS mom_pct,
    prev_net_revenue, net_revenue, prev_orders, orders
FROM {monthly_trend} WHERE round(mom_net_pct, 10) <= -10
