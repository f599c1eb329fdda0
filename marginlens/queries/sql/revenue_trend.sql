SELECT order_year_month, net_revenue, greatest(round(gross_revenue - net_revenue, 2), 0) AS lost_revenue,
    return_rate_pct,
    coalesce(round(mom_net_pct, 10) <= -10, false) AS is_drop
FROM {monthly_trend} QUALIFY sum(gross_revenue) OVER () > 0
