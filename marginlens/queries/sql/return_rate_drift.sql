SELECT category, order_year_month, orders, 100 * returns / orders AS return_rate_pct,
    coalesce(sum(orders) OVER earlier, 0)::BIGINT AS baseline_orders,
    100 * sum(returns) OVER earlier / sum(orders) OVER earlier AS baseline_rate_pct,
    return_rate_pct - baseline_rate_pct AS drift_pp
FROM (
    SELECT category, order_year_month, count(*) AS orders, count(*) FILTER (returned) AS returns
    FROM {amounts} WHERE category IS NOT NULL GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY category ORDER BY order_year_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
