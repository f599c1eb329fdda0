SELECT 'discount_compression' AS insight_key, coalesce(round(gap, 10) >= 1.5, false) AS fires,
    gap / 100 * peak_net_revenue AS impact_usd, gap AS compression_pp, * EXCLUDE (gap)
FROM (
    SELECT 100 * sum(profit) FILTER (peak) / nullif(sum(net) FILTER (peak), 0) AS peak_margin_pct,
        100 * sum(profit) FILTER (NOT peak) / nullif(sum(net) FILTER (NOT peak), 0) AS rest_margin_pct,
        rest_margin_pct - peak_margin_pct AS gap, (sum(net) FILTER (peak))::DOUBLE AS peak_net_revenue,
        avg(discount_pct) FILTER (peak) AS peak_avg_discount_pct,
        avg(discount_pct) FILTER (NOT peak) AS rest_avg_discount_pct
    FROM (SELECT *, month(order_date) >= 11 AS peak FROM {amounts}) HAVING count(DISTINCT peak) = 2
)
