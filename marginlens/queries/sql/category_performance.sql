SELECT category, count(*) AS orders, sum(net)::DOUBLE AS net_revenue, sum(profit)::DOUBLE AS net_profit,
    sum(refund)::DOUBLE AS refunded, sum(writeoff)::DOUBLE AS writeoff, count(*) FILTER (returned) AS returned_orders,
    avg(discount_pct) AS avg_discount_pct,
    coalesce(first(return_reason ORDER BY votes DESC, return_reason) FILTER (votes > 0), '') AS top_return_reason,
    sum(refund + writeoff)::DOUBLE AS returns_cost,
    100 * net_revenue / nullif(sum(sum(net)) OVER (), 0) AS net_revenue_share_pct,
    100 * net_profit / nullif(net_revenue, 0) AS margin_pct, 100 * returned_orders / orders AS return_rate_pct,
    orders < 50 AS low_volume
FROM (SELECT *, count(return_reason) FILTER (returned) OVER (PARTITION BY category, return_reason) AS votes
    FROM {amounts})
WHERE category IS NOT NULL GROUP BY category
