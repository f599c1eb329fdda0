SELECT product_id, row_number() OVER ranking AS cost_rank, orders, cost::DOUBLE AS returns_cost,
    100 * cost / sum(cost) OVER () AS share_pct,
    100 * sum(cost) OVER ranking / sum(cost) OVER () AS cumulative_share_pct,
    product_id IN (SELECT product_id FROM {top_return_drivers}) AS on_watchlist
FROM (SELECT product_id, count(*) AS orders, sum(refund + writeoff) AS cost FROM {amounts} GROUP BY product_id)
WINDOW ranking AS (ORDER BY cost DESC, product_id)
QUALIFY sum(cost) OVER () > 0
