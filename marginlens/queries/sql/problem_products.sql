-- Every listing with enough orders and a high return rate, ranked by the cost of its returns.
SELECT row_number() OVER (ORDER BY sum(refund + writeoff) DESC, product_id, product_name, category)::INT AS driver_rank,
    product_id, product_name, category, count(*) AS orders, sum(quantity)::BIGINT AS units,
    sum(net)::DOUBLE AS net_revenue, sum(refund)::DOUBLE AS refunded, sum(writeoff)::DOUBLE AS writeoff,
    count(*) FILTER (returned) AS returned_orders,
    coalesce(first(return_reason ORDER BY votes DESC, return_reason) FILTER (votes > 0), '') AS top_return_reason,
    sum(refund + writeoff)::DOUBLE AS returns_cost, 100 * returned_orders / orders AS return_rate_pct
FROM (
    SELECT *, count(return_reason) FILTER (returned)
        OVER (PARTITION BY product_id, product_name, category, return_reason) AS votes
    FROM {amounts} WHERE product_name IS NOT NULL AND category IS NOT NULL
)
GROUP BY product_id, product_name, category HAVING orders >= 20 AND 100 * returned_orders >= 15 * orders
