SELECT window_start, category, count(*) AS orders, count(*) FILTER (returned) AS returned_orders,
    100 * returned_orders / orders AS return_rate_pct, sum(refund + writeoff)::DOUBLE AS returns_cost,
    orders >= 50 AND 100 * returned_orders >= 15 * orders AS alert
FROM (SELECT *, order_date - unnest(range(28))::INT AS window_start FROM {amounts} WHERE category IS NOT NULL)
WHERE isodow(window_start) = 1 GROUP BY window_start, category
