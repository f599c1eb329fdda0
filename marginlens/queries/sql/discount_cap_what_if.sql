SELECT year(order_date)::INT AS order_year, category, count(*) AS orders,
    count(*) FILTER (discount_pct > 20) AS capped_orders, count(*) FILTER (discount_pct > 25) AS sign_off_orders,
    sum(net)::DOUBLE AS net_revenue, sum(capped)::DOUBLE AS capped_net_revenue,
    sum(capped - net)::DOUBLE AS regained_revenue
FROM (
    SELECT *, if(returned, 0, round(quantity * unit_price * (100 - least(discount_pct, 20)) * 0.01, 2)) AS capped
    FROM {amounts} WHERE month(order_date) >= 11 AND category IS NOT NULL
)
GROUP BY ALL
