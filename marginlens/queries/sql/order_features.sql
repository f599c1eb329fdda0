-- Fractions are rounded in integers: the per-unit price and profit are scaled by 10^12.
SELECT order_id, returned::INT AS return_flag, round(paid, 2)::DOUBLE AS discounted_unit_price,
    gross::DOUBLE AS gross_revenue, cogs::DOUBLE AS cogs, net::DOUBLE AS net_revenue,
    refund::DOUBLE AS revenue_lost_to_returns, profit::DOUBLE AS net_profit,
    if(returned OR quantity = 0 OR paid = 0, NULL,
        sign(gain) * sign(price) * ((abs(gain) * 100000 // abs(price) + 5) // 10) / 10000) AS margin_pct,
    ((sum(returned::INT) OVER product * 100000 // count(*) OVER product + 5) // 10) / 10000 AS sku_return_rate,
    order_year_month, month(order_date)::INT AS month
FROM (
    SELECT *, unit_price::DECIMAL(20, 6) * (100 - discount_pct) * 0.01 AS paid,
        (paid * 1000000000000)::HUGEINT AS price, ((paid - unit_cost) * 1000000000000)::HUGEINT AS gain
    FROM {amounts}
)
WINDOW product AS (PARTITION BY product_id)
