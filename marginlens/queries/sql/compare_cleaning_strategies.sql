WITH priced AS (
    SELECT c.* EXCLUDE (unit_price), s.customer_region IS NULL AS lacked_region,
        unnest(['median', 'category_median', 'drop']) AS price_strategy,
        unnest([c.unit_price, p.unit_price::DECIMAL(13, 6), c.unit_price]) AS price
    FROM {exact_clean_orders} c
    JOIN {impute_prices_by_category} p USING (order_id)
    JOIN {surviving_orders} s USING (order_id)
), outcomes AS (
    SELECT *,
        NOT (price_strategy = 'drop' AND unit_price_imputed OR region_strategy = 'drop' AND lacked_region) AS stays
    FROM (SELECT *, unnest(['mode', 'drop']) AS region_strategy FROM priced)
)
SELECT price_strategy, region_strategy, count(*) FILTER (stays) AS rows_out,
    count(*) FILTER (stays AND unit_price_imputed) AS imputed_orders,
    count(*) FILTER (stays AND unit_cost > price) AS cost_above_price,
    sum(if(stays AND NOT returned, round(quantity * price * (100 - discount_pct) * 0.01, 2), 0))::DOUBLE AS net_revenue
FROM outcomes GROUP BY ALL
