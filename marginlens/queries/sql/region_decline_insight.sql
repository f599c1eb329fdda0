WITH halves AS (
    SELECT customer_region, count(*) FILTER (NOT late) AS orders_h1, count(*) FILTER (late) AS orders_h2,
        count(*) FILTER (late AND returned) AS returns_h2, sum(orders_h1) OVER ()::BIGINT AS company_orders_h1,
        sum(orders_h2) OVER ()::BIGINT AS company_orders_h2, sum(returns_h2) OVER () AS company_returns_h2,
        sum(sum(net) FILTER (late)) OVER () AS company_net_h2
    FROM (SELECT *, month(order_date) > 6 AS late FROM {amounts}) GROUP BY customer_region
)
SELECT 'region_decline::' || customer_region AS insight_key, customer_region, alert AND company_net_h2 > 0 AS fires,
    -share_change_pp / 100 * company_net_h2 AS impact_usd, share_h1_pct, share_h2_pct, -share_change_pp AS drop_pp,
    orders_h1, orders_h2, company_orders_h1, company_orders_h2, 100 * returns_h2 / orders_h2 AS region_return_rate_pct,
    100 * (company_returns_h2 - returns_h2) / nullif(company_orders_h2 - orders_h2, 0) AS rest_return_rate_pct
FROM {regional_shift} JOIN halves USING (customer_region) WHERE decline_rank = 1
