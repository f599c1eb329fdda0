SELECT product_id, product_name, category, 'returns_sku::' || product_id AS insight_key, driver_rank <= 5 AS fires,
    returns_cost AS impact_usd, orders, returned_orders, return_rate_pct,
    (SELECT 100 * avg(returned::INT) FROM booked_orders) AS company_return_rate_pct
FROM {problem_products}
