SELECT order_id, category, coalesce(filled, round(median(filled) OVER (), 9)) AS unit_price,
    given IS NULL AS unit_price_imputed,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN filled IS NOT NULL THEN 'category' ELSE 'global' END AS price_source
FROM (
    SELECT order_id, category, unit_price AS given,
        coalesce(given, if(category IS NULL, NULL, round(median(given) OVER (PARTITION BY category), 9))) AS filled
    FROM {surviving_orders}
)
