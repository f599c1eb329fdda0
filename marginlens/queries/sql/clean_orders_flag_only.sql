WITH kept AS MATERIALIZED (
    SELECT *, if(unit_price BETWEEN 0.01 AND 100000, unit_price, NULL) AS price FROM {usable_rows}
)
SELECT line_no, order_id, order_date, customer_id, region AS customer_region,
    trunc(f.quantity)::BIGINT AS quantity, f.quantity < 0 AS quantity_adjusted,
    coalesce(price, (SELECT median(price) FROM kept)) AS unit_price, price IS NULL AS unit_price_imputed,
    least(greatest(coalesce(discount_pct, 0), 0), 100) AS discount_pct, returned,
    if(returned, coalesce(return_reason, 'Unknown'), return_reason) AS return_reason
FROM {filled_regions} f
