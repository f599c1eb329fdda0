WITH kept AS MATERIALIZED {surviving_orders}
SELECT order_id, line_no, order_date, customer_id, region AS customer_region, product_id, product_name, category,
    trunc(abs(f.quantity))::BIGINT AS quantity, f.quantity < 0 AS quantity_adjusted,
    coalesce(f.unit_price, (SELECT round(median(unit_price), 9) FROM kept)) AS unit_price,
    f.unit_price IS NULL AS unit_price_imputed,
    unit_cost, least(greatest(coalesce(discount_pct, 0), 0), 100) AS discount_pct, returned,
    if(returned, coalesce(return_reason, 'Unknown'), return_reason) AS return_reason
FROM {filled_regions} f
