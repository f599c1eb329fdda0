SELECT order_id, warning, unit_price, unit_cost, unit_price_imputed, return_reason
FROM (SELECT *, unnest(['cost_above_price', 'stray_reason']) AS warning FROM {clean_orders})
WHERE if(warning = 'stray_reason', NOT returned AND return_reason IS NOT NULL, unit_cost > unit_price)
