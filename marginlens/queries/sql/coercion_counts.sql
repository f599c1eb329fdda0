WITH fields AS (
    SELECT unnest(['quantity', 'unit_price', 'unit_cost', 'discount_pct', 'order_date', 'returned']) AS column_name,
        unnest([r.quantity, r.unit_price, r.unit_cost, r.discount_pct, r.order_date, r.returned]) AS text,
        unnest([t.quantity IS NOT NULL, t.unit_price IS NOT NULL, t.unit_cost IS NOT NULL,
            t.discount_pct IS NOT NULL, t.order_date IS NOT NULL,
            t.returned OR r.returned IN ('False', 'false', 'FALSE', '0')]) AS readable
    FROM raw_orders r JOIN {typed_orders} t USING (line_no)
)
SELECT column_name, count(*) FILTER (absent) AS missing, count(*) FILTER (NOT absent AND NOT readable) AS unreadable,
    count(*) FILTER (readable) AS parsed
FROM (SELECT *, text IS NULL OR text IN {missing_tokens} AS absent FROM fields)
GROUP BY column_name
