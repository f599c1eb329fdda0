WITH sources AS (
    SELECT insight_key, impact_usd, category AS name, return_rate_pct AS figure, rate_multiple AS detail, category
    FROM {category_return_insights}
    UNION ALL SELECT insight_key, impact_usd, product_name, return_rate_pct, orders, category FROM {sku_return_insights}
    UNION ALL SELECT insight_key, impact_usd, month_label, mom_pct, NULL, NULL FROM {seasonal_drops}
    UNION ALL SELECT insight_key, impact_usd, customer_region, drop_pp, NULL, NULL FROM {region_decline_insight}
    UNION ALL SELECT insight_key, impact_usd, NULL, compression_pp, NULL, NULL FROM {discount_insight}
    UNION ALL SELECT insight_key, impact_usd, NULL, NULL, customers, NULL FROM {churn_insight}
), shown AS (
    SELECT insight_rank, insight_key, kind, name, unnest([s.impact_usd, figure, detail]) AS value,
        unnest([1, 2, 3]) AS slot
    FROM {analyze_orders}
    JOIN (SELECT DISTINCT ON (insight_key) * FROM sources ORDER BY impact_usd DESC, name,
        category) s USING (insight_key)
), texts AS (
    SELECT insight_rank, insight_key, kind, name, max(money) FILTER (slot = 1) AS impact_text,
        max(minus || tenths) FILTER (slot = 2) AS figure, max(tenths) FILTER (slot = 3) AS multiple,
        max(whole) FILTER (slot = 3) AS number
    FROM {display_texts} GROUP BY ALL
)
SELECT insight_rank, insight_key, CASE kind
    WHEN 'returns_category' THEN name || ' returns at ' || figure || '% — ' || multiple || 'x the company average'
    WHEN 'returns_sku' THEN name || ' (' || insight_key[14:] || ') — '
        || figure || '% returns on ' || number || ' orders'
    WHEN 'seasonal_drop' THEN name || ' net revenue fell ' || figure || '% month-over-month'
    WHEN 'region_decline' THEN name || ' revenue share collapsed ' || figure || 'pp from H1 to H2'
    WHEN 'discount_compression' THEN 'Holiday discounting compressed margin by ' || figure || 'pp'
    ELSE number || ' customers worth ' || impact_text || ' have gone quiet (90+ days)' END AS title, impact_text
FROM texts
