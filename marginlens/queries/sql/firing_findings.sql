-- What the six rules find in the booked orders, given a table named segments.
SELECT insight_key, split_part(insight_key, '::', 1) AS kind,
    if(insight_key = kind, NULL, insight_key[len(kind) + 3:]) AS subject, impact_usd
FROM (
    SELECT insight_key, impact_usd, fires FROM {category_return_insights}
    UNION ALL SELECT insight_key, impact_usd, fires FROM {sku_return_insights}
    UNION ALL SELECT insight_key, impact_usd, fires FROM {seasonal_drops}
    UNION ALL SELECT insight_key, impact_usd, fires FROM {region_decline_insight}
    UNION ALL SELECT insight_key, impact_usd, fires FROM {discount_insight}
    UNION ALL SELECT insight_key, impact_usd, fires FROM {lapsed_customers}
)
WHERE fires
