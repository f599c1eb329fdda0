-- The five largest findings, the last place reserved for a product, given a table named segments.
WITH ordered AS (
    SELECT insight_key, kind, max(impact_usd) AS impact_usd, row_number() OVER (ORDER BY max(impact_usd) DESC,
        list_position(['returns_category', 'returns_sku', 'seasonal_drop', 'region_decline', 'discount_compression',
            'churn_at_risk'], kind), insight_key) AS place
    FROM {firing_findings} GROUP BY insight_key, kind
)
SELECT least(place, 5)::INT AS insight_rank, insight_key, kind, impact_usd, place > 5 AS promoted
FROM ordered
ORDER BY place = (SELECT min(place) FROM ordered WHERE kind = 'returns_sku') DESC, place LIMIT 5
