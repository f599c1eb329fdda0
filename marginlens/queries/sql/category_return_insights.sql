SELECT c.*,
    coalesce(action_text, (SELECT action_text FROM reason_actions WHERE return_reason = 'Changed mind')) AS action_text
FROM (
    SELECT 'returns_category::' || category AS insight_key, category, NOT low_volume AND return_rate_pct >= 15 AS fires,
        returns_cost AS impact_usd, return_rate_pct,
        return_rate_pct / (SELECT nullif(100 * avg(returned::INT), 0) FROM booked_orders) AS rate_multiple,
        100 * returned_orders / (SELECT nullif(sum(returned::INT), 0) FROM booked_orders) AS share_of_returns_pct,
        if(top_return_reason = '', 'Changed mind', top_return_reason) AS top_reason
    FROM {category_performance}
) c LEFT JOIN reason_actions ON return_reason = top_reason
