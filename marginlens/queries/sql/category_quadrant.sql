SELECT *, CASE WHEN over_threshold AND margin_pct < company_margin_pct THEN 'margin_bleed'
    WHEN NOT over_threshold AND margin_pct >= company_margin_pct THEN 'healthy' ELSE 'mixed' END AS quadrant
FROM (
    SELECT category, net_revenue, margin_pct, return_rate_pct,
        (SELECT margin_pct FROM {company_kpis}) AS company_margin_pct, return_rate_pct >= 15 AS over_threshold,
        low_volume
    FROM {category_performance}
)
