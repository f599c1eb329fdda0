SELECT '01_revenue_trend' AS chart, order_year_month AS label,
    unnest(['net_revenue', 'lost_revenue', 'return_rate_pct', 'is_drop']) AS measure,
    unnest([net_revenue, lost_revenue, return_rate_pct, is_drop::DOUBLE]) AS amount
FROM {revenue_trend}
UNION ALL
SELECT '02_category_margin_vs_returns', category,
    unnest(['return_rate_pct', 'margin_pct', 'net_revenue', 'company_margin_pct']),
    unnest([return_rate_pct, margin_pct, net_revenue, company_margin_pct])
FROM {category_quadrant}
UNION ALL
SELECT '03_return_pareto', product_id,
    unnest(['returns_cost', 'cumulative_share_pct', 'on_watchlist']),
    unnest([returns_cost, cumulative_share_pct, on_watchlist::DOUBLE])
FROM {return_pareto} WHERE cost_rank <= 12
UNION ALL
SELECT '04_regional_share_shift', customer_region,
    unnest(['share_h1_pct', 'share_h2_pct', 'share_change_pp', 'alert']),
    unnest([share_h1_pct, share_h2_pct, share_change_pp, alert::DOUBLE])
FROM {regional_shift}
UNION ALL
SELECT '05_customer_segments', customer_segment,
    unnest(['customers', 'net_revenue', 'net_revenue_share_pct']),
    unnest([customers::DOUBLE, net_revenue, net_revenue_share_pct])
FROM {segment_summary}
