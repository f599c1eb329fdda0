SELECT customer_region, row_number() OVER (ORDER BY round(share_change_pp, 10), customer_region)::INT AS decline_rank,
    share_h1_pct, share_h2_pct, share_change_pp, round(share_change_pp, 10) <= -2 AS alert
FROM {regional_performance} WHERE share_change_pp IS NOT NULL
