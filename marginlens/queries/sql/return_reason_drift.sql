WITH returns AS (
    SELECT category, order_year_month, coalesce(return_reason, 'Unknown') AS reason,
        dense_rank() OVER (PARTITION BY category ORDER BY order_year_month) AS month_no
    FROM {amounts} WHERE returned AND category IS NOT NULL
), sides AS (
    SELECT category, month_no + back AS target, reason, max(order_year_month) FILTER (back = 0) AS month,
        count(*) FILTER (back = 0) AS now, count(*) FILTER (back > 0) AS earlier
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM returns) GROUP BY ALL
), shares AS (
    SELECT *, now / nullif(sum(now) OVER whole, 0) - earlier / nullif(sum(earlier) OVER whole, 0) AS change
    FROM sides WINDOW whole AS (PARTITION BY category, target)
)
SELECT category, max(month) AS order_year_month, sum(now)::BIGINT AS returned_orders,
    first(reason ORDER BY now DESC, reason) AS top_return_reason, 100 * max(now) / sum(now) AS top_reason_share_pct,
    sum(abs(change)) / 2 AS mix_distance
FROM shares GROUP BY category, target HAVING sum(now) > 0
