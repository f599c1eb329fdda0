-- The churn figures of the booked orders, given each customer's segment in a table named segments.
WITH sales AS (SELECT *, customer_segment = 'At Risk' AS quiet FROM {amounts} JOIN segments USING (customer_id)),
people AS (
    SELECT quiet, sum(net) AS net, max(max(order_date)) OVER () - max(order_date) AS silence
    FROM sales GROUP BY customer_id, quiet
)
SELECT 'churn_at_risk' AS insight_key,
    count(*) FILTER (quiet) >= 10 AND sum(net) > 0 AND 200 * sum(if(quiet, net, 0)) >= sum(net) AS fires,
    sum(if(quiet, net, 0))::DOUBLE AS impact_usd, count(*) FILTER (quiet) AS customers,
    100 * customers / count(*) AS customer_share_pct, 100 * impact_usd / nullif(sum(net), 0) AS revenue_share_pct,
    avg(silence) FILTER (quiet) AS avg_silence_days,
    (SELECT category FROM sales WHERE quiet AND category IS NOT NULL GROUP BY 1 ORDER BY sum(net) DESC, 1 LIMIT 1)
        AS favourite_category
FROM people
