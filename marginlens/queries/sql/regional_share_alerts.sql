WITH sales AS {amounts}, grid AS (
    SELECT customer_region, unnest((SELECT list(DISTINCT order_year_month) FROM sales)) AS order_year_month
    FROM (SELECT DISTINCT customer_region FROM sales)
), shares AS (
    SELECT customer_region, order_year_month, count(order_id) AS orders, coalesce(sum(net), 0)::DOUBLE AS net_revenue,
        100 * net_revenue / nullif(sum(sum(net)) OVER (PARTITION BY order_year_month), 0) AS share_pct
    FROM grid LEFT JOIN sales USING (customer_region, order_year_month) GROUP BY customer_region, order_year_month
)
SELECT *, share_pct - lag(share_pct) OVER (PARTITION BY customer_region ORDER BY order_year_month) AS share_change_pp,
    coalesce(round(share_change_pp, 10) <= -2, false) AS alert
FROM shares
