WITH sales AS {amounts}, costs AS (
    SELECT 'company' AS scope, 'all' AS category, product_id, sum(refund + writeoff) AS cost FROM sales
    GROUP BY product_id
    UNION ALL
    SELECT 'category', category, product_id, sum(refund + writeoff) FROM sales WHERE category IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS taken, sum(cost) OVER ranking AS reached,
        sum(cost) OVER (PARTITION BY scope, category) AS total
    FROM costs WINDOW ranking AS (PARTITION BY scope, category ORDER BY cost DESC, product_id)
)
SELECT scope, category, count(*) AS products, total::DOUBLE AS returns_cost,
    min(taken) FILTER (5 * reached >= 4 * total) AS products_to_80,
    100 * arg_min(reached, taken) FILTER (5 * reached >= 4 * total) / total AS cut_share_pct
FROM ranked WHERE total > 0 GROUP BY scope, category, total
