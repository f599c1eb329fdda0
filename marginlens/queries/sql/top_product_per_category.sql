SELECT product_id, category,
    category IS NOT NULL AND score IS NOT NULL
        AND row_number() OVER (PARTITION BY category ORDER BY score DESC NULLS LAST, product_id) = 1 AS is_top,
    CASE WHEN NOT is_top THEN rate WHEN count(rate) OVER whole > 0 THEN least(0.5, 3 * avg(rate) OVER whole) END
        AS stress_return_rate
FROM (
    SELECT *, if(isnan(popularity), NULL, popularity) AS score,
        if(isnan(base_return_rate), NULL, base_return_rate) AS rate
    FROM product_catalog
)
WINDOW whole AS (PARTITION BY category)
