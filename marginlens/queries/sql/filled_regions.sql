-- The rows of a table named kept, with the region that each ends up with.
WITH usual AS (
    SELECT customer_id, customer_region AS usual_region, count(*) AS supporting_orders
    FROM kept WHERE customer_region IS NOT NULL GROUP BY customer_id, customer_region
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, customer_region) = 1
), by_customer AS (
    SELECT *, coalesce(customer_region, usual_region) AS known_region FROM kept LEFT JOIN usual USING (customer_id)
)
SELECT *, coalesce(known_region, (
    SELECT known_region FROM by_customer WHERE known_region IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)) AS region
FROM by_customer
