WITH RECURSIVE names AS (SELECT unnest(['Champion', 'New', 'Loyal', 'At Risk', 'Occasional']) AS name),
pairs AS (SELECT name AS from_segment, unnest((SELECT list(name) FROM names)) AS to_segment FROM names),
chances AS MATERIALIZED (
    SELECT from_segment, to_segment, coalesce(
        coalesce(sum(customers), 0) / sum(sum(customers)) OVER (PARTITION BY from_segment),
        (from_segment = to_segment)::INT) AS chance
    FROM pairs LEFT JOIN {segment_migration} USING (from_segment, to_segment) GROUP BY from_segment, to_segment
), outlook AS (
    SELECT 0 AS months_ahead, name AS customer_segment, coalesce(customers, 0)::DOUBLE AS expected_customers
    FROM names LEFT JOIN {segment_summary} s ON s.customer_segment = name
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * chance)
    FROM outlook JOIN chances ON from_segment = customer_segment WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM outlook
