WITH booked_orders AS MATERIALIZED {exact_clean_orders}, segments AS {customer_segments}
SELECT *, (SELECT count(*) FROM raw_orders) AS rows_in, (SELECT count(*) FROM booked_orders) AS rows_out
FROM {ranked_findings}
