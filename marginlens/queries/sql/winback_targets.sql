SELECT customer_id, recency_days AS silence_days, monetary AS lifetime_value,
    first(category ORDER BY spent DESC, category) FILTER (category IS NOT NULL) AS favourite_category,
    last(customer_region ORDER BY order_date, order_id) AS last_region,
    if(monetary > 500, 'personal', 'email') AS outreach
FROM (SELECT *, sum(net) OVER (PARTITION BY customer_id, category) AS spent FROM {amounts})
JOIN {customer_segments} USING (customer_id)
WHERE recency_days > 90 GROUP BY customer_id, recency_days, monetary
