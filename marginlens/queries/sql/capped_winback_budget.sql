-- The rate is fixed by the most valuable customer who stays under the cap once all above are capped.
WITH lapsed AS (
    SELECT customer_id, monetary AS lifetime_value FROM {customer_segments} WHERE recency_days > 90 AND monetary > 0
), rates AS (
    SELECT lifetime_value, row_number() OVER richest AS place,
        (0.1 * sum(lifetime_value) OVER () - 100 * (place - 1))
            / sum(lifetime_value) OVER (richest ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rate
    FROM lapsed WINDOW richest AS (ORDER BY lifetime_value DESC, customer_id)
)
SELECT *, least(100, lifetime_value * (SELECT arg_min(rate, place) FROM rates WHERE rate * lifetime_value <= 100))
    AS voucher_usd
FROM lapsed
