SELECT customer_id, base_coupons,
    base_coupons + (row_number() OVER (ORDER BY rest DESC, customer_id) <= 1000000 - sum(base_coupons) OVER ())::INT
        AS coupons
FROM (
    SELECT customer_id, (activity_weight * 100)::HUGEINT AS weight,
        (1000000 * weight // sum(weight) OVER ())::BIGINT AS base_coupons,
        1000000 * weight % sum(weight) OVER () AS rest
    FROM customer_master WHERE activity_weight > 0
)
