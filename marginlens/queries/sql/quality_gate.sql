WITH stages AS (
    SELECT 'typed' AS stage, * FROM {typed_orders}
    UNION ALL BY NAME SELECT 'cleaned' AS stage, * FROM {clean_orders}
), checks AS (
    SELECT stage, (count(*) = 0)::BIGINT AS no_rows, count(*) - count(order_date) AS invalid_date,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order_id,
        count(*) FILTER (quantity < 0) AS negative_quantity, count(*) - count(unit_price) AS missing_price,
        count(*) FILTER (unit_price NOT BETWEEN 0.01 AND 100000) AS price_out_of_range,
        count(*) - count(customer_region) AS missing_region, count(*) - count(returned) AS returned_not_boolean,
        count(*) FILTER (returned AND return_reason IS NULL) AS return_without_reason
    FROM stages GROUP BY stage
)
SELECT *, violations = 0 AS passed FROM checks UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (stage))))
