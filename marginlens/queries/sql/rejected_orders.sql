SELECT t.line_no,
    CASE WHEN u.line_no IS NOT NULL THEN 'unrecoverable'
        WHEN t.order_date IS NULL THEN 'bad_date' ELSE 'duplicate' END AS reject_reason,
    if(reject_reason = 'duplicate', s.line_no, NULL) AS kept_line_no,
    r.order_id AS raw_order_id, r.order_date AS raw_order_date, r.quantity AS raw_quantity, r.unit_cost AS raw_unit_cost
FROM {typed_orders} t
JOIN raw_orders r ON r.line_no = t.line_no
LEFT JOIN {unrecoverable_lines} u ON u.line_no = t.line_no
LEFT JOIN {surviving_orders} s ON s.order_id = t.order_id
WHERE t.line_no IS DISTINCT FROM s.line_no
