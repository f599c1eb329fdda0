SELECT line_no, received_at, order_id, order_date, customer_id, customer_region, product_id, product_name, category,
    if(isfinite(COLUMNS('quantity|unit_|discount')), COLUMNS('quantity|unit_|discount'), NULL),
    returned, return_reason, sales_channel
FROM (
    SELECT line_no, received_at,
        if(COLUMNS('_id|region|name|category|reason|channel') IN {missing_tokens}, NULL,
            COLUMNS('_id|region|name|category|reason|channel')),
        try_cast(regexp_extract(COLUMNS('quantity|unit_|discount'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE),
        if(regexp_full_match(order_date, '\d{4}-\d\d?-\d\d?') AND order_date NOT LIKE '0000%',
            try_cast(order_date AS DATE), NULL) AS order_date,
        coalesce(returned IN ('True', 'true', 'TRUE', '1'), false) AS returned
    FROM raw_orders
)
