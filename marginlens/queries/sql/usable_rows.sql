-- Export rows with every essential value and a date.
SELECT * FROM {typed_orders} WHERE order_date IS NOT NULL AND line_no NOT IN {unrecoverable_lines}
