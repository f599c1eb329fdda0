SELECT order_id, order_date, row_number() OVER (ORDER BY order_date, order_id) AS sequence_no,
    printf('ORD-%06d', sequence_no) AS order_number
FROM booked_orders
