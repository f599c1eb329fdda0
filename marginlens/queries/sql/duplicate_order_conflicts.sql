SELECT order_id, count(*) AS copies, min(line_no) AS kept_line_no, max(line_no) AS last_line_no,
    count(DISTINCT (order_date, customer_id, customer_region, product_id, product_name, category, quantity,
        unit_price, unit_cost, discount_pct, returned, return_reason)) AS versions,
    concat_ws(',',
        if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [customer_region]) > 1, 'customer_region', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
        if(count(DISTINCT [category]) > 1, 'category', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
        if(count(DISTINCT [unit_cost]) > 1, 'unit_cost', NULL),
        if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
        if(count(DISTINCT [returned]) > 1, 'returned', NULL),
        if(count(DISTINCT [return_reason]) > 1, 'return_reason', NULL)) AS differing_columns
FROM {usable_rows} GROUP BY order_id HAVING count(*) > 1
