-- The first usable row of each order, with out-of-range prices nulled.
SELECT * REPLACE (if(unit_price BETWEEN 0.01 AND 100000, unit_price, NULL) AS unit_price)
FROM {usable_rows}
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
