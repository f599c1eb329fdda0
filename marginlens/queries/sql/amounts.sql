-- Each order with its exact amounts, rounded to cents.
SELECT * EXCLUDE (exact_gross, exact_cogs),
    strftime(order_date, '%Y-%m') AS order_year_month,
    round(exact_gross, 2) AS gross,
    round(exact_cogs, 2) AS cogs,
    if(returned, 0, gross) AS net,
    round(if(returned, 0, exact_gross) - exact_cogs, 2) AS profit,
    if(returned, gross, 0) AS refund,
    if(returned, cogs, 0) AS writeoff
FROM (
    SELECT *, quantity * unit_price * (100 - discount_pct) * 0.01 AS exact_gross, quantity * unit_cost AS exact_cogs
    FROM booked_orders
)
