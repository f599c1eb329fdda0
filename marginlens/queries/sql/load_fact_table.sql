SELECT order_id, order_date, month, customer_id, customer_region, customer_segment, product_id, product_name, category,
    quantity, unit_cost, discount_pct, returned, return_flag, return_reason,
    gross_revenue, net_revenue, cogs, revenue_lost_to_returns, net_profit
FROM {fact_rows}
