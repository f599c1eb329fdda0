-- The fact table that the processing stage stores for the raw export.
WITH booked_orders AS MATERIALIZED {exact_clean_orders}
SELECT order_id, order_date, order_year_month, month, customer_id, customer_region, customer_segment,
    product_id, product_name, category, quantity, quantity_adjusted, unit_price, unit_price_imputed, unit_cost,
    discount_pct, discounted_unit_price, returned, return_flag, return_reason, gross_revenue, net_revenue, cogs,
    revenue_lost_to_returns, net_profit, margin_pct, sku_return_rate, line_no, received_at, sales_channel
FROM {fact_rows} JOIN (SELECT line_no, received_at, sales_channel FROM {typed_orders}) USING (line_no)
