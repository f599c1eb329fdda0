SELECT min(order_date) AS period_start, max(order_date) AS period_end, count(DISTINCT order_year_month) AS months,
    count(*) AS orders, count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
    count(DISTINCT category) AS categories, sum(quantity)::BIGINT AS units_sold, sum(gross)::DOUBLE AS gross_revenue,
    sum(net)::DOUBLE AS net_revenue, sum(cogs)::DOUBLE AS cogs, sum(profit)::DOUBLE AS net_profit,
    100 * net_profit / nullif(net_revenue, 0) AS margin_pct, net_revenue / orders AS aov,
    count(*) FILTER (returned) AS returned_orders, 100 * returned_orders / orders AS return_rate_pct,
    sum(refund)::DOUBLE AS refunded_revenue, sum(writeoff)::DOUBLE AS writeoff_cogs,
    sum(refund + writeoff)::DOUBLE AS returns_cost,
    100 * returns_cost / nullif(net_revenue, 0) AS returns_cost_pct_of_net, avg(discount_pct) AS avg_discount_pct
FROM {amounts}
