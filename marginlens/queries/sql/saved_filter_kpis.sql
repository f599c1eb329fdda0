SELECT filter_id, min(order_date) AS period_start, max(order_date) AS period_end, count(order_id) AS orders,
    count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
    coalesce(sum(net), 0)::DOUBLE AS net_revenue, coalesce(sum(profit), 0)::DOUBLE AS net_profit,
    coalesce(sum(refund + writeoff), 0)::DOUBLE AS returns_cost,
    100 * net_profit / nullif(net_revenue, 0) AS margin_pct,
    avg(net) AS aov, 100 * avg(returned::INT) AS return_rate_pct
FROM saved_filters LEFT JOIN {view_amounts} USING (filter_id) GROUP BY filter_id
