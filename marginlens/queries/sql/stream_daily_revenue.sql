SELECT order_date, customer_region, count(*) AS orders, count(*) FILTER (returned) AS returned_orders,
    sum(gross)::DOUBLE AS gross_revenue, sum(net)::DOUBLE AS net_revenue, sum(profit)::DOUBLE AS net_profit,
    sum(refund + writeoff)::DOUBLE AS returns_cost
FROM {amounts} GROUP BY ALL
