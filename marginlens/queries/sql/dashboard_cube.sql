SELECT if(grouping(order_year_month), '-', 'M') || if(grouping(customer_region), '-', 'R')
        || if(grouping(category), '-', 'C') AS grain,
    order_year_month, customer_region, category, count(*) AS orders, count(*) FILTER (returned) AS returned_orders,
    count(DISTINCT customer_id) AS customers, sum(net)::DOUBLE AS net_revenue, sum(profit)::DOUBLE AS net_profit,
    sum(refund + writeoff)::DOUBLE AS returns_cost
FROM {amounts} GROUP BY CUBE (order_year_month, customer_region, category)
