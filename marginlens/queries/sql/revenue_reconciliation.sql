SELECT order_year_month, sum(quantity * unit_price)::DOUBLE AS list_value,
    sum(quantity * unit_price - gross)::DOUBLE AS discounts, sum(gross)::DOUBLE AS gross_revenue,
    sum(refund)::DOUBLE AS refunded, sum(net)::DOUBLE AS net_revenue, sum(cogs)::DOUBLE AS cogs,
    sum(profit)::DOUBLE AS net_profit, (100 * sum(gross - net - refund))::BIGINT AS revenue_gap_cents,
    (100 * sum(net - cogs - profit))::BIGINT AS profit_gap_cents, revenue_gap_cents = 0 AS reconciled
FROM {amounts} GROUP BY order_year_month
