WITH shown AS (
    SELECT *, unnest([net_revenue, net_profit, 100 * net_profit / nullif(net_revenue, 0)]) AS value,
        unnest(['net', 'profit', 'margin']) AS figure
    FROM (SELECT product_id, sum(net)::DOUBLE AS net_revenue, sum(profit)::DOUBLE AS net_profit FROM {amounts}
        GROUP BY ALL)
)
SELECT product_id, net_revenue, net_profit,
    max(minus || money) FILTER (figure = 'net') AS net_text,
    max(minus || money) FILTER (figure = 'profit') AS profit_text,
    max(minus || axis) FILTER (figure = 'net') AS axis_text,
    coalesce(max(minus || tenths || '%') FILTER (figure = 'margin'), '—') AS margin_text
FROM {display_texts} GROUP BY product_id, net_revenue, net_profit
