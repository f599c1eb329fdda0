WITH periods AS (
    SELECT if(order_year_month IS NULL, 0, rank() OVER (ORDER BY order_year_month DESC NULLS LAST)) AS age,
        sum(net)::DOUBLE AS net_revenue, sum(profit)::DOUBLE AS net_profit,
        100 * sum(profit) / nullif(sum(net), 0) AS margin_pct, 100 * avg(returned::INT) AS return_rate_pct,
        sum(refund)::DOUBLE AS refunded_revenue, sum(refund + writeoff)::DOUBLE AS returns_cost,
        sum(net) / count(*) AS aov, count(*)::DOUBLE AS orders
    FROM {amounts} GROUP BY ROLLUP (order_year_month)
), cards AS (
    SELECT card, max(value) FILTER (age = 0) AS amount,
        if(card = 'returns_cost', NULL, max(value) FILTER (age = 1) - max(value) FILTER (age = 2)) AS delta
    FROM periods UNPIVOT INCLUDE NULLS (value FOR card IN (COLUMNS(* EXCLUDE (age)))) GROUP BY card
), shown AS (
    SELECT *, unnest([amount, delta]) AS value, unnest([false, true]) AS is_delta FROM cards
)
SELECT card, amount, delta,
    coalesce(max(minus || CASE WHEN card = 'orders' THEN whole WHEN card LIKE '%pct' THEN tenths || '%' ELSE money END)
        FILTER (NOT is_delta), '—') AS amount_text,
    max(CASE WHEN card = 'orders' THEN if(value < 0, '-', '+') || whole
        WHEN card LIKE '%pct' THEN if(value < 0, '-', '+') || tenths || 'pp'
        ELSE if(value < 0, '−', '+') || money END) FILTER (is_delta) AS delta_text
FROM {display_texts} GROUP BY card, amount, delta
