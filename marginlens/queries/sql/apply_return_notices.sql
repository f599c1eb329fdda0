WITH sales AS {amounts}, noticed AS (
    SELECT order_id, first(coalesce(n.return_reason, 'Unknown') ORDER BY returned_at, notice_id) AS reason
    FROM return_notices n JOIN sales USING (order_id) WHERE returned_at >= order_date AND NOT returned GROUP BY order_id
)
SELECT order_id, s.returned OR reason IS NOT NULL AS returned, coalesce(reason, return_reason) AS return_reason,
    reason IS NOT NULL AS changed, if(changed, 0, net)::DOUBLE AS net_revenue,
    if(changed, gross, refund)::DOUBLE AS revenue_lost_to_returns
FROM sales s LEFT JOIN noticed USING (order_id)
