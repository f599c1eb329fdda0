SELECT DISTINCT notice_id, order_id, product_id, (returned_at::DATE - order_date)::INT AS days_to_return,
    returned AS already_booked, n.return_reason, gross::DOUBLE AS refund
FROM return_notices n JOIN {amounts} USING (order_id) WHERE days_to_return BETWEEN 0 AND 30
