SELECT sales_channel, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    still_open
FROM (
    SELECT sales_channel, received_at AS gap_start, lead(received_at) OVER arrivals IS NULL AS still_open,
        coalesce(lead(received_at) OVER arrivals, (SELECT max(received_at) FROM raw_orders)) AS gap_end
    FROM (SELECT DISTINCT sales_channel, received_at FROM {typed_orders} WHERE sales_channel IS NOT NULL)
    WINDOW arrivals AS (PARTITION BY sales_channel ORDER BY received_at)
)
WHERE gap_end > gap_start + INTERVAL 6 HOUR
